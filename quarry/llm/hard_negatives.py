"""Mines hard negatives: rows of another label that score close to an anchor's true matches.

What is wanted is put as windows: the best few rows whose score with an anchor lies in a range.
A threshold join finds all rows that reach a window's threshold. It starts at a score that a
sample of the rows shows to be reachable, and goes down to the range's end only for the windows
that didn't fill.

The join adds up scores over the leading dimensions first. The last dimensions, which can't
lift any row to the threshold by themselves, aren't part of that index; they are only looked at
for rows that the norms of what is left still let through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.integer_vectors import integer_vectors, matrix, stored
from quarry.operators.core import bounded_broadcast, top_n_per_key

# Rows that one task indexes at most, and anchors it compares with them at once.
LANE_ROWS = 1 << 17
_ANCHORS = 64
# Rows that the first thresholds are read from.
SAMPLE_ROWS = 4096
# Scores stay below this.
_ANY = 1 << 60

_WINDOWS = "array<struct<slot:int,low:bigint,high:bigint,least:bigint>>"
_FOUND = "anchor_id bigint, slot int, vec_id bigint, score bigint"


class _Index:
    """Rows as columns of numbers in an order of dimensions, with the norms of what follows each edge."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, units: np.ndarray, order: np.ndarray):
        self.ids, self.labels, self.units, self.order = ids, labels, units, order
        self.edges = [*range(0, len(order), max(8, len(order) // 8)), len(order)]
        self.values, self.rest = self.laid_out(units)

    def laid_out(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = units[:, self.order].astype(np.float32)
        return values, np.stack([np.linalg.norm(values[:, edge:], axis=1) for edge in self.edges], axis=1)

    def reaching(self, units: np.ndarray, least: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and exact score of all ``allowed`` pairs that score ``least`` or more."""
        queries, rest = self.laid_out(units)
        # Room for the rounding of 32-bit sums; scores of pairs that get through are exact.
        bar = least - len(self.order) * 2.0 ** -22 * rest[:, 0] * self.rest[:, 0].max(initial=0) - 1
        first = next(i for i in range(len(self.edges)) if (rest[:, i] * self.rest[:, i].max(initial=0) < bar).all() or i == len(self.edges) - 1)
        rows = np.arange(len(self.ids) if first else 0)
        scores = queries[:, : self.edges[first]] @ self.values[rows, : self.edges[first]].T
        for i in range(first, len(self.edges)):
            if i > first:
                dims = slice(self.edges[i - 1], self.edges[i])
                scores += queries[:, dims] @ self.values[rows, dims].T
            open_ = scores + rest[:, i, None] * self.rest[rows, i] >= bar[:, None]
            alive = open_.any(axis=0)
            if i + 1 < len(self.edges) and 5 * alive.sum() < 4 * len(rows):
                rows, scores = rows[alive], scores[:, alive]
        anchor, place = np.nonzero(open_ & allowed[:, rows])
        row = rows[place]
        exact = np.einsum("ij,ij->i", units[anchor], self.units[row])
        enough = exact >= least[anchor]
        return anchor[enough], row[enough], exact[enough]


def _best(index: _Index, ids: np.ndarray, labels: np.ndarray, units: np.ndarray, windows: pa.Array, same: bool, k: int) -> Iterator[tuple]:
    """The ``k`` best rows in each anchor's windows at or above their thresholds: the window's place
    in the flattened list, row and score, best first."""
    slots = windows.flatten()
    low, high, least = (slots.field(name).to_numpy() for name in ("low", "high", "least"))
    ends = np.concatenate(([0], np.cumsum(windows.value_lengths().to_numpy())))
    for first in range(0, len(ids), _ANCHORS):
        some = slice(first, first + _ANCHORS)
        sizes = np.diff(ends[first: first + _ANCHORS + 1])
        allowed = ((labels[some, None] == index.labels) == same) & (ids[some, None] != index.ids)
        anchor, row, score = index.reaching(units[some], np.minimum.reduceat(least, ends[some if first + _ANCHORS <= len(ids) else slice(first, len(ids))]), allowed)
        # Every pair meets each window of its anchor.
        pair = np.repeat(np.arange(len(anchor)), sizes[anchor])
        window = ends[first + anchor[pair]] + np.arange(len(pair)) - np.repeat(np.cumsum(sizes[anchor]) - sizes[anchor], sizes[anchor])
        inside = (score[pair] >= np.maximum(low, least)[window]) & (score[pair] <= high[window])
        window, row, score = window[inside], row[pair[inside]], score[pair[inside]]
        by = np.lexsort((index.ids[row], -score, window))
        window, row, score = window[by], row[by], score[by]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        yield window[rank < k], row[rank < k], score[rank < k]


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("units"))


def _threshold_join(lanes: DataFrame, n_lanes: int, anchors: DataFrame, order: np.ndarray, same: bool, k: int) -> DataFrame:
    """``(anchor_id, slot, vec_id, score)``: at least the ``k`` best rows in each window at or above its threshold.

    Every lane of rows becomes the index of one task, past which the anchors go in batches. Rows
    are laid out by label, so anchors that look for their own label visit only few lanes.
    """
    if same:
        placed = anchors.join(bounded_broadcast(lanes.select("label", "lane").distinct()), "label")
    else:
        placed = anchors.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1))))
    columns = ["lane", "vec_id", "label", "units"]
    both = lanes.select(*columns, F.lit(None).cast(_WINDOWS).alias("windows")).unionByName(placed.select(*columns, "windows"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, rows = None, []
        for batch in batches:
            is_row = batch.column("windows").is_null()
            if len(part := batch.filter(is_row)):
                rows.append(_columns(part))
            if not len(part := batch.filter(pa.compute.invert(is_row))) or not rows:
                continue
            index = index or _Index(*(np.concatenate(x) for x in zip(*rows)), order)
            ids, labels, units = _columns(part)
            windows = part.column("windows")
            owner, slot = np.repeat(ids, windows.value_lengths().to_numpy()), windows.flatten().field("slot").to_numpy()
            for window, row, score in _best(index, ids, labels, units, windows, same, k):
                yield pa.record_batch([owner[window], slot[window], index.ids[row], score], names=["anchor_id", "slot", "vec_id", "score"])

    dealt = both.repartitionById(n_lanes, "lane").sortWithinPartitions(F.col("windows").isNotNull())
    return dealt.drop("lane").mapInArrow(join, _FOUND)


def _fill(lanes: DataFrame, n_lanes: int, anchors: DataFrame, sample: list, same: bool, k: int) -> DataFrame:
    """``(anchor_id, slot, rank, vec_id, score)``: the ``k`` best rows in each window of
    ``anchors(vec_id, label, units, windows)``, or all where there are fewer."""
    ids, labels, units = (np.array([row[i] for row in sample]) for i in range(3))
    units = units.astype(np.int64)
    order = np.argsort(-(units.astype(float) ** 2).sum(axis=0), kind="stable")

    def reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sets each window's threshold to the lowest of the ``k`` best scores that the sample has in it."""
        index = _Index(ids, labels, units, order)
        for batch in batches:
            windows = batch.column("windows")
            slots = windows.flatten()
            least = slots.field("least").to_numpy().copy()
            for window, _, score in _best(index, *_columns(batch), windows, same, k):
                least[window] = score  # the last one written is the lowest
            fields = [slots.field(name) for name in ("slot", "low", "high")]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(windows.value_lengths().to_numpy()))), pa.int32()),
                                             pa.StructArray.from_arrays([*fields, pa.array(least)], names=["slot", "low", "high", "least"]))
            yield pa.record_batch([*(batch.column(c) for c in ("vec_id", "label", "units")), lists], names=["vec_id", "label", "units", "windows"])

    waiting = stored(anchors.select("vec_id", "label", "units", "windows").mapInArrow(reachable, anchors.select("vec_id", "label", "units", "windows").schema), "windows")
    results = []
    while not waiting.isEmpty():
        found = _threshold_join(lanes, n_lanes, waiting, order, same, k)
        results.append(stored(top_n_per_key(found, ["anchor_id", "slot"], [F.desc("score"), "vec_id"], k, "rank"), "found"))
        filled = results[-1].groupBy("anchor_id", "slot").agg(F.count("*").alias("n")).where(F.col("n") == k)
        filled = filled.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("slot").alias("filled"))
        short = F.filter("windows", lambda w: (w["least"] > w["low"]) & ~F.array_contains(F.coalesce("filled", F.array().cast("array<int>")), w["slot"]))
        lower = F.transform(short, lambda w: F.struct(w["slot"].alias("slot"), w["low"].alias("low"), w["high"].alias("high"), w["low"].alias("least")))
        waiting = stored(waiting.join(filled, "vec_id", "left").select("vec_id", "label", "units", lower.alias("windows")).where(F.size("windows") > 0), "windows")
    if not results:
        return lanes.sparkSession.createDataFrame([], _FOUND + ", rank int")
    # What a later pass finds for a window holds all that an earlier one found.
    every = results[0]
    for further in results[1:]:
        every = every.join(further.select("anchor_id", "slot").distinct(), ["anchor_id", "slot"], "left_anti").unionByName(further)
    return every


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
                   scale: int = 256, vector: str = "embedding") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows
    ``(vec_id, label, vector)`` where ``is_anchor`` of ``vec_id`` holds.

    A score is the inner product of vectors of whole numbers (see ``integer_vectors``, which also says
    which vectors take no part). An anchor's positives are the ``positives`` best other rows of its
    label. A positive's negatives are the ``negatives`` best rows of other labels that score within
    ``percent`` of the positive's score, so one with a negative score has none. Ties go to the smaller
    id; fewer rows are returned where there are no more. Rows without id or label take no part; of
    rows with the same id, the first by label and vector counts.
    """
    usable = integer_vectors(rows.where("vec_id is not null and label is not null"), scale, vector).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("bigint").alias("label"), "units")).alias("row")).select("vec_id", "row.label", "row.units")
    usable = stored(usable, "vectors")
    spark, n_rows = rows.sparkSession, usable.count()
    if not n_rows:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    n_lanes = max(2 * spark.sparkContext.defaultParallelism, -(-n_rows // LANE_ROWS))
    by_label = usable.repartitionByRange(n_lanes, "label", F.xxhash64("vec_id"))
    lanes = stored(by_label.withColumn("lane", F.spark_partition_id()), "lanes")
    n_lanes = (lanes.agg(F.max("lane")).first()[0] or 0) + 1
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()

    window = lambda slot, low, high: F.struct(slot.cast("int").alias("slot"), low.cast("bigint").alias("low"), high.cast("bigint").alias("high"), low.cast("bigint").alias("least"))
    anchors = stored(usable.where(is_anchor), "anchors")
    whole = F.array(window(F.lit(0), F.lit(-_ANY), F.lit(_ANY)))
    near = stored(_fill(lanes, n_lanes, anchors.withColumn("windows", whole), sample, True, positives).select(
        "anchor_id", F.col("rank").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = percent
    ranges = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(window(F.col("slot"), F.expr(f"({low} * positive_score + 99) div 100"), F.expr(f"{high} * positive_score div 100"))).alias("windows"))
    far = _fill(lanes, n_lanes, anchors.join(ranges, "vec_id"), sample, False, negatives)
    return far.join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
