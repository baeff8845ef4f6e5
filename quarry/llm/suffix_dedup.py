"""Removes every byte that lies in a long string found more than once in a corpus.

Equal strings must be brought together before suffixes can be compared. Each string of the given
length has an anchor: its 64 bytes with the smallest hash. Neighbouring strings mostly share one,
so a text falls into short pieces, one per anchor, and equal strings lie in pieces with equal
anchors. Pieces whose anchor occurs once hold nothing repeated, and equal pieces are repeated as a
whole. Only the different pieces of a common anchor are left to compare: they go to one shard,
whose suffixes are sorted. A passage that goes on differently in each text gives its last anchors
as many different pieces as there are texts. Such pieces are split again by wider anchors, which
reach further into what differs, until every anchor fits a shard. An anchor as wide as the strings
has only one piece, so this always ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import flat
from quarry.llm.suffix_sort import sorted_suffixes
from quarry.sources.sinks import stored

_ANCHOR = 64
# A shard takes whole anchors until it has so many bytes.
SHARD_BYTES = 1 << 21
# Sorting takes over 30 bytes of memory per byte of a shard, so an anchor whose different pieces
# have more bytes than this is split by wider anchors first.
ANCHOR_BYTES = 1 << 22
_PIECE = "struct<start:bigint,size:int,anchor:bigint,content:bigint>"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, from minima over fixed stretches."""
    n = len(values) - width + 1
    filled = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    filled[: len(values)] = values
    stretches = filled.reshape(-1, width)
    ahead = np.minimum.accumulate(stretches[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(stretches, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1: width - 1 + n])


def _strings(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and start of every string of a block."""
    # A text of n bytes has n + 1 in the block and n - length + 1 strings.
    counts = np.maximum(np.diff(offsets) - length, 0)
    of_text = np.repeat(np.arange(len(counts)), counts)
    return of_text, np.arange(len(of_text)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[of_text]


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int, width: int) -> tuple[np.ndarray, ...]:
    """Text, start in it, number of strings, anchor and content hash of every piece of a block, for
    anchors of ``width`` bytes."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = flat.SpanHashes(data)
    places = np.arange(len(data) - width + 1)
    anchors = hashes(places, places + width)
    # The place in the low bits settles ties for the first one, the same way in equal strings.
    bits = np.uint64(int(len(data)).bit_length())
    smallest = _sliding_minimum(anchors >> bits << bits | places.astype(np.uint64), length - width + 1)
    places = (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    of_text, starts = _strings(offsets, length)
    places = places[starts]
    first = np.flatnonzero(np.concatenate((places[:1] >= 0, places[1:] != places[:-1])))
    sizes = np.diff(np.append(first, len(places)))
    begin = starts[first]
    return of_text[first], begin - offsets[of_text[first]], sizes, anchors[places[first]], hashes(begin, begin + sizes + length - 1)


def _find_pieces(length: int, width: int):
    def of_texts(texts: pa.Array) -> pa.Array:
        found, counts = [], [np.zeros(1, np.int64)]
        for data, offsets in flat.blocks(texts):
            of_text, *rest = _pieces(data, offsets, length, width)
            found.append(rest)
            counts.append(np.bincount(of_text, minlength=len(offsets) - 1))
        start, size, anchor, content = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        fields = [pa.array(start.astype(np.int64)), pa.array(size.astype(np.int32)), pa.array(anchor.astype(np.uint64).view(np.int64)),
                  pa.array(content.astype(np.uint64).view(np.int64))]
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                        pa.StructArray.from_arrays(fields, names=["start", "size", "anchor", "content"]))
    return F.arrow_udf(of_texts, f"array<{_PIECE}>")


def _cut(texts: pa.Array, pieces: pa.Array, length: int) -> pa.Array:
    """The bytes of the given pieces of each text."""
    cut = [[text[p["start"]: p["start"] + p["size"] + length - 1] for p in some] for text, some in zip(flat.as_bytes(texts), pieces.to_pylist())]
    return pa.array(cut, pa.list_(pa.binary()))


def _sort_shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sorts pieces, which come in order of their anchors, in shards of whole anchors. Only the
    pieces of one shard and one batch are held."""
    table = None
    for batch in batches:
        batch = pa.record_batch(batch.columns, names=["anchor", "content", "piece"])
        table = pa.concat_batches([table, batch]) if table else batch
        anchors, ends = table["anchor"].to_numpy(), np.cumsum(pc.binary_length(table["piece"]).to_numpy().astype(np.int64))
        first = 0
        # The last anchor may go on in the next batch.
        for border in (np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist():
            if ends[border - 1] - (ends[first - 1] if first else 0) >= SHARD_BYTES:
                yield _sort_shard(table.slice(first, border - first), length)
                first = border
        table = table.slice(first)
    if table:
        yield _sort_shard(table, length)


def _sort_shard(table: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Marks the strings that several pieces of a shard hold, as ranges of their starts."""
    pieces = table["piece"]
    sizes = pc.binary_length(pieces).to_numpy().astype(np.int64)
    ends = np.cumsum(sizes + 1)
    begins = ends - sizes - 1
    text = np.zeros(ends[-1], np.int16)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
    text[inside] = data.astype(np.int16) + 1
    hashes = flat.SpanHashes((text - inside).astype(np.uint8))
    whole = np.zeros(len(text), bool)
    counts = np.maximum(sizes - length + 1, 0)
    whole[np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())] = True

    repeated = np.zeros(len(text) + 1, bool)
    for group in sorted_suffixes(text, length):
        group = group[whole[group]]
        # Neighbours in sorted order that agree in all bytes of a string hold the same string.
        strings = hashes(group, group + length)
        same = strings[1:] == strings[:-1]
        repeated[group[:-1][same]] = True
        repeated[group[1:][same]] = True
    edges = np.flatnonzero(repeated[1:] != repeated[:-1]) + 1
    if repeated[0]:
        edges = np.concatenate(([0], edges))
    first, last = edges[::2], edges[1::2]
    owner = np.searchsorted(ends, first, "right")
    return pa.record_batch([table["content"].take(pa.array(owner)), pa.array(first - begins[owner]), pa.array(last - begins[owner])],
                           names=["content", "first", "last"])


def _remove(texts: pa.Array, ranges: pa.Array, length: int) -> pa.Array:
    """Cuts out the bytes of strings that start in the given ranges."""
    out = []
    for text, found in zip(flat.as_bytes(texts), ranges.to_pylist()):
        covered = sorted((r["first"], r["last"] + length - 1) for r in found or ())
        kept, end, removed, spans = [], 0, 0, 0
        for first, last in covered:
            if first > end or not spans:
                kept.append(text[end:first])
                spans += 1
                removed += last - first
            elif last > end:
                removed += last - end
            end = max(end, last)
        kept.append(text[end:])
        out.append((b"".join(kept), len(text), removed, spans))
    columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate([pa.binary(), pa.int64(), pa.int64(), pa.int64()])]
    return pa.StructArray.from_arrays(columns, names=["kept", "n_bytes", "n_removed", "n_spans"])


def _repeated(texts: DataFrame, length: int, width: int = _ANCHOR) -> DataFrame:
    """``(row, first, last)``: ranges of the starts of strings that start anywhere else too, in
    ``texts(row, text)``."""
    pieces = stored(texts.select("row", F.explode(_find_pieces(length, width)("text")).alias("p")).select("row", "p.*"), "pieces")
    # Spark can split the pieces of a common anchor only where it joins stored tables.
    anchors = stored(pieces.groupBy("anchor").agg(
        F.count("*").alias("times"), (F.min("content") != F.max("content")).alias("mixed")).where("times > 1").drop("times"), "anchors")
    shared = stored(pieces.join(anchors, "anchor"), "shared-pieces")
    mixed = shared.where("mixed")

    # One piece of each content stands for all its copies.
    contents = stored(mixed.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "start", "size")).alias("at")), "different-pieces")
    large = contents.groupBy("anchor").agg(F.sum(F.col("at.size") + length - 1).alias("bytes")).where(F.col("bytes") > ANCHOR_BYTES)
    cut = F.arrow_udf(lambda texts, some: _cut(texts, some, length), "array<binary>")

    def with_bytes(some: DataFrame) -> DataFrame:
        wanted = some.groupBy("at.row").agg(F.collect_list(F.struct("at.start", "at.size", "anchor", "content")).alias("pieces"))
        return (texts.join(wanted, "row").dropDuplicates(["row"])
                .select(F.explode(F.arrays_zip("pieces", cut("text", "pieces").alias("bytes"))).alias("p"))
                .select("p.pieces.anchor", "p.pieces.content", "p.bytes"))

    shards = with_bytes(contents.join(large, "anchor", "left_anti")).repartition("anchor").sortWithinPartitions("anchor")
    compared = stored(shards.mapInArrow(lambda batches: _sort_shards(batches, length), "content bigint, first bigint, last bigint"),
                      "repeated-ranges")
    if not large.isEmpty():
        parts = with_bytes(contents.join(large, "anchor", "left_semi")).select(F.col("content").alias("row"), F.col("bytes").alias("text"))
        split = _repeated(stored(parts, "large-anchors"), length, (width + length + 1) // 2)
        compared = compared.unionByName(stored(split.withColumnRenamed("row", "content"), "repeated-ranges"))

    start, end = F.col("start"), F.col("start") + F.col("size")
    whole = shared.where("NOT mixed").unionByName(mixed.join(contents.where("times > 1"), ["anchor", "content"], "left_semi"))
    return whole.select("row", start.alias("first"), end.alias("last")).unionByName(
        mixed.join(compared, "content").select("row", (start + F.col("first")).alias("first"), (start + F.col("last")).alias("last")))


def remove_repeated_strings(docs: DataFrame, length: int = 200, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)`` per row of ``docs``.

    Texts count as UTF-8 bytes, and ``kept`` may end in the middle of a character. A byte goes if a
    string of ``length`` bytes around it starts anywhere else too, in the same text or another;
    all occurrences go. Repeated rows are occurrences of each other. A null text is an empty one.
    Strings, pieces and rows are told apart by 64-bit hashes.
    """
    if length < 2 * _ANCHOR:
        raise ValueError(f"length must be at least {2 * _ANCHOR}")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(id_col, text).alias("row"))
    found = _repeated(rows.select("row", "text"), length).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    remove = F.arrow_udf(lambda texts, found: _remove(texts, found, length), "struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    return rows.join(found, "row", "left").select("doc_id", remove("text", "ranges").alias("r")).select("doc_id", "r.*")
