"""Which word n-grams a text holds, as numbers of hashed buckets, and counts of them by class."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import flat

BUCKETS = 1 << 22

# White space 0; letters, digits and all characters beyond ASCII 1; other signs 2.
_KIND = np.full(256, 2, np.uint8)
_KIND[flat.IS_SPACE] = 0
_KIND[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = 1
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_REPEAT = np.uint64(1)


def buckets(texts: pa.Array, pairs: bool, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of each text in a row, and where each text ends.

    A word is a run of letters and digits or a run of other signs. With ``pairs``, neighbouring
    words count too; a word that follows itself is the same pair for every word.
    """
    found, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for data, offsets in flat.blocks(texts):
        data = _FOLD[data] if fold_case else data
        kind = _KIND[data]
        edges = np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1])))
        ends = np.append(edges[1:], len(data))
        filled = kind[edges] > 0
        starts, ends = edges[filled], ends[filled]
        words = flat.SpanHashes(data)(starts, ends)
        of_word = np.searchsorted(offsets, starts, "right") - 1
        if pairs and len(words):
            both = flat.mix64(words[:-1] * np.uint64(3) + words[1:])
            both[words[:-1] == words[1:]] = _REPEAT
            inside = of_word[1:] == of_word[:-1]
            words, of_word = np.concatenate((words, both[inside])), np.concatenate((of_word, of_word[1:][inside]))
        keys = np.unique(of_word << 32 | (words % np.uint64(BUCKETS)).astype(np.int64))
        found.append(keys & 0xFFFFFFFF)
        sizes.append(np.bincount(keys >> 32, minlength=len(offsets) - 1))
    return np.concatenate(found), np.cumsum(np.concatenate(sizes))


def class_counts(docs: DataFrame, pairs: bool, fold_case: bool, least: int) -> np.ndarray:
    """Documents of ``docs(text, label)`` that hold each bucket: one row for label 0, one for 1.

    Every document counts. Buckets in fewer than ``least`` documents are left at 0. Each task adds
    up its own documents first, and the result has the size of the bucket table at any input.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * BUCKETS, np.int64)
        for batch in batches:
            found, ends = buckets(batch.column(0), pairs, fold_case)
            label = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64), np.diff(ends))
            totals += np.bincount(found + label * BUCKETS, minlength=2 * BUCKETS)
        both = totals.reshape(2, -1)
        at = np.flatnonzero(both.any(axis=0))
        for first in range(0, len(at), 100_000):
            some = at[first: first + 100_000]
            yield pa.record_batch([pa.array(some), pa.array(both[0, some]), pa.array(both[1, some])], names=["bucket", "zeros", "ones"])

    parts = docs.select("text", "label").mapInArrow(count, "bucket bigint, zeros bigint, ones bigint")
    table = (parts.groupBy("bucket").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
             .where(F.col("zeros") + F.col("ones") >= least)
             .select(F.col("bucket").cast("int"), F.col("zeros").cast("float"), F.col("ones").cast("float")).toArrow())
    counts = np.zeros((2, BUCKETS), np.float32)
    for batch in table.to_batches():
        bucket, zeros, ones = (column.to_numpy() for column in batch.columns)
        counts[0, bucket], counts[1, bucket] = zeros, ones
    return counts


def sample(docs: DataFrame, rows: int, total: int) -> DataFrame:
    """About ``rows`` of the ``total`` documents ``docs(key, text)``, chosen by a hash of key and text, so
    that copies under different keys are chosen one by one."""
    return docs.where(F.pmod(F.xxhash64("key", "text", F.lit("sample")), F.lit(1 << 30)) < int(min(1.0, rows / max(total, 1)) * (1 << 30)))


def collect_rows(docs: DataFrame, pairs: bool, fold_case: bool, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all ``docs(key, text, label)`` in a row, where each document ends, and the labels.

    Only buckets where ``known`` is true are kept. For samples of bounded size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(known))

    def of_texts(texts: pa.Array) -> pa.Array:
        found, ends = buckets(texts, pairs, fold_case)
        keep = np.unpackbits(shared.value)[found].astype(bool)
        ends = np.concatenate(([0], np.cumsum(keep)))[ends]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[keep].astype(np.int32)))

    table = docs.select("label", F.arrow_udf(of_texts, "array<int>")("text").alias("found"), F.xxhash64("key", "text").alias("place")).toArrow()
    table = table.sort_by("place").combine_chunks()
    if not len(table):
        return np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0)
    lists = table["found"].combine_chunks() if isinstance(table["found"], pa.ChunkedArray) else table["found"]
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(sizes))), table["label"].to_numpy().astype(float)


def row_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each row's values; 0 for a row without any."""
    sums = np.zeros(len(ends) - 1)
    for first in range(0, len(sums), 1024):
        some = ends[first: first + 1025]
        upto = np.concatenate(([0.0], np.cumsum(values[some[0]: some[-1]], dtype=float)))
        sums[first: first + 1024] = np.diff(upto[some - some[0]])
    return sums
