"""Compresses vectors to one byte per part: each part is replaced by the number of its nearest
codebook entry.

Codebooks are fitted by Lloyd's algorithm on whole numbers, over all vectors. Every task sums up
its own vectors, so a round moves only sums. All arithmetic is exact and equal distances go to
the first entry, so results don't depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.integer_vectors import exact_products, matrix

# Vectors compared with the codebooks at once.
_BLOCK = 4096


def _pieces(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Equal consecutive parts of each vector, by part."""
    return vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def _nearest(pieces: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each piece, the first of equals, and its squared distance."""
    distances = (books ** 2).sum(axis=-1)[:, None] - 2 * exact_products(pieces, books)
    nearest = distances.argmin(axis=-1)
    return nearest, np.take_along_axis(distances, nearest[..., None], axis=-1)[..., 0] + (pieces ** 2).sum(axis=-1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), _BLOCK):
            block = batch.slice(first, _BLOCK)
            yield block, matrix(block.column(block.schema.get_field_index("units")))


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks of whole numbers, by part, entry and place, for ``vectors(vec_id, units)``.

    They start as the parts of the vectors with the smallest ids (null ids last, ties by vector);
    with fewer vectors than ``entries`` they have fewer entries. Each round replaces an entry by
    the mean, rounded down, of the parts nearest to it; an entry without any stays. ``parts`` must
    divide the vectors' length.
    """
    first = vectors.select("vec_id", "units").orderBy(F.col("vec_id").asc_nulls_last(), "units").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[0]["units"]) % parts:
        raise ValueError(f"vectors of {len(first[0]['units'])} components can't be cut into {parts} equal parts")
    books = _pieces(np.array([row["units"] for row in first], np.int64), parts).copy()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for _, block in _blocks(batches):
            pieces = _pieces(block, parts)
            nearest, _ = _nearest(pieces, books)
            chosen = (nearest[:, None] == np.arange(books.shape[1])[:, None]).astype(np.int64)
            totals += exact_products(chosen, pieces.transpose(0, 2, 1))
            counts += chosen.sum(axis=-1)
        part, entry, place = (x.ravel() for x in np.indices(totals.shape))
        yield pa.record_batch([part, entry, place, totals.ravel(), np.repeat(counts.ravel(), totals.shape[2])], names=["part", "entry", "place", "total", "n"])

    for _ in range(rounds):
        partial = vectors.select("units").mapInArrow(sums, "part bigint, entry bigint, place bigint, total bigint, n bigint")
        means = partial.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        books = books.copy()
        for row in means.where("n > 0").collect():
            books[row["part"], row["entry"], row["place"]] = int(row["total"]) // row["n"]
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, a byte per part, and ``error``, the squared distance to what the
    code stands for, in place of ``units``."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, units in _blocks(batches):
            nearest, distance = _nearest(_pieces(units, len(books)), books)
            code = pa.array([row.tobytes() for row in nearest.T.astype(np.uint8)], pa.binary())
            rest = block.select(kept)
            yield pa.record_batch([*rest.columns, code, distance.sum(axis=0)], names=[*kept, "code", "error"])

    if books.shape[1] > 256:
        raise ValueError("a part's number must fit a byte")
    kept = [c for c in vectors.columns if c not in ("units", "code", "error")]
    schema = T.StructType([*vectors.select(*kept).schema.fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return vectors.select(*kept, "units").mapInArrow(codes, schema)


def decode(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``codes`` with ``units``: the vector of whole numbers that each ``code`` stands for."""
    def units(code: pa.Array) -> pa.Array:
        numbers = np.frombuffer(b"".join(code.to_pylist()), np.uint8).reshape(-1, len(books))
        return pa.array(books[np.arange(len(books)), numbers].reshape(len(numbers), -1).tolist(), pa.list_(pa.int64()))
    return codes.withColumn("units", F.arrow_udf(units, "array<bigint>")("code"))
