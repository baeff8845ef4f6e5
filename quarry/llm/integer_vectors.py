"""Vectors as whole numbers, so that sums, distances and ties come out the same on every machine."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import session

# Sums of squares up to this leave room in 64 bits for distances and for scores in hundredths.
_MOST_SQUARED = 2.0 ** 56


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again, which cuts its lineage."""
    path = session.fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long lists of whole numbers as the rows of an int64 matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def integer_vectors(rows: DataFrame, scale: int, vector: str = "embedding", keep: Sequence[str] = ("vec_id", "label")) -> DataFrame:
    """``rows`` with the columns ``keep`` and ``units``: each component ``x`` as ``floor(scale * x)``.

    Vectors take no part if they are null or empty, hold null or non-finite components, differ in
    length from most, or are so long that their squares don't fit 64 bits.
    """
    lengths = rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count()
    usual = lengths.orderBy(F.desc("count"), "n").first()
    width = usual["n"] if usual else 0

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scaled = np.floor(batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), -1) * scale)
                with np.errstate(over="ignore", invalid="ignore"):
                    good = (scaled ** 2).sum(axis=1) <= _MOST_SQUARED  # false for null and non-finite ones too
                units = scaled[good].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(units) + 1) * width, pa.int32()), pa.array(units.ravel()))
                kept = batch.filter(pa.array(good))
                yield pa.record_batch([*kept.columns[1:], lists], names=[*kept.schema.names[1:], "units"])

    schema = T.StructType([*rows.select(*keep).schema.fields, T.StructField("units", T.ArrayType(T.IntegerType()))])
    return rows.where(F.size(vector) == width).where(F.size(vector) > 0).select(F.col(vector).alias("__vector"), *keep).mapInArrow(convert, schema)


def _limbs(x: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Parts of ``bits`` bits, lowest first; the last one carries the sign."""
    while x.size and (x.max() > 1 << bits or x.min() < -1 << bits):
        yield (x & ((1 << bits) - 1)).astype(np.float64)
        x = x >> bits
    yield x.astype(np.float64)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``a`` with all rows of ``b`` (int64, over the last axis), exactly.

    Floating-point matrix products are far faster than those of integers, and exact while no sum
    passes 2**53. So numbers are cut into limbs short enough for that, and int64 joins the parts.
    """
    bits = (53 - max(1, a.shape[-1]).bit_length()) // 2
    right = list(_limbs(b, bits))
    total = np.int64(0)
    for i, left in enumerate(_limbs(a, bits)):
        for j, other in enumerate(right):
            total = total + ((left @ np.swapaxes(other, -1, -2)).astype(np.int64) << np.int64(bits * (i + j)))
    return total
