"""Deals a table into contiguous shards of nearly equal size.

Rows are ordered across tasks, each task adds up its own sizes, and one running sum over the
tasks' totals tells where in the whole table each of its rows begins. A row belongs to the shard
in which its middle lies, so a shard misses its target by one row at most.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.integer_vectors import stored
from quarry.operators.core import bounded_broadcast


def _running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task's number and, per row, the rows and the size before it within the task."""
    part, rows, size = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column(batch.schema.get_field_index("size")).to_numpy()
        ends = size + np.cumsum(sizes)
        added = [np.full(len(batch), part, np.int32), rows + np.arange(len(batch)), ends - sizes]
        yield pa.record_batch([*batch.columns, *added], names=[*batch.schema.names, "__part", "__row", "__before"])
        rows, size = rows + len(batch), int(ends[-1]) if len(batch) else size


def contiguous_shards(rows: DataFrame, n_shards: int, size: Column, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``rows`` with ``size``, ``shard`` (0 to ``n_shards - 1``) and ``slot``, the row's place in its shard.

    Shards follow each other in the order of the columns ``order``, nulls first; rows equal in these
    are ordered as they are read, and may lie on both sides of a cut. ``size`` must not be null or
    negative. A row larger than a shard's target leaves shards beside it short or empty. Columns
    named like the added ones are replaced.
    """
    sized = rows.drop("shard", "slot").withColumn("size", size.cast("bigint")).withColumn("__read", F.monotonically_increasing_id())
    ordered = sized.repartitionByRange(*order, "__read").sortWithinPartitions(*order, "__read").drop("__read")
    added = [T.StructField("__part", T.IntegerType()), T.StructField("__row", T.LongType()), T.StructField("__before", T.LongType())]
    placed = stored(ordered.mapInArrow(_running_sums, T.StructType([*ordered.schema.fields, *added])), "sizes-in-order")

    # One row per task.
    totals = placed.groupBy("__part").agg(F.count("*").alias("__rows"), F.sum("size").alias("__bytes"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__first_row"),
                           F.coalesce(F.sum("__bytes").over(earlier), F.lit(0)).alias("__first_byte"),
                           F.greatest(F.sum("__bytes").over(Window.partitionBy()), F.lit(1)).alias("__total"))
    middle = "cast(2 * (__first_byte + __before) + size as decimal(25,0))"
    dealt = placed.join(bounded_broadcast(starts), "__part").select(
        *sized.drop("__read").columns, (F.col("__first_row") + F.col("__row")).alias("__row"),
        F.expr(f"cast(least({middle} * {int(n_shards)} div (2 * cast(__total as decimal(25,0))), {int(n_shards) - 1}) as int)").alias("shard"))
    firsts = dealt.groupBy("shard").agg(F.min("__row").alias("__first"))
    return dealt.join(bounded_broadcast(firsts), "shard").select(
        *sized.drop("__read").columns, "shard", (F.col("__row") - F.col("__first")).alias("slot"))


def write_shards(rows: DataFrame, path: str, n_shards: int, size: Column, order: Sequence[str] = ("doc_id",)) -> None:
    """Writes each shard to its own folder ``shard=<number>`` below ``path``, in order of ``slot``."""
    shards = contiguous_shards(rows, n_shards, size, order)
    shards.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
