"""Exchange rates kept by day while late and corrected rates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.core import bounded_broadcast
from quarry.sources import versions


def merge_delivery(writes: DataFrame, path: str) -> DataFrame:
    """Adds a delivery of writes ``(write_id, pair, time, exchange_rate)`` to the table at ``path`` and
    returns the table, with ``day``.

    The table is partitioned by the day of ``time``. A delivery reads and extends only the days it
    has writes for, and writes that the table already holds are skipped, so repeating one adds nothing.
    """
    spark = writes.sparkSession
    new = writes.select("write_id", "pair", "time", "exchange_rate", F.to_date("time").alias("day")).dropDuplicates(["write_id"])
    if versions.committed(spark, path):
        table = spark.read.schema(new.schema).parquet(path)
        touched = table.join(bounded_broadcast(new.select("day").distinct()), "day", "left_semi")
        new = new.join(touched.select("day", "write_id"), ["day", "write_id"], "left_anti").select(*new.columns)
    new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)
    return spark.read.schema(new.schema).parquet(path)


def daily_candles(table: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing rate per pair and day. Of a point's writes the last one
    counts; a point whose last write has no rate is withdrawn."""
    last = table.groupBy("day", "pair", "time").agg(F.max_by("exchange_rate", "write_id").alias("rate")).where("rate is not null")
    return last.groupBy("pair", "day").agg(
        F.min_by("rate", "time").alias("open"), F.max("rate").alias("high"), F.min("rate").alias("low"), F.max_by("rate", "time").alias("close"),
        F.count("*").alias("points"))
