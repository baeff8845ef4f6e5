"""Distinct clients over any range of days, from one small summary stored per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers estimate within about 0.8% (one standard error), in 16 KB a day.
LOG_REGISTERS = 14


def add_days(requests: DataFrame, path: str) -> DataFrame:
    """Adds a HyperLogLog sketch of the addresses of each day in ``requests(ts, ip)`` to the table at
    ``path`` and returns the table ``(date, clients)``.

    Sketches of one day merge without counting anyone twice. So late requests of a stored day may
    come with a later delivery, and a delivery may be repeated.
    """
    days = requests.groupBy(F.to_date("ts").alias("date")).agg(F.hll_sketch_agg("ip", LOG_REGISTERS).alias("clients"))
    days.coalesce(1).write.mode("append").parquet(path)
    return requests.sparkSession.read.schema(days.schema).parquet(path)


def clients_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """One row ``clients``: distinct clients of the days from ``first`` to ``last``, both included."""
    return sketches.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("clients")), F.lit(0)).alias("clients"))


def trailing_clients(sketches: DataFrame, spans: Sequence[tuple[str, int]]) -> DataFrame:
    """``(date, *names)``: per stored day, the distinct clients of each of ``spans(name, days)`` that ends with it."""
    longest = max(days for _, days in spans)
    later = sketches.select("clients", "date", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("age"))
    counted = later.select("clients", "age", F.date_add("date", F.col("age")).alias("date")).join(sketches.select("date").distinct(), "date")
    estimate = lambda days: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("clients"))))
    return counted.groupBy("date").agg(*[estimate(days).alias(name) for name, days in spans])
