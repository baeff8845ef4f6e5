"""Jobs over the exchange rates of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.operators import keyed
from quarry.operators import rates as ops
from quarry.plans import inputs


def exchange_rate_range(spark: SparkSession, base: str, after: str = "2024-02-01 00:00:00",
                        before: str = "2024-02-08 00:00:00", n: int = 4) -> DataFrame:
    """The ``n`` earliest rates of every currency pair strictly between two times (UTC)."""
    rates = inputs.table(spark, base, "exchange_rates")
    kind = dict(rates.dtypes)["time"]
    found = keyed.earliest_in_range(rates, "pair", "time", F.lit(after).cast(kind), F.lit(before).cast(kind), n, "write_id")
    return found.select("pair", "seq", F.col("time").cast("timestamp").alias("time"), "exchange_rate")


def daily_exchange_rates(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Daily rates per currency pair, after the folder's writes are merged into the table at ``out``
    (by default one table per folder, which reruns extend)."""
    writes = inputs.table(spark, base, "exchange_rates")
    table = ops.merge_delivery(writes, out or session.table_path(spark, f"exchange-rates-{session.source_tag(base)}"))
    return ops.daily_candles(table)
