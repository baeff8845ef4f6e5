"""Log jobs over the raw log lines of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import session
from quarry.operators import logs as ops
from quarry.operators import reach
from quarry.plans import inputs
from quarry.sources.sinks import write_table


def ingest_server_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Parses server-log lines and stores them as Parquet; returns the stored rows."""
    path = out or session.fresh_path(spark, "server_log")
    write_table(inputs.server_log(spark, base), path)
    return spark.read.parquet(path)


def ingest_access_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Parses access-log lines and stores the requests as Parquet; returns the stored rows."""
    path = out or session.fresh_path(spark, "access_log")
    write_table(inputs.requests(spark, base), path)
    return spark.read.parquet(path)


def daily_severity(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return ops.daily_severity(inputs.server_log(spark, base), k)


def top_ips(spark: SparkSession, base: str, contains: str = "4", k: int = 5) -> DataFrame:
    return ops.top_ips(inputs.requests(spark, base), contains, k)


def hourly_visitors(spark: SparkSession, base: str) -> DataFrame:
    return ops.hourly_visitors(inputs.requests(spark, base))


def agent_token_counts(spark: SparkSession, base: str) -> DataFrame:
    return ops.agent_token_counts(inputs.requests(spark, base))


def daily_unique_clients_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    return ops.daily_unique_clients_approx(inputs.requests(spark, base), rsd)


def request_rate_flags(spark: SparkSession, base: str, limit: int = 5) -> DataFrame:
    return ops.request_rate_flags(inputs.requests(spark, base), limit)


def daily_traffic_report(spark: SparkSession, base: str) -> DataFrame:
    return ops.daily_traffic(inputs.requests(spark, base))


def server_problem_digest(spark: SparkSession, base: str) -> DataFrame:
    return ops.problem_digest(inputs.server_log(spark, base))


def hits_by_region(spark: SparkSession, base: str) -> DataFrame:
    return ops.hits_by_region(inputs.requests(spark, base), inputs.table(spark, base, "ip_regions").distinct())


def trailing_active_clients(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clients per day and over the 7 and 30 days up to it, from the summaries stored at ``out``."""
    sketches = reach.add_days(inputs.requests(spark, base), out or session.fresh_path(spark, "daily-clients"))
    return reach.trailing_clients(sketches, [("day_clients", 1), ("week_clients", 7), ("month_clients", 30)])
