"""Log analytics over parsed server-log rows and access-log requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import text as tx


def daily_severity(log: DataFrame, k: int = 10) -> DataFrame:
    """Errors and warnings per UTC day; quiet days left out; errors, warnings desc, date asc."""
    per_day = log.groupBy(F.to_date("ts").alias("date")).agg(
        F.count_if(F.col("level") == "ERROR").alias("errors"),
        F.count_if(F.col("level") == "WARN").alias("warnings"),
    )
    return (
        per_day.where((F.col("errors") > 0) | (F.col("warnings") > 0))
        .orderBy(F.col("errors").desc(), F.col("warnings").desc(), F.col("date").asc())
        .limit(k)
    )


def top_ips(requests: DataFrame, contains: str = "4", k: int = 5) -> DataFrame:
    """Most frequent addresses containing ``contains``; ties by address."""
    hits = requests.where(F.col("ip").contains(contains)).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    return hits.orderBy(F.col("hits").desc(), F.col("ip").asc()).limit(k)


def hourly_visitors(requests: DataFrame) -> DataFrame:
    """Distinct ``(ip, agent)`` pairs per hour of day, any date."""
    return (
        requests.groupBy("hour")
        .agg(F.count_distinct("ip", "agent").alias("visitors"))
        .orderBy("hour")
    )


def hits_by_region(requests: DataFrame, ip_regions: DataFrame) -> DataFrame:
    """Requests per region, joining on the exact address.

    Requests are first counted per address (map-side), so a heavy-hitting address is one
    row before the join; addresses without a region are left out.
    """
    per_ip = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    joined = per_ip.join(ip_regions.select("ip", "region"), "ip")
    return joined.groupBy("region").agg(F.sum("hits").alias("hits")).orderBy(F.col("hits").desc(), "region")


def agent_token_counts(requests: DataFrame) -> DataFrame:
    """Space-separated agent tokens (empty ones kept), rarest first."""
    tokens = requests.select(F.explode(tx.space_tokens(F.col("agent"))).alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").asc(), F.col("token").asc())


def daily_unique_clients_approx(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct addresses per UTC day."""
    return (
        requests.groupBy(F.to_date("ts").alias("date"))
        .agg(F.approx_count_distinct("ip", rsd).alias("clients"))
        .orderBy("date")
    )


def request_rate_flags(requests: DataFrame, limit: int = 5) -> DataFrame:
    """Per ``(ip, second)`` with more than ``limit`` requests: the count and the calls after
    the ``limit``-th, which a limiter rejects (rejected calls count toward the limit)."""
    per_second = requests.groupBy("ip", F.date_trunc("second", "ts").alias("second")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    return per_second.where(F.col("requests") > limit).withColumn(
        "flagged", F.col("requests") - F.lit(limit)
    )


def daily_traffic(requests: DataFrame) -> DataFrame:
    """Requests, distinct visitors (address and agent), errors, bytes, busiest hour and most
    requested url per day.

    Each request is counted once under its hour, its visitor and its url, so the lines are parsed
    once and every figure comes from these counts.
    """
    fact = lambda kind, key: F.struct(F.lit(kind).alias("kind"), key.alias("key"))
    facts = requests.select(
        F.to_date("ts").alias("day"), (F.col("status") >= 400).cast("int").alias("error"), "bytes",
        F.inline(F.array(fact("hour", F.date_format("ts", "HH")), fact("visitor", F.concat_ws(" ", "ip", "agent")), fact("url", F.col("url")))))
    counts = facts.groupBy("day", "kind", "key").agg(
        F.count("*").alias("n"), F.sum("error").alias("errors"), F.sum("bytes").alias("bytes"))
    of = lambda kind, value: F.when(F.col("kind") == kind, value)
    top = lambda kind: F.min_by("key", of(kind, F.struct(-F.col("n"), F.col("key"))))
    return counts.groupBy("day").agg(
        F.sum(of("hour", F.col("n"))).alias("requests"), F.count(of("visitor", F.lit(1))).alias("visitors"),
        F.sum(of("hour", F.col("errors"))).alias("errors"), F.coalesce(F.sum(of("hour", F.col("bytes"))), F.lit(0)).alias("bytes"),
        top("hour").cast("int").alias("busiest_hour"), top("url").alias("top_url"))


def problem_digest(server_log: DataFrame) -> DataFrame:
    """Warnings and errors grouped by message with each run of digits as ``#``: how many, on how
    many days, first and last."""
    problems = server_log.where(F.col("level").isin("WARN", "ERROR"))
    daily = problems.groupBy("level", F.regexp_replace("message", "[0-9]+", "#").alias("problem"), F.to_date("ts").alias("day")).agg(
        F.count("*").alias("count"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    return daily.groupBy("level", "problem").agg(
        F.sum("count").alias("count"), F.count("*").alias("days"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def visits(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Visits from summaries ``(ip, agent, part, url, requests, errors, first, last)`` per client, stretch of
    ``gap_seconds`` and url. A visit goes on while its client's next request comes at most ``gap_seconds`` later."""
    client = ["ip", "agent"]
    stretches = parts.groupBy(*client, "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy(*client).orderBy("part")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    started = stretches.select(*client, "part", F.when(pause <= gap_seconds * 1_000_000, 0).otherwise(1).alias("new"))
    numbered = started.select(*client, "part", F.sum("new").over(in_order).alias("visit"))
    by_url = parts.join(numbered, [*client, "part"]).groupBy(*client, "visit", "url").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"), F.min("first").alias("first"), F.max("last").alias("last"))
    return by_url.groupBy(*client, "visit").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("requests").alias("requests"), F.count("*").alias("pages"),
        F.sum("errors").alias("errors"), F.min(F.struct("first", "url"))["url"].alias("entry_url"),
        F.min(F.struct(-F.unix_micros("last"), "url"))["url"].alias("exit_url")).drop("visit")
