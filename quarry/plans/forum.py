"""Q&A-site jobs over the XML dump lines of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.operators import forum as ops
from quarry.plans import inputs
from quarry.sources.sinks import read_partitioned, write_partitioned, write_table
from quarry.sources.tables import read_table, spread


def ingest_forum_posts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stores the posts partitioned by year and month, replacing only the partitions
    present in this input; returns the stored rows."""
    root = out or session.table_path(spark, f"forum-posts-{session.source_tag(base)}")
    posts = inputs.posts(spark, base)
    write_partitioned(posts, root, ["year", "month"])
    return read_partitioned(spark, root, ["year", "month"], posts.schema)


def ingest_forum_users(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stores the users as Parquet; returns the stored rows."""
    path = out or session.fresh_path(spark, "forum-users")
    write_table(inputs.users(spark, base), path)
    return spark.read.parquet(path)


def posts_per_month(spark: SparkSession, base: str) -> DataFrame:
    return ops.posts_per_month(inputs.posts(spark, base))


def tag_rank_shift(spark: SparkSession, base: str, year: int = 2016, since: int = 2009, k: int = 10) -> DataFrame:
    return ops.tag_rank_shift(inputs.posts(spark, base), year, since, k)


def activity_by_age(spark: SparkSession, base: str) -> DataFrame:
    return ops.activity_by_age(inputs.posts(spark, base), inputs.users(spark, base))


def posts_in_month(spark: SparkSession, base: str, month: str = "2016-07") -> DataFrame:
    """Posts of one ``YYYY-MM`` month, read from the stored table partitioned by year and month,
    so only that month's folder is scanned."""
    stored = ingest_forum_posts(spark, base)
    year = int(month[:4])
    return stored.where((F.col("year") == year) & (F.col("month") == month))


def tag_response_times(spark: SparkSession, base: str) -> DataFrame:
    return ops.tag_response_times(inputs.posts(spark, base))


def tag_expert_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return ops.tag_experts(inputs.posts(spark, base))


def forum_attribute_profile(spark: SparkSession, base: str) -> DataFrame:
    return ops.attribute_profile(spread(read_table(spark, base, "forum_dump")))
