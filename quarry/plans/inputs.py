"""Typed inputs derived from the raw tables of a folder, shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import articles as art
from quarry.sources import forum, logs, receipts
from quarry.sources.tables import read_table, spread


def articles(spark: SparkSession, base: str) -> DataFrame:
    """The accepted ``(doc_id, text)`` rows, spread over the cores before tokenising."""
    return art.parse_articles(spread(read_table(spark, base, "articles")))


def stop_words(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stop_words")


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw log lines, spread over the cores before the per-line regular expressions."""
    return spread(read_table(spark, base, "log_lines"))


def server_log(spark: SparkSession, base: str) -> DataFrame:
    return logs.parse_server_log(log_lines(spark, base))


def requests(spark: SparkSession, base: str) -> DataFrame:
    """The parsed access-log requests."""
    return logs.parse_access_log(log_lines(spark, base))


def receipt_documents(spark: SparkSession, base: str) -> DataFrame:
    """The de-duplicated fiscal documents."""
    return receipts.parse_documents(spread(read_table(spark, base, "receipts_json")))


def posts(spark: SparkSession, base: str) -> DataFrame:
    return forum.parse_posts(spread(read_table(spark, base, "forum_dump")))


def users(spark: SparkSession, base: str) -> DataFrame:
    return forum.parse_users(spread(read_table(spark, base, "forum_dump")))


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)
