"""Text jobs over the article lines of a folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import session
from quarry.operators import text as ops
from quarry.plans import inputs
from quarry.sources import articles as art
from quarry.sources.sinks import write_delimited, write_table
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)


def ingest_articles(spark: SparkSession, base: str, out: str | None = None,
                    figures: dict | None = None) -> DataFrame:
    """Parses article lines, stores the accepted rows as Parquet and counts rejected lines
    as a side figure of the same pass. Returns the stored rows."""
    raw = read_table(spark, base, "articles")
    seen = Observation("articles")
    observed = raw.observe(seen, art.rejected_count())
    path = out or session.fresh_path(spark, "articles")
    write_table(art.parse_articles(observed), path)
    rejected = seen.get.get("rejected", 0)
    log.info("articles: %s rejected lines", rejected)
    if figures is not None:
        figures["rejected"] = rejected
    return spark.read.parquet(path)


def token_positions(spark: SparkSession, base: str) -> DataFrame:
    return ops.token_positions(inputs.articles(spark, base))


def word_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Word frequencies, exported as a tab-separated folder and read back from it."""
    counts = ops.word_counts(inputs.articles(spark, base))
    path = out or session.fresh_path(spark, "word_counts")
    write_delimited(counts, path)
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
    stored = spark.read.schema(schema).option("sep", "\t").csv(path)
    return stored.orderBy(F.col("count").desc(), F.col("word").asc())


def nth_frequent_word(spark: SparkSession, base: str, n: int = 7) -> DataFrame:
    return ops.nth_frequent_word(inputs.articles(spark, base), n)


def stop_word_share(spark: SparkSession, base: str) -> DataFrame:
    return ops.stop_word_share(inputs.articles(spark, base), inputs.stop_words(spark, base))


def proper_nouns(spark: SparkSession, base: str) -> DataFrame:
    return ops.proper_nouns(inputs.articles(spark, base))


def name_counts(spark: SparkSession, base: str) -> DataFrame:
    return ops.name_counts(inputs.articles(spark, base), inputs.stop_words(spark, base))


def anagram_groups(spark: SparkSession, base: str) -> DataFrame:
    return ops.anagram_groups(inputs.articles(spark, base), inputs.stop_words(spark, base))


def tf_idf(spark: SparkSession, base: str) -> DataFrame:
    return ops.tf_idf(inputs.articles(spark, base), inputs.stop_words(spark, base))


def word_continuations(spark: SparkSession, base: str, word: str | None = None) -> DataFrame:
    return ops.word_continuations(inputs.articles(spark, base), word)


def collocations_npmi(spark: SparkSession, base: str, min_count: int = 500, k: int = 39) -> DataFrame:
    return ops.collocations_npmi(inputs.articles(spark, base), inputs.stop_words(spark, base), min_count, k)


def bigram_npmi_by_tokens(spark: SparkSession, base: str, min_count: int = 500, k: int = 38) -> DataFrame:
    return ops.bigram_npmi_by_tokens(inputs.articles(spark, base), inputs.stop_words(spark, base), min_count, k)


def frequency_tiers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Word tiers, stored partitioned by tier so a lookup reads one tier folder."""
    tiers = ops.frequency_tiers(inputs.articles(spark, base))
    path = out or session.fresh_path(spark, "frequency_tiers")
    tiers.write.mode("errorifexists").partitionBy("tier").parquet(path)
    return spark.read.schema(tiers.schema).parquet(path).select("tier", "word", "count")


def capitalised_counts(spark: SparkSession, base: str, observation: Observation | None = None) -> DataFrame:
    """Capitalised word counts, stored once; their grand total is logged and is in ``observation``."""
    seen = observation or Observation("capitalised")
    path = write_table(ops.capitalised_counts(inputs.articles(spark, base), seen), session.fresh_path(spark, "capitalised"))
    log.info("capitalised words in all: %s", seen.get["total"])
    return spark.read.schema("word string, count bigint").parquet(path).orderBy(F.col("count").desc(), F.col("word").asc())
