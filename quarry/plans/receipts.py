"""Receipt jobs over the fiscal-document JSON lines of a folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import session
from quarry.operators import receipts as ops
from quarry.plans import inputs
from quarry.sources import receipts as src
from quarry.sources import versions
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table, spread

log = logging.getLogger(__name__)

NARROW_SCHEMA = T.StructType([
    T.StructField("user_inn", T.StringType()),
    T.StructField("subtype", T.StringType()),
    T.StructField("total_sum", T.LongType()),
])


def ingest_receipts(spark: SparkSession, base: str, out: str | None = None,
                    quarantine_out: str | None = None) -> DataFrame:
    """Parses fiscal documents, keeps one copy per ``oid``, stores documents and the
    quarantined lines as Parquet. Each run writes a new version of both tables and readers
    take the newest committed one, so a rerun never duplicates documents and a run that
    stops before its commit is ignored."""
    tag = session.source_tag(base)
    raw = spread(read_table(spark, base, "receipts_json"))
    docs_root = out or session.table_path(spark, f"receipts-{tag}")
    bad_root = quarantine_out or session.table_path(spark, f"receipts-quarantine-{tag}")
    write_table(src.quarantine(raw), versions.new_version(bad_root), mode="errorifexists")
    docs_path = write_table(src.parse_documents(raw), versions.new_version(docs_root), mode="errorifexists")
    return spark.read.parquet(docs_path)


def _narrow(spark: SparkSession, base: str) -> DataFrame:
    return inputs.receipt_documents(spark, base).select("user_inn", "subtype", "total_sum")


def top_sellers(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    """Top taxpayers by receipt amount, answered from text, ORC and Parquet copies of the
    narrowed documents; the three answers must agree, and the Parquet one is returned."""
    # The documents are parsed once, into the Parquet copy; the text and ORC copies are
    # written from it, reading only its three columns.
    parquet_path = write_table(_narrow(spark, base), session.fresh_path(spark, "receipts-narrow-parquet"))
    narrow = spark.read.parquet(parquet_path)
    answers = {}
    for fmt in ("text", "orc", "parquet"):
        path = parquet_path if fmt == "parquet" else write_table(
            narrow, session.fresh_path(spark, f"receipts-narrow-{fmt}"), fmt)
        if fmt == "text":
            stored = (spark.read.schema(NARROW_SCHEMA).option("sep", "\t")
                      .option("nullValue", "\\N").csv(path))
        else:
            stored = spark.read.format(fmt).load(path)
        answers[fmt] = ops.top_sellers(stored, k)
    rows = {fmt: [tuple(r) for r in df.collect()] for fmt, df in answers.items()}
    if len({tuple(v) for v in rows.values()}) != 1:
        raise AssertionError(f"stored copies disagree: {rows}")
    log.info("top_sellers agrees over text, orc and parquet: %s", rows["parquet"])
    return answers["parquet"]


def best_day_of_month(spark: SparkSession, base: str) -> DataFrame:
    return ops.best_day_of_month(inputs.receipt_documents(spark, base))


def morning_heavy_sellers(spark: SparkSession, base: str, split_hour: int = 13, k: int = 50) -> DataFrame:
    return ops.morning_heavy_sellers(inputs.receipt_documents(spark, base), split_hour, k)


def shift_violations(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    return ops.shift_violations(inputs.receipt_documents(spark, base), k)


def receipt_cells(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Receipt cells stored sorted by row key (range-partitioned, so each file holds one key
    range and a prefix scan reads few files)."""
    cells = ops.receipt_cells(inputs.receipt_documents(spark, base))
    path = out or session.fresh_path(spark, "receipt_cells")
    write_table(cells.orderBy("row_key"), path)
    return spark.read.parquet(path)


def cell_prefix_scan(spark: SparkSession, base: str, prefix: str | None = None,
                     family: str = "receipt") -> DataFrame:
    """Cells of row keys under ``prefix`` (default: the busiest taxpayer's id and ``#``)."""
    cells = receipt_cells(spark, base)
    if prefix is None:
        top = ops.busiest_taxpayer(cells).first()
        if top is None:
            return ops.cell_prefix_scan(cells.where(F.lit(False)), "", family)
        prefix = top["user_inn"] + "#"
    return ops.cell_prefix_scan(cells, prefix, family)


def register_profile(spark: SparkSession, base: str) -> DataFrame:
    return ops.register_profile(inputs.receipt_documents(spark, base))


def quarantined_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Fiscal lines that are not one JSON object (truncated or garbled deliveries), unchanged."""
    return src.quarantine(spread(read_table(spark, base, "receipts_json")))


def register_shift_gaps(spark: SparkSession, base: str) -> DataFrame:
    return ops.shift_gaps(inputs.receipt_documents(spark, base))


def taxpayer_weekly_statement(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Weekly figures per taxpayer, stored partitioned by week."""
    statement = ops.weekly_statement(inputs.receipt_documents(spark, base))
    path = out or session.fresh_path(spark, "weekly-statement")
    statement.hint("rebalance", "week").write.mode("errorifexists").partitionBy("week").parquet(path)
    return spark.read.schema(statement.schema).parquet(path).select(*statement.columns)


def shift_statements(spark: SparkSession, base: str) -> DataFrame:
    return ops.shift_statements(inputs.receipt_documents(spark, base))
