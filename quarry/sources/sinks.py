"""Writers: Parquet and other formats, delimited text, and partitioned tables that runs extend."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import session


# Spark's text writer trims values unless told otherwise.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read again: its lineage ends there, and a lost executor
    costs no more than the tasks it ran."""
    path = session.fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Create-table-as-select into ``path`` in ``fmt`` (parquet, orc, text-delimited csv).
    An existing ``path`` is an error unless another ``mode`` is asked for."""
    writer = df.write.mode(mode)
    if fmt in ("text", "csv", "tsv"):
        writer.options(**_KEEP_SPACES).option("sep", "\t").option("header", "false").option("nullValue", "\\N").csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_delimited(df: DataFrame, path: str, sep: str = "\t", files: int | None = None,
                    header: bool = False) -> str:
    """Tab- (or ``sep``-) separated folder; ``files`` bounds the number of part files."""
    out = df.coalesce(files) if files else df
    out.write.mode("errorifexists").options(**_KEEP_SPACES).option("sep", sep).option("header", header).csv(path)
    return path


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str]) -> str:
    """Adds ``df`` to the table at ``path``, partitioned by ``cols`` and then by ``run``; returns the
    new run. Rows with a NULL partition value are dropped first.

    :func:`read_partitioned` serves each partition from its latest run. So a run replaces exactly
    the partitions present in its input, and no earlier file is removed.
    """
    run = f"{time.time_ns() // 1000:016d}-{uuid.uuid4().hex[:8]}"
    # Rows of one partition value meet first, so that not every task writes a file for each.
    (df.dropna(subset=list(cols)).hint("rebalance", *cols).withColumn("run", F.lit(run))
     .write.mode("append").partitionBy(*cols, "run").parquet(path))
    return run


def read_partitioned(spark: SparkSession, path: str, cols: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current rows, of ``schema``, of a table written by :func:`write_partitioned`. A filter on
    ``cols`` reads the folders of the partitions it asks for only."""
    table = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).parquet(path)
    latest = table.groupBy(*cols).agg(F.max("run").alias("run"))
    return table.join(latest, [*cols, "run"], "left_semi").select(*schema.names)
