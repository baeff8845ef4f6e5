"""Loading the raw tables of a folder: one Parquet file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import join_path, prepare


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` below ``base``; accepts ``name.parquet`` as written by most exports."""
    prepare(spark)
    return spark.read.parquet(join_path(base, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrives in fewer partitions than the cluster has cores.

    Large inputs already come in many splits and pass through unchanged; a small file read
    as one split (one row group) would otherwise put all tokenising on one task.
    """
    spark = df.sparkSession
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the context: read the input as it is.
        return df
    if splits < cores:
        return df.repartition(cores)
    return df


def read_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Text files below ``path`` (a glob or a nested folder) as rows ``value``."""
    return spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)


def read_delimited(spark: SparkSession, path: str, schema, sep: str = "\t", header: bool = False) -> DataFrame:
    """Tab-, pipe- or ``sep``-separated files with a declared schema; fields that do not fit
    their type become NULL."""
    return spark.read.schema(schema).option("sep", sep).option("header", header).option("mode", "PERMISSIVE").csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred types; malformed rows are dropped. Inference reads the
    data an extra time, so declared schemas are preferred for large inputs."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("mode", "DROPMALFORMED").csv(path))


def read_columnar(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A Parquet or ORC table."""
    return spark.read.format(fmt).load(path)


def register_views(spark: SparkSession, base: str, names) -> list[str]:
    """Temporary views over the tables ``names`` of folder ``base``, for ``spark.sql``."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
    return list(names)


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A typed table from local rows of text fields (for small lookup tables and tests):
    each field is cast to its declared type, and a value that does not fit becomes NULL."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    fields = schema.fields if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema.fields
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    raw = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows], text)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])
