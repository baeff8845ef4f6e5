"""Running a streaming query to completion and reading its final result.

Every micro-batch is written by ``foreachBatch`` as a new committed version below its own
folder ``batch-<id>``. A batch replayed after a failure writes another version of the same
batch, and readers take only the newest committed version of each batch, so replays never
add rows and nothing is deleted. The final answer is read back according to the output mode.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import session
from quarry.sources import versions


def stream_table(spark: SparkSession, base: str, name: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """The table ``name`` below ``base`` read as a file stream (new files become new batches)."""
    session.prepare(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = session.join_path(base, f"{name}.parquet")
    if _is_directory(spark, path):
        # New files may land in sub-folders (one per delivery); pick them up at any depth.
        return reader.option("recursiveFileLookup", "true").parquet(path)
    # A table kept as one file: stream its folder, admitting only files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def locations(spark: SparkSession, name: str, base: str) -> tuple[str, str]:
    """Checkpoint and sink folders of stream ``name`` over input ``base`` (stable, so a
    rerun resumes from the checkpoint)."""
    tag = session.source_tag(base)
    checkpoint = f"{session.checkpoint_dir(spark).rstrip('/')}/streams/{name}-{tag}"
    sink = session.table_path(spark, f"stream-{name}-{tag}")
    return checkpoint, sink


def run_available(result: DataFrame, mode: str, checkpoint: str, sink: str) -> None:
    """Runs ``result`` with ``availableNow`` until the input is drained."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    query = (
        result.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(batch: DataFrame, sink: str, batch_id: int) -> str:
    """Writes one micro-batch as a new version of its batch folder."""
    path = versions.new_version(f"{sink.rstrip('/')}/batch-{batch_id:012d}")
    batch.write.mode("errorifexists").parquet(path)
    return path


def read_batches(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame | None:
    """Rows of the newest committed version of every batch, with ``__batch``; None if none."""
    paths = []
    for name in versions.children(spark, sink, "batch-"):
        current = versions.latest(spark, f"{sink.rstrip('/')}/{name}")
        if current is not None:
            paths.append(current)
    if not paths:
        return None
    batch_id = F.regexp_extract(F.col("_metadata.file_path"), r"batch-(\d+)/", 1).cast("long")
    return spark.read.schema(schema).parquet(*paths).withColumn("__batch", batch_id)


def final_rows(spark: SparkSession, sink: str, schema: T.StructType, mode: str,
               keys: Sequence[str] = ()) -> DataFrame:
    """The final answer: last batch (complete), all rows (append) or the latest row per key
    (update)."""
    rows = read_batches(spark, sink, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    names = [f.name for f in schema.fields]
    if mode == "complete":
        last = rows.agg(F.max("__batch")).first()[0]
        return rows.where(F.col("__batch") == last).select(*names)
    if mode == "update":
        latest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("__batch").desc()))
        return rows.withColumn("__rn", latest).where(F.col("__rn") == 1).select(*names)
    return rows.select(*names)


def run_to_completion(spark: SparkSession, result: DataFrame, name: str, base: str, mode: str,
                      keys: Sequence[str] = (), checkpoint: str | None = None,
                      sink: str | None = None) -> DataFrame:
    """Runs the stream to completion (resuming from its checkpoint) and returns the final rows."""
    default_checkpoint, default_sink = locations(spark, name, base)
    checkpoint, sink = checkpoint or default_checkpoint, sink or default_sink
    run_available(result, mode, checkpoint, sink)
    schema = T.StructType(list(result.schema.fields))
    return final_rows(spark, sink, schema, mode, keys)


# Keeps keyed state on the executors' disks instead of in their memory, and ends a run when the
# input is drained: timers that are due later fire with the next data.
_STATEFUL = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@contextmanager
def stateful(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk. The session's settings are put back afterwards."""
    before = {key: spark.conf.get(key, None) for key in _STATEFUL}
    try:
        for key, value in _STATEFUL.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_state(spark: SparkSession, checkpoint: str, **options: str) -> DataFrame | None:
    """The state of a stream's last committed batch, ``(key, value, ...)``; None if it never had input.

    Its size is that of the state, however many runs and batches led to it.
    """
    if not versions.children(spark, f"{checkpoint.rstrip('/')}/state"):
        return None
    return spark.read.format("statestore").options(**options).load(checkpoint)


def run_to_state(spark: SparkSession, groups: DataFrame, name: str, base: str, checkpoint: str | None = None) -> DataFrame:
    """Runs a streaming aggregation until the input is drained and returns all its groups, read from
    the checkpoint. Batches write nothing else.

    ``groups`` has the grouping columns first, then aggregates that are their own state (count, sum, min
    and max), each kind once: the checkpoint names them by kind.
    """
    checkpoint = checkpoint or locations(spark, name, base)[0]
    with stateful(spark):
        query = groups.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    state = read_state(spark, checkpoint)
    if state is None:
        return spark.createDataFrame([], groups.schema)
    columns = state.select("key.*", "value.*")
    if len(columns.columns) != len(groups.columns) or len({*state.select("value.*").columns}) != len(state.select("value.*").columns):
        raise ValueError(f"the aggregates of {name} can't be read from its state")
    return columns.toDF(*[f"_{i}" for i in range(len(columns.columns))]).select(
        *[F.col(f"_{i}").cast(field.dataType).alias(field.name) for i, field in enumerate(groups.schema)])
