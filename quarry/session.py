"""Session settings the jobs rely on, and the shared folders they write to.

Jobs never pick a machine-local folder on a cluster: reliable checkpoints and written
tables go below ``spark.checkpoint.dir`` (or ``quarry.output.dir`` for tables). Only a
local-mode session with neither setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "quarry.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings every job depends on: UTC wall clock, adaptive execution with skew handling.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs need; returns the same session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as configured.

    Reads ``spark.checkpoint.dir``; stream checkpoints and stored tables live below this
    folder so that a later application finds them. (Spark's own RDD checkpoints go to a
    per-application sub-folder of it.) When it is unset, a local-mode session gets a fresh
    folder; any other session must configure one.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a shared folder; jobs that iterate or keep state need it"
            )
        configured = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        try:
            spark.conf.set(CHECKPOINT_DIR_CONF, configured)
        except Exception:
            # Some sessions reject core settings at runtime; the context setting below suffices.
            pass
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def output_dir(spark: SparkSession) -> str:
    """Folder for tables the jobs write: ``quarry.output.dir``, else beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    base = checkpoint_dir(spark)
    out = base.rstrip("/") + "/quarry-tables"
    spark.conf.set(OUTPUT_DIR_CONF, out)
    return out


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the output folder for one run of one job."""
    return f"{output_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str) -> str:
    """A stable path below the output folder, for tables that reruns must update in place."""
    return f"{output_dir(spark).rstrip('/')}/{name}"


def join_path(base: str, name: str) -> str:
    return os.path.join(base, name) if "://" not in base else base.rstrip("/") + "/" + name


def source_tag(base: str) -> str:
    """A short stable tag for an input folder, so tables updated in place per input do not mix."""
    import hashlib

    return hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:10]
