"""Versioned folders: tables that reruns update are written as new versions, never replaced.

A version is a hidden sub-folder ``_v-<millis>-<id>`` of the table folder; it counts once
its writer committed (Spark's ``_SUCCESS`` marker). Readers take the newest committed
version, so an interrupted run is ignored and nothing written earlier is ever removed;
pruning old versions is left to the table's owner.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

PREFIX = "_v-"


def new_version(root: str) -> str:
    """A fresh version path below ``root`` (sorts after every earlier version)."""
    return f"{root.rstrip('/')}/{PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def children(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` (empty if ``path`` is missing)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith(prefix))


def committed(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return fs.exists(p)


def latest(spark: SparkSession, root: str) -> str | None:
    """The newest committed version of ``root``, or None."""
    for name in reversed(children(spark, root, PREFIX)):
        path = f"{root.rstrip('/')}/{name}"
        if committed(spark, path):
            return path
    return None
