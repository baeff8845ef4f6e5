"""Removes lines that many documents share, with line counts kept in levelled sorted runs.

The runs hold ``(hi, lo, n)``: the 128-bit hash of a line's key and in how many documents the
line was found. A new batch leaves out, by an anti-join against the runs, the lines already
known to be frequent and adds the rest as a run of its own. When a level has ``fanout`` runs,
they are merged into one run of the next level. Every run is a written table, so a batch is
never counted again when executors are lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.llm import flat

KEY = ["hi", "lo"]
_KEYS_TYPE = "array<struct<hi:bigint,lo:bigint>>"


def _line_hash(line: bytes, min_chars: int) -> bytes | None:
    """Hash of the line without white space at its ends and with A-Z in lower case; None where
    the key has fewer than ``min_chars`` characters."""
    key = line.strip(flat.SPACE_BYTES)
    if len(key) < min_chars or min_chars > 1 and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key.lower())


def _distinct_keys(min_chars: int):
    def of_texts(texts: pa.Array) -> pa.Array:
        keys, ends = [], [0]
        for text in flat.as_bytes(texts):
            found = {_line_hash(line, min_chars) for line in text.split(b"\n")}
            found.discard(None)
            keys += sorted(found)
            ends.append(len(keys))
        halves = np.frombuffer(b"".join(keys), ">i8").astype(np.int64).reshape(-1, 2)
        pairs = pa.StructArray.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1])], names=KEY)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)
    return F.arrow_udf(of_texts, _KEYS_TYPE)


def _without(min_chars: int):
    def drop(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, counts = [], []
        for text, keys in zip(flat.as_bytes(texts), dropped.to_pylist()):
            lines = text.split(b"\n")
            if keys:
                gone = {np.array([k["hi"], k["lo"]], ">i8").tobytes() for k in keys}
                stay = [line for line in lines if _line_hash(line, min_chars) not in gone]
            else:
                stay = lines
            kept.append(b"\n".join(stay))
            counts.append((len(lines), len(lines) - len(stay)))
        counts = np.array(counts, np.int64).reshape(-1, 2)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts[:, 0]), pa.array(counts[:, 1])],
            names=["text", "n_lines", "n_dropped"])
    return F.arrow_udf(drop, "struct<text:string,n_lines:bigint,n_dropped:bigint>")


class LineRuns:
    """Levelled sorted runs of line hashes with document counts."""

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 3):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.levels: list[list[str]] = []

    def _write(self, run: DataFrame, level: int) -> None:
        path = session.fresh_path(self.spark, f"line-run-{level}")
        run.repartition(*KEY).sortWithinPartitions(*KEY).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("hi bigint, lo bigint, n bigint").parquet(*paths).groupBy(*KEY).agg(F.sum("n").alias("n"))

    def add(self, counts: DataFrame) -> None:
        """Adds a batch of ``(hi, lo, n)`` with one row per key. Lines that a run already shows
        to be frequent are left out, as further counts can't change them."""
        known = [path for level in self.levels for path in level]
        if known:
            frequent = self.spark.read.parquet(*known).where(F.col("n") >= self.min_docs).select(*KEY)
            counts = counts.join(frequent, KEY, "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1

    def frequent(self) -> DataFrame:
        """Keys ``(hi, lo)`` of the lines found in at least ``min_docs`` documents."""
        paths = [path for level in self.levels for path in level]
        return self._merged(paths).where(F.col("n") >= self.min_docs).select(*KEY)


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4,
                        text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, in any of them.

    Lines are compared without white space at their ends and with A-Z in lower case; lines with
    fewer than ``min_chars`` characters left always stay. Two columns are added: ``n_lines``
    (before dropping) and ``n_dropped``. A null text has one empty line and stays null. Each row
    is one document, repeated rows and null ids included. Other columns pass through.
    """
    spark = docs.sparkSession
    row = [F.col(id_col).alias("__row_id"), F.xxhash64(id_col, text).alias("__row_hash")]
    path = session.fresh_path(spark, "line-keys")
    (docs.select(*row, F.pmod("__row_hash", F.lit(batches)).alias("batch"), _distinct_keys(min_chars)(F.col(text)).alias("keys"))
     .write.parquet(path))
    keys = spark.read.parquet(path).select("__row_id", "__row_hash", "batch", F.inline("keys"))

    runs = LineRuns(spark, min_docs)
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch).groupBy(*KEY).agg(F.count("*").alias("n")))

    # A document's frequent lines are at most its own lines, so gathering them is bounded by it.
    dropped = (keys.join(runs.frequent(), KEY, "left_semi").groupBy("__row_id", "__row_hash")
               .agg(F.collect_set(F.struct(*KEY)).alias("__dropped_keys")))
    mine = docs.withColumn("__row_hash_of_text", F.xxhash64(id_col, text))
    joined = mine.join(dropped, (mine["__row_hash_of_text"] == dropped["__row_hash"])
                       & mine[id_col].eqNullSafe(dropped["__row_id"]), "left")
    result = joined.withColumn("__line_result", _without(min_chars)(F.col(text), F.col("__dropped_keys")))
    columns = [F.when(F.col(text).isNotNull(), F.col("__line_result.text")).alias(text) if c == text else mine[c]
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return result.select(*columns, "__line_result.n_lines", "__line_result.n_dropped")
