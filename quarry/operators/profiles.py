"""Customer profiles from a message topic whose records set or withdraw some of their fields."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def _object(text: str) -> dict | None:
    """The JSON object in ``text``, or None; of repeated names the last counts. Numbers aren't read."""
    try:
        value = json.loads(text, parse_int=float, parse_float=lambda _: 0.0, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


@F.arrow_udtf(returnType="key string, partition bigint, offset bigint, timestamp timestamp, change string, field string, value string")
class ReadChanges:
    """Turns each record into one row per field it changes.

    ``change`` is ``set``, ``withdraw``, ``withdraw all`` for a record without a value, and
    ``unreadable`` for a value that isn't one JSON object. Fields of another type than text or null
    give no row.
    """

    def eval(self, records: pa.RecordBatch) -> Iterator[pa.Table]:
        place, changes = [], []
        for i, text in enumerate(records.column("value").to_pylist()):
            if text is None:
                found = [("withdraw all", None, None)]
            elif (fields := _object(text)) is None:
                found = [("unreadable", None, text)]
            else:
                found = [("withdraw" if v is None else "set", name, v) for name, v in fields.items() if v is None or isinstance(v, str)]
            place += [i] * len(found)
            changes += found
        kept = records.select(["key", "partition", "offset", "timestamp"]).take(pa.array(place, pa.int64()))
        # Half of a surrogate pair is no character; it becomes a question mark.
        clean = lambda x: x if x is None else x.encode("utf-8", "replace").decode()
        columns = [pa.array([clean(change[i]) for change in changes], pa.string()) for i in range(3)]
        yield pa.table([*kept.columns, *columns], names=[*kept.schema.names, "change", "field", "value"])


def profile_changes(records: DataFrame, topic: str = "profiles") -> DataFrame:
    """All changes that the records of ``topic`` make, see ``ReadChanges``. Records without a key don't count;
    of copies of a record, the first by key, value and timestamp does."""
    keyed = records.where((F.col("topic") == topic) & F.col("key").isNotNull())
    once = keyed.groupBy("partition", "offset").agg(F.min(F.struct("key", "value", F.col("timestamp").cast("timestamp").alias("timestamp"))).alias("record"))
    return ReadChanges(once.select("record.key", "partition", "offset", "record.timestamp", "record.value").asTable())


def current_profiles(changes: DataFrame) -> DataFrame:
    """``(key, field, value, changed)``: the fields still set after all changes in the order of partition and offset.

    A field stands if its last change set it, later than the last record that withdrew all; so
    no task goes through a key's records one by one.
    """
    at = F.struct("partition", "offset")
    last = changes.where("change in ('set', 'withdraw')").groupBy("key", "field").agg(F.max_by(F.struct("change", "value", "timestamp", at.alias("at")), at).alias("last"))
    emptied = changes.where("change = 'withdraw all'").groupBy("key").agg(F.max(at).alias("emptied"))
    standing = last.where("last.change = 'set'").join(emptied, "key", "left").where(F.col("emptied").isNull() | (F.col("last.at") > F.col("emptied")))
    return standing.select("key", "field", "last.value", F.col("last.timestamp").alias("changed"))
