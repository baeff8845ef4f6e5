"""Jobs over the records of a message queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import session
from quarry.operators import keyed, profiles
from quarry.plans import inputs
from quarry.sources.sinks import stored, write_table


def partition_offsets(spark: SparkSession, base: str) -> DataFrame:
    return keyed.partition_offsets(inputs.table(spark, base, "topic_records"))


def topic_word_count(spark: SparkSession, base: str, topic: str = "messages") -> DataFrame:
    records = inputs.table(spark, base, "topic_records")
    return keyed.topic_word_count(records.where(records["topic"] == topic).withColumn("timestamp", records["timestamp"].cast("timestamp")))


def profile_snapshot(spark: SparkSession, base: str, quarantine_out: str | None = None) -> DataFrame:
    """Current profiles; values that aren't one JSON object are stored for inspection."""
    changes = stored(profiles.profile_changes(inputs.table(spark, base, "topic_records")), "profile-changes")
    unreadable = changes.where("change = 'unreadable'").selectExpr("'profiles' as topic", "partition", "offset", "value")
    write_table(unreadable, quarantine_out or session.fresh_path(spark, "profile-quarantine"))
    return profiles.current_profiles(changes)
