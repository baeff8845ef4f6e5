"""Keyed-event state answered for all keys at once: as-of lookups with expiry (identity
resolution), end offsets of ingested topic partitions and word counts of topic records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.operators.core import bounded_broadcast, top_n_per_key

DAY = 86_400


def asof_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str, payload: Sequence[str],
                bucket_seconds: int = DAY) -> DataFrame:
    """Every ``left`` row with ``__match``: the ``payload`` of the ``right`` row with the same
    ``keys`` and the largest ``ts`` not after it (a right row at the same instant counts).

    Done in time buckets so that a busy key is not sorted in one task: inside a
    (keys, bucket) a window carries the last right row forward; a left row with none in
    its bucket takes the last right row of the key's earlier buckets, found by a window
    over the small per-(keys, bucket) summary.
    """
    keys = list(keys)
    bucket = F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds).alias("__bucket")
    rpay = F.struct(*[F.col(c) for c in payload], F.col(ts).alias("__ts"))
    lcols = [c for c in left.columns if c not in keys and c != ts]
    tagged_left = left.select(*keys, ts, bucket, F.lit(1).alias("__side"),
                              F.struct(*[F.col(c) for c in lcols]).alias("__l"),
                              F.lit(None).cast(right.select(rpay.alias("r")).schema["r"].dataType).alias("__r"))
    tagged_right = right.select(*keys, ts, bucket, F.lit(0).alias("__side"),
                                F.lit(None).cast(tagged_left.schema["__l"].dataType).alias("__l"),
                                rpay.alias("__r"))
    both = tagged_left.unionByName(tagged_right)
    within = Window.partitionBy(*keys, "__bucket").orderBy(ts, "__side").rowsBetween(Window.unboundedPreceding, 0)
    carried_in = both.withColumn("__in", F.last("__r", ignorenulls=True).over(within)).where(F.col("__side") == 1)
    summary = right.select(*keys, bucket, rpay.alias("r")).groupBy(*keys, "__bucket").agg(
        F.max_by("r", F.col("r.__ts")).alias("__last")
    )
    buckets = tagged_left.select(*keys, "__bucket").distinct().unionByName(summary.select(*keys, "__bucket")).distinct()
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.join(summary, [*keys, "__bucket"], "left").withColumn(
        "__prev", F.last("__last", ignorenulls=True).over(before)
    ).select(*keys, "__bucket", "__prev")
    joined = carried_in.join(carry, [*keys, "__bucket"], "left")
    return joined.select(*keys, ts, *[F.col(f"__l.{c}").alias(c) for c in lcols],
                         F.coalesce("__in", "__prev").alias("__match"))


def resolve_ids(lookups: DataFrame, syncs: DataFrame, ttls: DataFrame, direction: str = "forward") -> DataFrame:
    """Resolves ids through the latest cookie sync of each partner, if still live.

    ``forward`` maps ``(uid, partner_id, ts)`` to ``partner_uid``; ``reverse`` maps
    ``(partner_id, partner_uid, ts)`` to ``uid``. A sync at ``s`` is live on
    ``[s, s + ttl)``; a partner without a ttl gets 0, so its syncs expire at once.
    The two directions are separate lookups, never one shared key space.
    """
    if direction == "forward":
        keys, out = ["uid", "partner_id"], "partner_uid"
    elif direction == "reverse":
        keys, out = ["partner_id", "partner_uid"], "uid"
    else:
        raise ValueError(direction)
    matched = asof_latest(lookups.select(*keys, "ts"), syncs.select(*keys, out, "ts"), keys, "ts", [out])
    ttl = bounded_broadcast(ttls.select("partner_id", F.col("ttl").cast("double").alias("__ttl")))
    with_ttl = matched.join(ttl, "partner_id", "left")
    age = (F.unix_micros("ts") - F.unix_micros(F.col("__match.__ts"))) / 1e6
    live = F.col("__match").isNotNull() & (age < F.coalesce(F.col("__ttl"), F.lit(0.0)))
    return with_ttl.select(*keys, "ts", F.when(live, F.col(f"__match.{out}")).alias(f"resolved_{out}"))


def partition_offsets(records: DataFrame) -> DataFrame:
    """End offset (last offset + 1) and record count per topic partition."""
    return records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("records")
    ).orderBy("topic", "partition")


def with_lost_offsets(records: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Adds ``lost_before``: how many offsets directly before a record's have no record in its topic partition.

    Offsets are looked at in blocks, so a partition with most of the records is not sorted in one task.
    """
    blocked = records.withColumn("__block", F.floor(F.col("offset") / block))
    before = F.lag("offset").over(Window.partitionBy("topic", "partition", "__block").orderBy("offset"))
    ends = blocked.groupBy("topic", "partition", "__block").agg(F.max("offset").alias("__end"))
    carried = F.lag("__end").over(Window.partitionBy("topic", "partition").orderBy("__block"))
    carried = bounded_broadcast(ends.select("topic", "partition", "__block", carried.alias("__carried")))
    lost = F.col("offset") - F.coalesce("__before", "__carried") - 1
    return blocked.withColumn("__before", before).join(carried, ["topic", "partition", "__block"]).select(
        *records.columns, F.coalesce(lost, F.lit(0)).alias("lost_before"))


def topic_word_count(records: DataFrame, width: str = "10 seconds") -> DataFrame:
    """Space-separated words of record values per tumbling window of the record timestamp;
    works on a batch or a streaming DataFrame of topic records."""
    words = records.select("timestamp", F.explode(tx.space_tokens(F.col("value").cast("string"))).alias("word"))
    return words.groupBy(F.window("timestamp", width).start.alias("window_start"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def earliest_in_range(series: DataFrame, key: str, time: str, after: Column, before: Column, n: int,
                      version: str | None = None) -> DataFrame:
    """Per key, the ``n`` earliest points strictly between two times, with their place ``seq``.

    With ``version``, a point written more than once counts as its write with the largest version.
    """
    points = series.where((F.col(time) > after) & (F.col(time) < before))
    if version:
        rest = [c for c in series.columns if c not in (key, time)]
        points = points.groupBy(key, time).agg(F.max_by(F.struct(*rest), version).alias("__last")).select(key, time, "__last.*")
    return top_n_per_key(points, [key], [F.col(time).asc()], n, "seq")
