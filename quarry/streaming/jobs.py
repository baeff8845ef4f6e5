"""Streaming jobs over table folders read as file streams.

Each job applies the same column logic as its batch counterpart to ``readStream`` input,
keeps its state (aggregates, de-duplication keys, per-user sessions) in the checkpoint and
ends once the available files are consumed. A rerun resumes from the checkpoint and adds
nothing for files already processed.

Rows count however late they arrive. Jobs that take a ``watermark`` can bound their state by
dropping rows that lag further behind; it is off unless given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from quarry import session
from quarry.functions import agents
from quarry.functions import text as tx
from quarry.operators import graph as gops
from quarry.operators import keyed, music
from quarry.operators import logs as logs_ops
from quarry.sources import articles as art
from quarry.sources import logs, receipts
from quarry.streaming.runner import (final_rows, locations, read_state, run_available, run_to_completion, run_to_state, stateful,
                                     stream_table, write_batch)

LINES = T.StructType([T.StructField("line", T.StringType())])
FILE_LINES = T.StructType([T.StructField("file", T.StringType()), T.StructField("line", T.StringType())])
PLAYS = T.StructType([T.StructField(c, T.LongType()) for c in ("user_id", "artist_id", "track_id", "ts")])
FRIEND_LISTS = T.StructType([T.StructField("user", T.LongType()),
                             T.StructField("friends", T.ArrayType(T.LongType()))])


def _timed(rows: DataFrame, column: str, watermark: str | None) -> DataFrame:
    return rows.withWatermark(column, watermark) if watermark else rows


def receipts_running_total(spark: SparkSession, base: str, checkpoint: str | None = None) -> DataFrame:
    """Distinct receipt documents and their summed amount over fiscal lines read as a stream.

    Of copies of a document, the one whose line sorts first counts, however far apart they arrive; the
    state holds that line's amount per document.
    """
    lines = stream_table(spark, base, "receipts_json", LINES)
    docs = receipts.documents_with_line(lines).where(F.col("subtype") == "receipt")
    copies = docs.groupBy("oid").agg(F.min(F.struct("line", "total_sum")).alias("first"))
    once = run_to_state(spark, copies, "receipt_amounts", base, checkpoint)
    return once.agg(F.count(F.lit(1)).alias("documents"), F.sum("first.total_sum").alias("total"))


def _server_log(spark: SparkSession, base: str) -> DataFrame:
    return logs.parse_server_log(stream_table(spark, base, "log_lines", FILE_LINES))


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return logs.parse_access_log(stream_table(spark, base, "log_lines", FILE_LINES))


def windowed_word_count(spark: SparkSession, base: str, width: str = "10 seconds", watermark: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Space-separated message words per tumbling event-time window of the server log."""
    log = _timed(_server_log(spark, base), "ts", watermark)
    words = log.select("ts", F.explode(tx.space_tokens(F.col("message"))).alias("word"))
    counts = words.groupBy(F.window("ts", width).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return run_to_state(spark, counts, "windowed_words", base, checkpoint).select(F.col("w.start").alias("window_start"), "word", "count")


def running_word_count(spark: SparkSession, base: str, min_len: int = 4, k: int = 10, checkpoint: str | None = None) -> DataFrame:
    """Cumulative counts of lower-cased words of ``min_len``+ characters over articles read as
    a stream; the final answer is the top ``k`` (ties by word)."""
    docs = art.parse_articles(stream_table(spark, base, "articles", LINES))
    words = docs.select(F.explode(tx.boundary_tokens(F.col("text"))).alias("word")).where(F.length("word") >= min_len)
    counts = run_to_state(spark, words.groupBy("word").agg(F.count(F.lit(1)).alias("count")), "running_words", base, checkpoint)
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


def segment_reach(spark: SparkSession, base: str, rsd: float = 0.01,
                  checkpoint: str | None = None, sink: str | None = None) -> DataFrame:
    """HyperLogLog estimate of distinct addresses per overlapping agent segment."""
    requests = _requests(spark, base)
    tagged = requests.select("ip", F.explode(agents.segments(F.col("agent"))).alias("segment"))
    reach = tagged.groupBy("segment").agg(F.approx_count_distinct("ip", rsd).alias("clients"))
    final = run_to_completion(spark, reach, "segment_reach", base, "complete", checkpoint=checkpoint, sink=sink)
    return final.where(F.col("clients") > 0).orderBy(F.col("clients").desc(), F.col("segment"))


def family_reach(spark: SparkSession, base: str, rsd: float = 0.01,
                 checkpoint: str | None = None, sink: str | None = None) -> DataFrame:
    """HyperLogLog estimate of distinct addresses per device, browser and OS family."""
    requests = _requests(spark, base)
    tagged = requests.select("ip", F.explode(agents.families(F.col("agent"))).alias("f"))
    reach = tagged.groupBy(F.col("f.kind").alias("kind"), F.col("f.family").alias("family")).agg(
        F.approx_count_distinct("ip", rsd).alias("clients")
    )
    final = run_to_completion(spark, reach, "family_reach", base, "complete", checkpoint=checkpoint, sink=sink)
    return final.orderBy("kind", F.col("clients").desc(), "family")


def request_rate_flags_stream(spark: SparkSession, base: str, limit: int = 5, watermark: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Per-address, per-second request counts kept in streaming state; the final rows are the
    address-seconds above ``limit`` with the calls a limiter rejects."""
    requests = _timed(_requests(spark, base), "ts", watermark)
    per_second = requests.groupBy("ip", F.window("ts", "1 second").alias("w")).agg(F.count(F.lit(1)).alias("requests"))
    final = run_to_state(spark, per_second, "requests_per_second", base, checkpoint).select("ip", F.col("w.start").alias("second"), "requests")
    return final.where(F.col("requests") > limit).withColumn("flagged", F.col("requests") - F.lit(limit))


# Records as stored tables hold them: text, and times without a zone (UTC).
RAW_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.LongType()), T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()), T.StructField("timestamp", T.TimestampNTZType()),
])

def topic_word_count_stream(spark: SparkSession, base: str, topic: str = "messages", width: str = "10 seconds",
                            watermark: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Word counts per time window over one topic's records, read as a stream."""
    records = stream_table(spark, base, "topic_records", RAW_RECORDS).where(F.col("topic") == topic)
    timed = _timed(records.withColumn("timestamp", F.col("timestamp").cast("timestamp")), "timestamp", watermark)
    words = timed.select("timestamp", F.explode(tx.space_tokens(F.col("value"))).alias("word"))
    counts = words.groupBy(F.window("timestamp", width).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return run_to_state(spark, counts, f"topic_words-{topic}", base, checkpoint).select(F.col("w.start").alias("window_start"), "word", "count")


SESSIONS = "user_id bigint, first bigint, last bigint, plays bigint"
# So many neighbouring ids share a state: each call into Python costs as much as hundreds of plays.
USERS_PER_STATE = 1000


def _merge_sessions(known: np.ndarray, times: np.ndarray, ttl: int) -> np.ndarray:
    """Sessions, rows of first time, last time and plays, from known ones and the times of further plays."""
    every = np.concatenate([known, np.stack([times, times, np.ones_like(times)], axis=1)])
    every = every[np.argsort(every[:, 0], kind="stable")]
    ends = np.maximum.accumulate(every[:, 1])
    starts = np.flatnonzero(np.concatenate([[True], every[1:, 0] - ends[:-1] > ttl]))
    return np.stack([every[starts, 0], np.maximum.reduceat(every[:, 1], starts), np.add.reduceat(every[:, 2], starts)], axis=1)


def _merge_by_user(parts: np.ndarray, ttl: int) -> np.ndarray:
    """Sessions of several users from parts of them; both are rows of user, first time, last time and plays."""
    users, place = np.unique(parts[:, 0], return_inverse=True)
    # All users are put on one time line, one after the other and too far apart to be joined.
    start = parts[:, 1].min()
    width = parts[:, 2].max() - start + ttl + 1
    line = parts[:, 1:].copy()
    line[:, :2] += (place * width)[:, None]
    merged = _merge_sessions(line, np.empty(0, np.int64), ttl)
    place = (merged[:, 0] - start) // width
    merged[:, :2] -= (place * width)[:, None]
    return np.column_stack([users[place], merged])


class IdleSessions(StatefulProcessor):
    """Sessions of the plays of some users, whose gaps are at most ``ttl`` seconds.

    Plays that come in together are joined to sessions and added to the state, which isn't read for it.
    A timer lets the state of a key lapse when no play has come for ``keep`` seconds; its sessions
    are then joined and put out. A play that comes even later starts anew, and meets them when results are read.
    """

    def __init__(self, ttl: int, keep: int):
        self.ttl, self.keep = ttl, keep

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.sessions = handle.getListState("sessions", SESSIONS)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        plays = np.concatenate([batch[["user_id", "ts", "ts"]].to_numpy(np.int64) for batch in rows])
        parts = np.column_stack([plays, np.ones(len(plays), np.int64)])
        self.sessions.appendList([tuple(s) for s in _merge_by_user(parts, self.ttl).tolist()])
        for timer in self.handle.listTimers():
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + 1000 * self.keep)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        parts = np.array([tuple(s) for s in self.sessions.get()], np.int64)
        lapsed = pd.DataFrame(_merge_by_user(parts, self.ttl), columns=["user_id", "first_ts", "last_ts", "plays"])
        lapsed.insert(1, "bucket", key[1])
        self.sessions.clear()
        yield lapsed

    def close(self) -> None:
        pass


def play_sessions_stream(spark: SparkSession, base: str, ttl: int = 300, bucket_seconds: int = 86_400, keep: int = 7 * 86_400,
                         checkpoint: str | None = None, sink: str | None = None) -> DataFrame:
    """Idle-expiring play counters per user over plays read as a stream.

    A state holds one day's sessions of up to ``USERS_PER_STATE`` users, so a busy user is many small
    groups, and lapses ``keep`` seconds after their last play of that day came in. Plays count however
    late they arrive: lapsed sessions and those still in the state are joined where they are at most
    ``ttl`` apart.
    """
    plays = stream_table(spark, base, "plays", PLAYS).where(F.col("ts").isNotNull())
    by_day = plays.select("user_id", "ts", F.floor(F.col("user_id") / USERS_PER_STATE).alias("users"), F.floor(F.col("ts") / bucket_seconds).alias("bucket"))
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("user_id", "bucket", "first_ts", "last_ts", "plays")])
    lapsing = by_day.groupBy("users", "bucket").transformWithStateInPandas(IdleSessions(ttl, keep), schema, "Append", "ProcessingTime")
    default_checkpoint, default_sink = locations(spark, "play_sessions", base)
    checkpoint, sink = checkpoint or default_checkpoint, sink or default_sink
    with stateful(spark):
        run_available(lapsing, "append", checkpoint, sink)
    lapsed = final_rows(spark, sink, schema, "append")
    open_ = read_state(spark, checkpoint, stateVarName="sessions")
    if open_ is not None:
        lapsed = lapsed.unionByName(open_.select(
            "list_element.user_id", "key.bucket", F.col("list_element.first").alias("first_ts"), F.col("list_element.last").alias("last_ts"), "list_element.plays"))
    return music.chain_sessions(music.merge_sessions(lapsed.withColumn("ttl", F.lit(ttl)))).select("user_id", "first_ts", "last_ts", "plays")


# A visit ends when its client makes no request for longer than this.
VISIT_GAP_SECONDS = 1800


def site_visits(spark: SparkSession, base: str, checkpoint: str | None = None) -> DataFrame:
    """Visits of the access log's clients over requests read as a stream.

    Requests of one client within the same half hour always belong to one visit. So the state holds
    a small summary per client and half hour, which late requests update, and only these summaries
    are put together to visits.
    """
    requests = _requests(spark, base)
    at = F.unix_seconds("ts")
    parts = requests.groupBy("ip", "agent", F.floor(at / VISIT_GAP_SECONDS).alias("part"), "url").agg(
        F.count("*").alias("requests"), F.sum(F.when(F.col("status") >= 400, 1).otherwise(0)).alias("errors"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    return logs_ops.visits(run_to_state(spark, parts, "site_visits", base, checkpoint), VISIT_GAP_SECONDS)


def topic_archive(spark: SparkSession, base: str, checkpoint: str | None = None, out: str | None = None) -> DataFrame:
    """Every record of all topics once, stored by topic and day, with the number of offsets missing
    before it. Of copies of a record, the first by time, key and value counts."""
    records = stream_table(spark, base, "topic_records", RAW_RECORDS)
    copies = records.groupBy("topic", "partition", "offset").agg(F.min(F.struct(F.col("timestamp").cast("timestamp").alias("timestamp"), "key", "value")).alias("record"))
    once = run_to_state(spark, copies, "topic_archive", base, checkpoint)
    archive = keyed.with_lost_offsets(once.select("topic", "partition", "offset", "record.key", "record.value", "record.timestamp", F.to_date("record.timestamp").alias("day")))
    path = out or session.fresh_path(spark, "topic-archive")
    archive.hint("rebalance", "topic", "day").write.partitionBy("topic", "day").parquet(path)
    return spark.read.schema(archive.schema).parquet(path).select(*archive.columns)


def running_top_mutual_friends(spark: SparkSession, base: str, k: int = 50, max_files: int = 1,
                               checkpoint: str | None = None, sink: str | None = None) -> DataFrame:
    """Running top ``k`` user pairs by common friends, pairing the lists within each delivery.

    A delivery is one file, or ``max_files`` that are read together. Its pair counts come from its own
    lists (pairs are never compared across deliveries) and its top ``k`` is written under the id of
    the batch that read it; the running top is the best count seen per pair, cut to ``k`` (common, u1,
    u2 all descending). Single files that wait together are counted in one batch, each for itself.
    """
    single = max_files == 1
    lists = stream_table(spark, base, "friend_lists", FRIEND_LISTS, max_files=None if single else max_files)
    lists = lists.select("*", (F.col("_metadata.file_path") if single else F.lit("")).alias("delivery"))
    default_checkpoint, default_sink = locations(spark, "running_top_mutual_friends", base)
    sink = sink or default_sink

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(gops.mutual_friends_within(batch, "delivery", k).select("common", "u1", "u2"), sink, batch_id)

    session.checkpoint_dir(spark)
    query = (lists.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint or default_checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = T.StructType([T.StructField("common", T.LongType()), T.StructField("u1", T.LongType()),
                           T.StructField("u2", T.LongType())])
    tops = final_rows(spark, sink, schema, "append")
    best = tops.groupBy("u1", "u2").agg(F.max("common").alias("common"))
    return best.orderBy(F.col("common").desc(), F.col("u1").desc(), F.col("u2").desc()).limit(k).select(
        "common", "u1", "u2"
    )
