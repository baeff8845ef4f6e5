"""Streaming jobs: final results equal the batch results, and restarts count nothing twice."""

import inspect
import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as gops
from quarry.operators import music as mops
from quarry.plans import inputs, logs
from quarry.streaming import jobs
from tests.oracle import duck


def _places(scratch, name):
    return {"checkpoint": os.path.join(scratch, f"{name}-ck"), "sink": os.path.join(scratch, f"{name}-out")}


def _run(job, spark, base, places):
    """Runs a job with those of ``places`` that it takes."""
    function = getattr(jobs, job)
    return function(spark, base, **{k: v for k, v in places.items() if k in inspect.signature(function).parameters})


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_receipts_total_equals_batch(spark, sf001, scratch):
    got = _run("receipts_running_total", spark, sf001, _places(scratch, "r")).first()
    want = duck(sf001).execute("""
        SELECT count(*), sum(t) FROM (
          SELECT json_extract_string(line, '/_id/$oid') AS oid,
                 arg_min(TRY_CAST(json_extract_string(line, '/content/totalSum') AS BIGINT), line) AS t
          FROM receipts_json WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
            AND json_extract_string(line, '/subtype') = 'receipt' GROUP BY 1)""").fetchone()
    assert (got["documents"], got["total"]) == want


def test_windowed_word_count_equals_batch(spark, sf001, scratch):
    got = _rows(_run("windowed_word_count", spark, sf001, _places(scratch, "w")))
    log = inputs.server_log(spark, sf001)
    words = log.select(F.window("ts", "10 seconds").start.alias("s"), F.explode(F.split("message", " ")).alias("w"))
    want = _rows(words.groupBy("s", "w").count())
    assert got == want


def test_rate_flags_stream_equals_batch(spark, odd, scratch):
    got = _rows(_run("request_rate_flags_stream", spark, odd, _places(scratch, "f")))
    assert got == _rows(logs.request_rate_flags(spark, odd))


@pytest.mark.parametrize("job", ["segment_reach", "family_reach"])
def test_reach_within_three_percent(spark, sf001, scratch, job):
    from quarry.functions import agents
    got = getattr(jobs, job)(spark, sf001, **_places(scratch, job)).collect()
    req = inputs.requests(spark, sf001)
    if job == "segment_reach":
        exact = req.select("ip", F.explode(agents.segments(F.col("agent"))).alias("k")).groupBy("k")
        want = {r["k"]: r["n"] for r in exact.agg(F.count_distinct("ip").alias("n")).collect()}
        est = {r["segment"]: r["clients"] for r in got}
    else:
        exact = req.select("ip", F.explode(agents.families(F.col("agent"))).alias("f")).groupBy("f.kind", "f.family")
        want = {(r["kind"], r["family"]): r["n"] for r in exact.agg(F.count_distinct("ip").alias("n")).collect()}
        est = {(r["kind"], r["family"]): r["clients"] for r in got}
    assert est.keys() == want.keys()
    assert all(abs(est[k] - want[k]) <= 0.03 * want[k] for k in want)


def test_family_rules_first_match_wins(spark):
    from quarry.functions import agents
    # Made-up user-agent strings for the test.
    df = spark.createDataFrame([
        ("Mozilla/5.0 (iPhone; CPU iPhone OS 16_5 like Mac OS X) Chrome/96.0 Safari/537.36 Edg/96.0",),
        ("Mozilla/5.0 (Linux; Android 13) Gecko/20100101 Firefox/118.0",),
        ("curl/8.0",),
    ], "agent string")
    rows = [[(f["kind"], f["family"]) for f in r[0]] for r in df.select(agents.families(F.col("agent"))).collect()]
    assert rows == [
        [("device", "iPhone"), ("browser", "Edge"), ("os", "iOS")],
        [("device", "Android"), ("browser", "Firefox"), ("os", "Android")],
        [("device", "Other"), ("browser", "Other"), ("os", "Other")],
    ]


def test_play_sessions_equal_batch(spark, sf001, scratch):
    got = _rows(jobs.play_sessions_stream(spark, sf001, **_places(scratch, "p")))
    batch = mops.expiring_play_counts(spark.read.parquet(f"{sf001}/plays.parquet"), (300,))
    assert got == _rows(batch.select("user_id", "first_ts", "last_ts", "plays"))


def test_play_sessions_restart_with_late_rows(spark, scratch):
    table = os.path.join(scratch, "plays.parquet")
    schema = "user_id long, artist_id long, track_id long, ts long"
    spark.createDataFrame([(1, 5, 1, 1000), (1, 5, 1, 1600), (2, 5, 1, 50)], schema).write.parquet(f"{table}/a")
    places = _places(scratch, "s")
    first = _rows(jobs.play_sessions_stream(spark, scratch, **places))
    assert first == [(1, 1000, 1000, 1), (1, 1600, 1600, 1), (2, 50, 50, 1)]
    # A late play bridges the two sessions of user 1; the rerun reads only the new file.
    spark.createDataFrame([(1, 5, 2, 1300)], schema).write.parquet(f"{table}/b")
    second = _rows(jobs.play_sessions_stream(spark, scratch, **places))
    assert second == [(1, 1000, 1600, 3), (2, 50, 50, 1)]
    assert _rows(jobs.play_sessions_stream(spark, scratch, **places)) == second


def test_word_count_restart_counts_each_line_once(spark, scratch):
    table = os.path.join(scratch, "articles.parquet")
    spark.createDataFrame([("1\tgamma gamma delta",)], "line string").write.parquet(f"{table}/a")
    places = _places(scratch, "rw")
    assert _rows(_run("running_word_count", spark, scratch, places)) == [("delta", 1), ("gamma", 2)]
    spark.createDataFrame([("2\tgamma epsilon",)], "line string").write.parquet(f"{table}/b")
    assert _rows(_run("running_word_count", spark, scratch, places)) == [("delta", 1), ("epsilon", 1), ("gamma", 3)]
    assert _rows(_run("running_word_count", spark, scratch, places)) == [("delta", 1), ("epsilon", 1), ("gamma", 3)]


def test_running_mutual_friends_batches(spark, scratch):
    table = os.path.join(scratch, "friend_lists.parquet")
    schema = "user long, friends array<long>"
    spark.createDataFrame([(10, [1, 2, 3]), (11, [1, 2])], schema).coalesce(1).write.parquet(f"{table}/a")
    spark.createDataFrame([(12, [3, 4]), (13, [3, 4, 4])], schema).coalesce(1).write.parquet(f"{table}/b")
    got = _rows(jobs.running_top_mutual_friends(spark, scratch, **_places(scratch, "m")))
    assert got == [(1, 1, 3), (1, 2, 3), (2, 1, 2), (2, 3, 4)]
    lists = spark.read.option("recursiveFileLookup", "true").parquet(table)
    assert _rows(gops.mutual_friends(lists, 50)) == [(1, 1, 3), (1, 2, 3), (2, 1, 2), (2, 3, 4)]
    assert len([name for name in os.listdir(_places(scratch, "m")["sink"]) if name.startswith("batch-")]) == 1


def test_mutual_friends_within_parts(spark):
    rng = random.Random(3)
    rows = [(part, user, rng.choices(range(12), k=rng.randrange(9))) for part in "abc" for user in range(30)]
    lists = spark.createDataFrame(rows, "part string, user long, friends array<long>")
    got = {tuple(r) for r in gops.mutual_friends_within(lists, "part", 5, probe=4).collect()}
    assert got == {(part, *r) for part in "abc" for r in gops.mutual_friends(lists.where(lists.part == part), 5).collect()}


def test_receipts_total_restart_ignores_late_copy(spark, scratch):
    table = os.path.join(scratch, "receipts_json.parquet")

    def doc(oid, total):
        # Made-up fiscal documents for the test.
        return (f'{{"_id":{{"$oid":"{oid}"}},"subtype":"receipt","receiveDate":{{"$date":1704067200000}},'
                f'"content":{{"userInn":"001","totalSum":{total}}}}}',)

    spark.createDataFrame([doc("a", 5), doc("b", 7), ('{"_id":',)], "line string").write.parquet(f"{table}/1")
    places = _places(scratch, "rt")
    first = _run("receipts_running_total", spark, scratch, places).first()
    assert (first["documents"], first["total"]) == (2, 12)
    spark.createDataFrame([doc("a", 5), doc("c", 1)], "line string").write.parquet(f"{table}/2")
    second = _run("receipts_running_total", spark, scratch, places).first()
    assert (second["documents"], second["total"]) == (3, 13)


def test_topic_word_count_stream_equals_batch(spark, scratch):
    import datetime as dt

    from quarry.operators import keyed
    table = os.path.join(scratch, "topic_records.parquet")
    schema = "key string, value string, topic string, partition long, offset long, timestamp timestamp_ntz"
    t0 = dt.datetime(2024, 1, 1)
    first = [(None, "a b a", "messages", 0, 0, t0), ("k", "b", "messages", 1, 0, t0 + dt.timedelta(seconds=12)), ("k", "c", "other", 1, 0, t0)]
    second = [(None, "a", "messages", 0, 1, t0 + dt.timedelta(seconds=3))]
    spark.createDataFrame(first, schema).write.parquet(f"{table}/1")
    places = _places(scratch, "tw")
    _run("topic_word_count_stream", spark, scratch, places)
    spark.createDataFrame(second, schema).write.parquet(f"{table}/2")
    got = _rows(_run("topic_word_count_stream", spark, scratch, places))
    want = _rows(keyed.topic_word_count(spark.createDataFrame(first[:2] + second, schema)))
    assert got == want == [(t0, "a", 3), (t0, "b", 1), (t0 + dt.timedelta(seconds=10), "b", 1)]


@pytest.mark.parametrize("table, job", [
    ("log_lines", "windowed_word_count"), ("log_lines", "request_rate_flags_stream"),
    ("plays", "play_sessions_stream"), ("receipts_json", "receipts_running_total"), ("log_lines", "site_visits"),
    ("topic_records", "topic_archive")])
def test_late_deliveries_count(spark, odd, scratch, table, job):
    rows = spark.read.parquet(f"{odd}/{table}.parquet").withColumn("place", F.monotonically_increasing_id())
    half = rows.count() // 2
    if job == "request_rate_flags_stream":
        # Made-up repeats of each request, so that some seconds are over the limit.
        rows = rows.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(7)))).drop("again")
    parts = [rows.where(F.col("place") >= half).drop("place"), rows.where(F.col("place") < half).drop("place")]
    places = _places(scratch, job)
    for i, part in enumerate(parts):
        part.write.parquet(f"{scratch}/late/{table}.parquet/{i}")
        got = _rows(_run(job, spark, f"{scratch}/late", places))
    parts[0].unionByName(parts[1]).write.parquet(f"{scratch}/whole/{table}.parquet/0")
    want = _rows(_run(job, spark, f"{scratch}/whole", _places(scratch, f"{job}-whole")))
    assert got == want and got


def test_lapsed_state_still_meets_late_plays(spark, scratch):
    table = os.path.join(scratch, "plays.parquet")
    schema = "user_id long, artist_id long, track_id long, ts long"
    places = _places(scratch, "lapse")
    deliveries = [[(1, 5, 1, 1000), (1, 5, 1, 1600)], [(2, 5, 1, 50)], [(1, 5, 2, 1300), (1, 5, 2, 1000)]]
    for i, plays in enumerate(deliveries):
        spark.createDataFrame(plays, schema).write.parquet(f"{table}/{i}")
        got = _rows(jobs.play_sessions_stream(spark, scratch, keep=0, **places))
    # Each session left the state at once, before the play that joins them came.
    assert spark.read.format("statestore").option("stateVarName", "sessions").load(places["checkpoint"]).count() == 0
    assert got == [(1, 1000, 1600, 4), (2, 50, 50, 1)]


def test_neighbouring_users_share_a_state(spark, scratch):
    table = os.path.join(scratch, "plays.parquet")
    schema = "user_id long, artist_id long, track_id long, ts long"
    places = _places(scratch, "shared")
    users = [*range(1, 50), 2**60]
    for i, ts in enumerate((1000, 1200)):
        plays = [(u, None, None, t) for u in users for t in (ts, ts, 90_000)]
        spark.createDataFrame([*plays, (1, 5, 1, None)], schema).write.parquet(f"{table}/{i}")
        got = _rows(jobs.play_sessions_stream(spark, scratch, **places))
    assert got == sorted(s for u in users for s in ((u, 1000, 1200, 4), (u, 90_000, 90_000, 2)))
    state = spark.read.format("statestore").option("stateVarName", "sessions").load(places["checkpoint"])
    assert state.select("key").distinct().count() == 4


def test_results_do_not_grow_with_the_number_of_runs(spark, scratch):
    table = os.path.join(scratch, "articles.parquet")
    for i in range(3):
        spark.createDataFrame([(f"{i}\tgamma delta",)], "line string").write.parquet(f"{table}/{i}")
        got = jobs.running_word_count(spark, scratch, checkpoint=f"{scratch}/state")
    assert _rows(got) == [("delta", 3), ("gamma", 3)]
    assert spark.read.format("statestore").load(f"{scratch}/state").count() == 2
