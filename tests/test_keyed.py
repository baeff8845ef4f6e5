"""As-of identity resolution with expiry, topic offsets and topic word counts."""

import datetime as dt

from quarry.operators import keyed


def _t(s):
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)


def test_sync_resolves_both_ways_within_ttl(spark):
    # Made-up cookie ids for the test.
    syncs = spark.createDataFrame([("u1", 1, "p9", _t(0))], "uid string, partner_id int, partner_uid string, ts timestamp")
    ttls = spark.createDataFrame([(1, 5.0)], "partner_id int, ttl double")
    fwd = spark.createDataFrame([("u1", 1, _t(0)), ("u1", 1, _t(4.5)), ("u1", 1, _t(5)), ("u1", 2, _t(1))],
                                "uid string, partner_id int, ts timestamp")
    got = sorted((r["partner_id"], r["ts"], r["resolved_partner_uid"]) for r in keyed.resolve_ids(fwd, syncs, ttls).collect())
    assert got == [(1, _t(0), "p9"), (1, _t(4.5), "p9"), (1, _t(5), None), (2, _t(1), None)]
    rev = spark.createDataFrame([(1, "p9", _t(0))], "partner_id int, partner_uid string, ts timestamp")
    assert [r["resolved_uid"] for r in keyed.resolve_ids(rev, syncs, ttls, "reverse").collect()] == ["u1"]


def test_latest_sync_wins_across_days_and_missing_ttl_expires(spark):
    day = 86_400
    syncs = spark.createDataFrame(
        [("u1", 1, "old", _t(0)), ("u1", 1, "new", _t(day + 10)), ("u1", 3, "x", _t(0))],
        "uid string, partner_id int, partner_uid string, ts timestamp")
    ttls = spark.createDataFrame([(1, 10.0 * day)], "partner_id int, ttl double")
    fwd = spark.createDataFrame([("u1", 1, _t(day)), ("u1", 1, _t(3 * day)), ("u1", 3, _t(0))],
                                "uid string, partner_id int, ts timestamp")
    got = sorted((r["partner_id"], r["ts"], r["resolved_partner_uid"]) for r in keyed.resolve_ids(fwd, syncs, ttls).collect())
    assert got == [(1, _t(day), "old"), (1, _t(3 * day), "new"), (3, _t(0), None)]


def test_partition_offsets_and_topic_words(spark):
    records = spark.createDataFrame(
        [(None, b"a b", "t", 0, 0, _t(1)), (None, b"a ", "t", 0, 1, _t(2)), (b"k", b"b", "t", 1, 0, _t(12))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert [tuple(r) for r in keyed.partition_offsets(records).collect()] == [("t", 0, 2, 2), ("t", 1, 1, 1)]
    got = sorted((r["window_start"], r["word"], r["count"]) for r in keyed.topic_word_count(records).collect())
    assert got == [(_t(0), "", 1), (_t(0), "a", 2), (_t(0), "b", 1), (_t(10), "b", 1)]
