"""Suggestions, statements, charts, stored series and profiles against reference SQL and direct computations."""

import datetime as dt
import json
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import estimate, keyed, profiles, rates, reach, suggestions
from quarry.operators.components import connected_components
from quarry.plans import graph, inputs, logs, music, partners, receipts, stats, topics
from quarry.plans import rates as rate_jobs
from tests.oracle import assert_same, duck

JOBS = [(graph, "friend_suggestions"), (receipts, "shift_statements"), (music, "weekly_track_chart"), (partners, "identity_groups"),
        (partners, "partner_match_report"), (rate_jobs, "daily_exchange_rates"), (logs, "hits_by_region")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_same_rows_as_sql(spark, data_root, folder, module, name):
    base = f"{data_root}/{folder}"
    assert_same(getattr(module, name)(spark, base), base, name)


def test_suggestions_with_a_friend_whom_most_users_list(spark):
    rng = random.Random(5)
    lists = {u: {1} if u % 3 == 0 else {1, *rng.choices(range(1, 60), k=rng.randrange(9))} for u in range(1, 400)}
    lists |= {400: set(), 401: {500}, 402: {2, 3}, 403: {*range(1, 200)}}
    rows = [(u, None if u == 400 else [*friends, None, *friends]) for u, friends in lists.items()]
    want = set()
    for u, mine in lists.items():
        common = {v: len(mine & theirs) for v, theirs in lists.items() if v != u and v not in mine and mine & theirs}
        want |= {(u, i, v, common[v]) for i, v in enumerate(sorted(common, key=lambda v: (-common[v], v))[:10], 1)}
    frame = spark.createDataFrame(rows, "user long, friends array<long>")
    for limit in (3, 30):
        assert {tuple(r) for r in suggestions.suggest_friends(frame, widely_listed=limit).collect()} == want


def test_a_pair_that_meets_is_counted_once(spark):
    frame = lambda rows, columns="user long, friend long": spark.createDataFrame(rows, columns)
    rare = [(1, 7), (2, 7), (3, 7), (1, 8), (2, 8), (None, 8)]
    widely = [(2, 9), (4, 9)]
    listed = [*rare, *widely, (2, 1), (2, 2), (1, 3), (3, 1), (5, 6)]
    got = suggestions.meeting_pairs(frame(listed), frame(rare), frame(widely), frame([(2, 9), (4, 9)], "suggested long, friend long"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 2, 2, False, True), (1, 3, 1, True, True), (2, 3, 1, False, False), (2, 4, 0, False, False)]


def test_users_who_share_one_widely_listed_friend_are_not_all_compared(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(suggestions, "stored", lambda rows, name: tables.setdefault(name, rows.localCheckpoint()))
    frame = spark.createDataFrame([(u, [1000]) for u in range(300)], "user long, friends array<long>")
    got = suggestions.suggest_friends(frame).where("user = 5").orderBy("rank").collect()
    assert [r["suggested"] for r in got] == [0, 1, 2, 3, 4, 6, 7, 8, 9, 10]
    assert tables["users-to-compare"].count() == 0


def test_scan_carries_its_state_over_batches(spark, odd):
    want = sorted(map(str, receipts.shift_statements(spark, odd).collect()))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        assert sorted(map(str, receipts.shift_statements(spark, odd).collect())) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_delivery_touches_only_its_days(spark, odd, scratch):
    writes = inputs.table(spark, odd, "exchange_rates")
    path = f"{scratch}/rates"
    late = writes.where("write_id % 50 = 0 and time < timestamp_ntz'2024-01-20'")
    rates.merge_delivery(writes.join(late, "write_id", "left_anti"), path)
    before = _files(path)
    rates.merge_delivery(late, path)
    after = _files(path)
    days = {str(r[0]) for r in late.select(F.to_date("time")).distinct().collect()}
    assert before.items() <= after.items() and len(after) > len(before)
    assert {f.split("day=")[1][:10] for f in after.keys() - before.keys()} == days
    table = rates.merge_delivery(late, path)
    assert _files(path) == after
    assert_same(rates.daily_candles(table), odd, "daily_exchange_rates")


def test_reach_over_any_days_comes_from_stored_summaries(spark, sf001, scratch):
    requests = inputs.requests(spark, sf001).select("ts", "ip")
    whole = requests.select(F.to_date("ts").alias("d"), "ip").distinct().toPandas()
    first = requests.where("ts < '2024-02-01'")
    for part in (first, requests.where("ts >= '2024-01-31'"), first):
        sketches = reach.add_days(part, f"{scratch}/clients")
    for a, b in (("2024-01-05", "2024-01-05"), ("2024-01-20", "2024-02-20"), ("2024-01-01", "2024-03-31"), ("2020-01-01", "2020-01-02")):
        exact = whole[(whole.d >= dt.date.fromisoformat(a)) & (whole.d <= dt.date.fromisoformat(b))].ip.nunique()
        assert abs(reach.clients_between(sketches, a, b).first()[0] - exact) <= max(1, 0.03 * exact)
    for row in logs.trailing_active_clients(spark, sf001).collect():
        for name, span in (("day_clients", 1), ("week_clients", 7), ("month_clients", 30)):
            exact = whole[(whole.d <= row["date"]) & (whole.d > row["date"] - dt.timedelta(days=span))].ip.nunique()
            assert abs(row[name] - exact) <= max(1, 0.03 * exact)


def test_durations_per_payment_type(spark, odd):
    trips = duck(odd).execute("SELECT payment_type, (epoch_us(dropoff_time) - epoch_us(pickup_time)) / 60e6 AS d FROM trips WHERE dropoff_time IS NOT NULL").df()
    groups = {None if pd.isna(k) else int(k): np.sort(g["d"].to_numpy()) for k, g in trips.groupby("payment_type", dropna=False)}
    got = {r["payment_type"]: r for r in stats.payment_type_profile(spark, odd).collect()}
    assert got.keys() == groups.keys()
    rng = np.random.default_rng(0)
    for key, v in groups.items():
        r, short = got[key], v[v < 120]
        assert (r["trips"], r["below"]) == (len(v), len(short))
        np.testing.assert_allclose([r["p10"], r["p50"], r["p90"]], np.quantile(v, [0.1, 0.5, 0.9]))
        np.testing.assert_allclose([r["mean_below"], r["median_below"]], [short.mean(), np.median(short)])
        assert r["bins"] == np.histogram(v, np.arange(0, 121, 4))[0].tolist() or (v == 120).any()
        medians = np.median(rng.choice(v, (4000, len(v))), axis=1)
        a, b, c, d = np.quantile(medians, [0.01, 0.05, 0.95, 0.99])
        assert a <= r["median_lo"] <= b and c <= r["median_hi"] <= d


def test_quantiles_where_one_group_has_most_rows(spark):
    rng = np.random.default_rng(1)
    big = np.round(rng.lognormal(3, 1, 60_000), 2)
    data = {"a": big, "b": np.array([4.0]), "c": np.array([1.0, 2.0]), None: np.repeat(7.0, 9)}
    rows = spark.createDataFrame([(k, float(x)) for k, v in data.items() for x in v] + [("b", None), ("d", None)], "k string, x double")
    got = {r["k"]: r for r in estimate.quantiles_by(rows, ["k"], "x", {"low": 0.0, "p1": 0.01, "p50": 0.5, "p501": 0.501, "high": 1.0}).collect()}
    assert got.keys() == data.keys()
    for k, v in data.items():
        np.testing.assert_allclose([got[k][c] for c in ("low", "p1", "p50", "p501", "high")], np.quantile(v, [0, 0.01, 0.5, 0.501, 1]))


def test_profile_fields_after_odd_records(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up records: each value with its place in the partition.
    values = ['{"city": "A", "plan": " "}', None, '{"city": "B", "mail": "x", "city": null}', '{"phone": "1", "phone": 5}', '{"plan": ""', "[1]", "3", "",
              '{"mail": "y", "plan": {"a": "b"}, "n": 12345678901234567890, "f": NaN}', '{"mail": "\\ud83d"} ', '{"phone": "\\u0041\\n"}', '{"phone": 7, "mail": true}']
    rows = [("profiles", 1, i, "k", v, t + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    rows += [rows[0], ("profiles", 0, 99, "k", '{"old": "gone"}', t), ("profiles", 2, 0, None, '{"a": "b"}', t), ("other", 3, 0, "k", '{"a": "b"}', t), ("profiles", 2, 5, "K", '{"a": "b"}', t)]
    changes = profiles.profile_changes(spark.createDataFrame(rows, "topic string, partition long, offset long, key string, value string, timestamp timestamp_ntz"))
    got = {(r["key"], r["field"]): (r["value"], r["changed"]) for r in profiles.current_profiles(changes).collect()}
    assert got == {("k", "mail"): ("?", t + dt.timedelta(seconds=9)), ("k", "phone"): ("A\n", t + dt.timedelta(seconds=10)), ("K", "a"): ("b", t)}
    assert Counter(r["offset"] for r in changes.where("change = 'unreadable'").collect()) == Counter([4, 5, 6, 7, 8])


def test_profiles_equal_applying_records_in_order(spark, odd, scratch):
    records = duck(odd).execute("""SELECT DISTINCT ON (partition, "offset") key, value, timestamp FROM topic_records WHERE topic = 'profiles' AND key IS NOT NULL
                                   ORDER BY partition, "offset", key, value NULLS FIRST, timestamp""").fetchall()
    state = {}
    for key, value, time in records:
        try:
            fields = {} if value is None else json.loads(value)
        except ValueError:
            continue
        if value is None:
            state = {k: v for k, v in state.items() if k[0] != key}
        for name, text in fields.items():
            state.pop((key, name), None)
            if text is not None:
                state[key, name] = text, time
    got = {(r["key"], r["field"]): (r["value"], r["changed"]) for r in topics.profile_snapshot(spark, odd, f"{scratch}/bad").collect()}
    assert got == state and spark.read.parquet(f"{scratch}/bad").count() > 0


def test_lost_offsets_across_blocks(spark):
    offsets = [3, 4, 9, 10, 35, 36, 100]
    records = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in offsets], "topic string, partition long, offset long")
    got = keyed.with_lost_offsets(records, block=10).where("partition = 1").orderBy("offset").collect()
    assert [r["lost_before"] for r in got] == [0, 0, 4, 0, 24, 0, 63]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"n{i:03}", f"n{i + 1:03}") for i in range(70)] + [("x", "y"), ("y", "x"), ("é", "z"), ("q", "q")], "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {f"n{i:03}": "n000" for i in range(71)} | {"x": "x", "y": "x", "é": "z", "z": "z"}


def test_lookups_without_a_fresh_sync_stay_open(spark, odd):
    got = partners.resolve_partner_ids(spark, odd).groupBy("partner_id", "direction").agg(F.count("resolved").alias("n"), F.count("*").alias("all"))
    want = {(r["partner_id"], r["direction"]): (r["matched"], r["lookups"]) for r in partners.partner_match_report(spark, odd).collect()}
    assert {(r["partner_id"], r["direction"]): (r["n"], r["all"]) for r in got.collect()} == want
