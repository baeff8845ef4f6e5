"""Sampling and estimation jobs: reference SQL, exact brute force and statistical bounds."""

import numpy as np
import pytest

from quarry.functions.stats import t_quantile
from quarry.operators import estimate as est
from quarry.plans import stats
from tests.oracle import assert_same, duck, duck_rows, spark_rows

CASES = [("card_share_ci", False), ("required_sample_size", False), ("duration_histogram", True),
         ("capped_duration_summary", False), ("duration_quantiles", True), ("trip_summary", False)]


@pytest.mark.parametrize("name,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, ordered):
    assert_same(getattr(stats, name)(spark, sf001), sf001, name, ordered=ordered, digits=8)


@pytest.mark.parametrize("name,ordered", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd, name, ordered):
    assert_same(getattr(stats, name)(spark, odd), odd, name, ordered=ordered, digits=8)


def test_mean_ci_t_interval(spark, sf001):
    got = stats.duration_mean_ci(spark, sf001).first()
    n, mean, se = duck_rows(sf001, "duration_moments", 10)[0]
    assert (got["n"], round(got["mean"], 6), round(got["se"], 9)) == (n, round(mean, 6), round(se, 9))
    t = t_quantile(0.975, n - 1)
    assert abs(got["lo"] - (mean - t * se)) < 1e-9 and abs(got["hi"] - (mean + t * se)) < 1e-9


def test_t_quantile_table_values():
    for df, want in [(1, 12.706204736), (2, 4.302652730), (10, 2.228138852), (30, 2.042272456), (1000, 1.962339081)]:
        assert abs(t_quantile(0.975, df) - want) < 1e-6


def test_mean_ci_single_row(spark):
    one = spark.createDataFrame([(3.0,)], "duration double")
    row = est.mean_ci(one, "duration").first()
    assert (row["n"], row["mean"], row["lo"], row["hi"]) == (1, 3.0, None, None)


def test_sample_is_exact_and_repeatable(spark, sf001):
    a = stats.sample_trips(spark, sf001, n=1000, seed=3).collect()
    b = stats.sample_trips(spark, sf001, n=1000, seed=3).collect()
    c = stats.sample_trips(spark, sf001, n=1000, seed=4).collect()
    assert len(a) == 1000 and len({r["trip_id"] for r in a}) == 1000
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert {r["trip_id"] for r in a} != {r["trip_id"] for r in c}
    assert stats.sample_trips(spark, sf001, n=10**9).count() == duck(sf001).execute("select count(*) from trips").fetchone()[0]


def test_sample_is_uniform(spark):
    ids = spark.range(200).withColumnRenamed("id", "trip_id")
    hits = np.zeros(200)
    for seed in range(200):
        for r in est.sample_n(ids, 20, "trip_id", seed).collect():
            hits[r["trip_id"]] += 1
    # Each id is expected 20 times; a chi-square far in the tail would show bias.
    chi2 = ((hits - 20) ** 2 / 20).sum()
    assert chi2 < 300


def test_bootstrap_within_two_percent_of_exact(spark, sf001):
    got = stats.bootstrap_median_ci(spark, sf001).first()
    x = np.array([r[0] for r in duck(sf001).execute(
        "select (epoch_us(dropoff_time) - epoch_us(pickup_time)) / 60000000.0 from trips "
        "where pickup_time is not null and dropoff_time is not null").fetchall()])
    rng = np.random.default_rng(0)
    meds = np.median(x[rng.integers(0, len(x), size=(10000, len(x)))], axis=1)
    lo, hi = np.percentile(meds, [2.5, 97.5])
    assert abs(got["median"] - np.median(x)) < 1e-9
    assert got["lo"] <= got["median"] <= got["hi"]
    assert abs(got["lo"] - lo) <= 0.02 * abs(lo) and abs(got["hi"] - hi) <= 0.02 * abs(hi)


def test_exact_order_statistics_by_refinement(spark, monkeypatch):
    monkeypatch.setattr(est, "SLICE_ROWS", 50)
    values = spark.range(5000).selectExpr("cast((id * 7919) % 5000 as double) / 10 as v")
    got = est.order_statistics(values, "v", [0, 1234, 2500, 4999])
    assert got == {0: 0.0, 1234: 123.4, 2500: 250.0, 4999: 499.9}


def test_order_statistics_of_few_distinct_values(spark, monkeypatch):
    monkeypatch.setattr(est, "SLICE_ROWS", 100)
    values = spark.range(9000).selectExpr("cast(id % 3 as double) as v")
    got = est.order_statistics(values, "v", [0, 2999, 3000, 5999, 6000, 8999])
    assert got == {0: 0.0, 2999: 0.0, 3000: 1.0, 5999: 1.0, 6000: 2.0, 8999: 2.0}


def test_histogram_single_value(spark):
    rows = est.histogram(spark.createDataFrame([(5.0,), (5.0,)], "d double"), "d").collect()
    assert [tuple(r) for r in rows] == [(1, 5.0, 5.0, 2, None)]


def test_histogram_matches_sql_rows(spark, sf001):
    got = spark_rows(stats.duration_histogram(spark, sf001), 8)
    assert sum(r[3] for r in got) == duck(sf001).execute(
        "select count(*) from trips where pickup_time is not null and dropoff_time is not null").fetchone()[0]


def test_large_sample_by_selection(spark, monkeypatch):
    monkeypatch.setattr(est, "TOP_K_ROWS", 10)
    monkeypatch.setattr(est, "SLICE_ROWS", 100)
    ids = spark.range(3000).withColumnRenamed("id", "trip_id")
    got = est.sample_n(ids, 700, "trip_id", seed=5).collect()
    monkeypatch.setattr(est, "TOP_K_ROWS", 10_000)
    want = est.sample_n(ids, 700, "trip_id", seed=5).collect()
    assert sorted(r["trip_id"] for r in got) == sorted(r["trip_id"] for r in want)
    assert len(got) == 700
