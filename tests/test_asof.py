"""The bucketed as-of lookup against a brute-force search on random rows."""

import datetime as dt
import random

import pytest

from quarry.operators.keyed import asof_latest

EPOCH = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("seed", range(6))
def test_asof_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    right = [(rnd.choice("ab"), rnd.randint(0, 100), f"v{i}") for i in range(rnd.randint(0, 25))]
    left = [(rnd.choice("abc"), rnd.randint(0, 100), i) for i in range(30)]
    rdf = spark.createDataFrame([(k, EPOCH + dt.timedelta(seconds=t), v) for k, t, v in right],
                                "k string, ts timestamp, v string")
    ldf = spark.createDataFrame([(k, EPOCH + dt.timedelta(seconds=t), i) for k, t, i in left],
                                "k string, ts timestamp, i int")
    got = {r["i"]: (r["__match"]["v"] if r["__match"] else None)
           for r in asof_latest(ldf, rdf, ["k"], "ts", ["v"], bucket_seconds=7).collect()}
    want = {}
    for k, t, i in left:
        best = None
        for rk, rt, v in right:
            if rk == k and rt <= t and (best is None or rt > best[0] or (rt == best[0] and v > best[1])):
                best = (rt, v)
        want[i] = best
    for i, match in want.items():
        if match is None:
            assert got[i] is None
        else:
            # Right rows tied on time may resolve either way; the time must be the latest.
            times = {v: t for _, t, v in right}
            assert got[i] is not None and times[got[i]] == match[0]
