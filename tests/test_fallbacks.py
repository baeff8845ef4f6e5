"""Paths taken when inputs exceed their size bounds give the same results."""

from pyspark.sql import functions as F

from quarry.operators import core
from quarry.operators import text as tops


def test_large_stop_list_takes_the_join_path(spark, sf001, monkeypatch):
    from quarry.plans import inputs
    docs = inputs.articles(spark, sf001)
    stops = inputs.stop_words(spark, sf001)
    inline = sorted(tuple(r) for r in tops.tokens(docs, "boundary_trim", stop_words=stops).collect())
    small = sorted(tuple(r) for r in tops.collocations_npmi(docs, stops, min_count=20, k=50).collect())
    monkeypatch.setattr(tops, "INLINE_STOP_WORDS", 5)
    joined = sorted(tuple(r) for r in tops.tokens(docs, "boundary_trim", stop_words=stops).collect())
    large = sorted(tuple(r) for r in tops.collocations_npmi(docs, stops, min_count=20, k=50).collect())
    assert joined == inline
    assert [r[:3] for r in large] == [r[:3] for r in small]
    assert all(abs(a[3] - b[3]) < 1e-12 for a, b in zip(large, small))


def test_broadcast_only_within_the_bound(spark):
    small = spark.range(10)
    big = spark.range(100)
    joined_small = big.join(core.bounded_broadcast(small, max_rows=10), "id")
    joined_big = spark.range(1000).join(core.bounded_broadcast(big, max_rows=10), "id")
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    previous = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        plan_small = joined_small._jdf.queryExecution().executedPlan().toString()
        plan_big = joined_big._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan_small
        assert "BroadcastHashJoin" not in plan_big
        assert joined_big.count() == 100 and joined_small.where(F.col("id") < 10).count() == 10
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
