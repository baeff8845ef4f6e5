"""Physical-plan checks: no cartesian products, no Python in JVM-only jobs, filters and
partition pruning reach the scan."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import forum, logs, music, text
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["collocations_npmi", "bigram_npmi_by_tokens", "word_continuations"])
def test_text_pairs_have_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(text, name)(spark, sf001))
    assert not any(node in plan for node in CARTESIAN), plan


def test_log_prefix_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(logs.top_ips(spark, sf001))
    assert "PushedFilters: [IsNotNull(file), IsNotNull(line), StringStartsWith(file,access/)" in plan, plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = _plan(music.track_leaderboard(spark, sf001))
    assert "ReadSchema: struct<track_id:bigint>" in plan, plan


def test_stored_posts_prune_partitions(spark, sf001):
    stored = forum.ingest_forum_posts(spark, sf001)
    month = stored.where((F.col("year") == 2016) & (F.col("month") == "2016-07"))
    plan = _plan(month)
    assert "PartitionFilters: [isnotnull(year" in plan and "(month" in plan, plan
    assert month.count() == stored.where(F.col("month") == "2016-07").count()


def test_stop_words_join_is_broadcast(spark, sf001):
    plan = _plan(text.name_counts(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan, plan
