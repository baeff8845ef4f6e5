"""Properties: results do not depend on the number of shuffle partitions; NPMI bounds."""

import pytest

from quarry.operators import text as tops
from quarry.plans import graph, music, receipts, text


@pytest.mark.parametrize("module,name", [(text, "word_counts"), (music, "co_listen_edges"),
                                         (receipts, "shift_violations"), (graph, "mutual_friends"),
                                         (music, "expiring_play_counts")])
def test_same_rows_for_any_partition_count(spark, sf001, module, name):
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted(tuple(r) for r in getattr(module, name)(spark, sf001).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_npmi_over_tokens_is_bounded(spark):
    docs = spark.createDataFrame([(i, "alpha beta gamma alpha beta delta " * (i % 4 + 1)) for i in range(30)],
                                 "doc_id long, text string")
    stops = spark.createDataFrame([("zzz",)], "word string")
    rows = tops.bigram_npmi_by_tokens(docs, stops, min_count=1, k=100).collect()
    assert rows and all(-1.0 <= r["npmi"] <= 1.0 for r in rows)
