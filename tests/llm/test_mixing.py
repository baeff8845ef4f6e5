import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import mixing
from tests.llm import rows


def direct_targets(sizes, weights, share, most):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > most * sizes[s]}
        for s in over or open_:
            target[s] = most * sizes[s] if over else weight[s] * level
        if not over:
            break
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


@pytest.mark.parametrize("share", [0.4, 1.5, 1.9])
def test_targets_are_met_within_one_document(spark, share):
    data = rows.documents(5, 900)
    docs = spark.createDataFrame(data, rows.SCHEMA)
    got = mixing.copies(docs, total_share=share).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in data)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sum(sizes.values()) == sum(count(r[1]) for r in data)
    want = direct_targets(sizes, (3, 1, 2), share, 2.0)
    for r in got:
        assert r["target"] == pytest.approx(want[r["source"]]) and 0 <= r["copies"] <= 2
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s] + 1
    assert sorted(map(str, mixing.copies(docs, total_share=share).collect())) == sorted(map(str, got))


def test_expected_copies_are_fair(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "s") for i in range(60)], "doc_id long, text string, source string")
    total = Counter()
    for seed in range(30):
        total.update({r["doc_id"]: r["copies"] for r in mixing.copies(docs, (1,), 0.5, seed=seed).collect()})
    assert all(4 <= total[i] <= 26 for i in range(60))


def test_rows_are_repeated_as_often_as_chosen(spark):
    docs = spark.createDataFrame(rows.documents(6, 80), rows.SCHEMA)
    want = Counter()
    for r in mixing.copies(docs).collect():
        want[r["doc_id"]] += r["copies"]
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == +want


def test_no_row_of_many_equal_ones_is_lost(spark):
    equal = spark.range(70_000).selectExpr("CAST(NULL AS BIGINT) AS doc_id", "'a b' AS text", "'s' AS source")
    got = mixing.copies(equal, (1,), 0.5).groupBy("copies").count().collect()
    found = {r["copies"]: r["count"] for r in got}
    assert sum(found.values()) == 70_000
    assert abs(found[1] - 35_000) <= 1
    assert mixing.mix(equal, (1,), 0.5).count() == found[1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], rows.SCHEMA)
    assert mixing.copies(docs).count() == mixing.mix(docs).count() == 0
