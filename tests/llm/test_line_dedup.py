from collections import Counter

import pytest

from quarry.llm import line_dedup
from tests.llm import rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct(texts, min_docs, min_chars):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    found = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if len(k) >= min_chars)
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        stay = [line for line in lines if found[key(line)] < min_docs]
        out.append((None if t is None else "\n".join(stay), len(lines), len(lines) - len(stay)))
    return out


@pytest.mark.parametrize("min_docs, min_chars, batches", [(10, 1, 4), (3, 4, 10), (2, 1, 1)])
def test_matches_a_direct_count(spark, min_docs, min_chars, batches):
    data = rows.documents()
    got = line_dedup.drop_frequent_lines(spark.createDataFrame(data, rows.SCHEMA), min_docs, min_chars, batches)
    assert got.columns == [*rows.SCHEMA.replace(" bigint", "").replace(" string", "").replace(" int", "").split(", "), "n_lines", "n_dropped"]
    want = [(r[0], *x) for r, x in zip(data, direct([r[1] for r in data], min_docs, min_chars))]
    assert Counter(tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == Counter(want)
    assert any(x[3] for x in want)


def test_full_levels_are_merged(spark):
    runs = line_dedup.LineRuns(spark, min_docs=5, fanout=2)
    for _ in range(5):
        runs.add(spark.createDataFrame([(1, 1, 1), (2, 2, 3)], "hi long, lo long, n long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sorted(map(tuple, runs.frequent().collect())) == [(1, 1), (2, 2)]


def test_empty_table(spark):
    assert line_dedup.drop_frequent_lines(spark.createDataFrame([], rows.SCHEMA)).count() == 0
