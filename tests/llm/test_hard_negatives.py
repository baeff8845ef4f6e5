import numpy as np
from pyspark.sql import functions as F

from quarry.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, units string, windows int"


def brute_force(rows: dict, anchors: list, percent=(50, 95)) -> set:
    """All wanted rows from a comparison of every anchor with every row."""
    found = set()
    for a in anchors:
        score = {i: int(v @ rows[a][1]) for i, (_, v) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:5]:
            inside = [i for i in order if rows[i][0] != rows[a][0] and percent[0] * score[p] <= 100 * score[i] <= percent[1] * score[p]]
            found |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(inside[:3], 1)}
    return found


def check(spark, points, labels, sample=None, monkeypatch=None):
    data = [(i, None if label is None else int(label), None if p is None else [float(x) for x in p], "x", 1) for i, (p, label) in enumerate(zip(points, labels))]
    rows = spark.createDataFrame([*data, data[2], (None, 1, data[2][2], None, None)], SCHEMA)
    good = {i: (label, np.floor(256 * np.float32(p).astype(float))) for i, (p, label) in enumerate(zip(points, labels))
            if label is not None and p is not None and np.isfinite(np.array(p, float)).all()}
    got = hard_negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()
    want = brute_force(good, [i for i in good if i % 10 == 0])
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    return want


def test_equals_comparing_all_rows(spark):
    rng = np.random.default_rng(2)
    points = list(rng.standard_normal((400, 24)) * np.geomspace(1, 0.01, 24) / 3)
    labels = list(rng.integers(0, 4, 400))
    points[50:90] = [points[50]] * 40  # ties
    labels[100:103], labels[110] = [7, 7, 7], 8  # labels of few rows
    points[120], points[130], points[131], labels[140] = np.zeros(24), None, [float("nan")] * 24, None
    assert len(check(spark, points, labels)) > 100


def test_thresholds_go_down_where_the_sample_does_not_fill_a_window(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 12)
    monkeypatch.setattr(hard_negatives, "LANE_ROWS", 20)
    rng = np.random.default_rng(4)
    assert check(spark, list(rng.standard_normal((300, 10))), list(rng.integers(0, 5, 300)))


def test_empty_table_and_one_label(spark):
    rows = spark.createDataFrame([(i, 1, [1.0, float(i)], None, None) for i in range(12)], SCHEMA)
    assert hard_negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.hard_negatives(rows.where("vec_id > 99"), F.col("vec_id") % 10 == 0).count() == 0
