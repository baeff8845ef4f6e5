import numpy as np
from pyspark.sql import functions as F

from quarry.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, node long, score double"


def test_finds_nine_in_ten_of_the_true_neighbours(spark):
    rng = np.random.default_rng(1)
    points = (rng.standard_normal((900, 12)) + 4 * rng.standard_normal((6, 12))[rng.integers(0, 6, 900)]).astype(np.float32)
    points[100:180] = points[100]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 5]
    data = [(i, p.tolist(), 0, 1, 1.0) for i, p in enumerate(points)] + [(2000 + i, v, 0, 1, 1.0) for i, v in enumerate(odd)]
    rows = spark.createDataFrame([*data, data[3]], SCHEMA)
    got = neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, found in got.groupby("query_id"):
        distances = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        distances[query] = np.inf
        order = np.lexsort((np.arange(900), distances))[:10]
        assert found["rank"].tolist() == list(range(1, 11))
        np.testing.assert_allclose(found["score"], distances[found["vec_id"]], rtol=1e-12)
        hits += len({*found["vec_id"]} & {*order})
        if query in range(100, 180):
            assert found["vec_id"].tolist() == order.tolist()
    assert len(got) == 450 and hits >= 0.9 * 450


def test_few_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(i, [1.0, float(i)], 0, 1, 1.0) for i in range(4)], SCHEMA)
    got = neighbours.nearest_neighbours(rows, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(0, 1.0), (2, 1.0), (3, 2.0)]
    assert neighbours.nearest_neighbours(rows.where("vec_id > 9"), F.col("vec_id") == 1).count() == 0
