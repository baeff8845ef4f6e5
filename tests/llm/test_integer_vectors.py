import numpy as np

from quarry.llm.integer_vectors import exact_products, integer_vectors


def test_products_of_large_numbers_are_exact():
    rng = np.random.default_rng(3)
    for bits in (3, 20, 28, 29):
        a, b = (rng.integers(-(1 << bits), 1 << bits, size=(2, n, 17), endpoint=True) for n in (5, 9))
        want = [[[sum(int(x) * int(y) for x, y in zip(u, v)) for v in right] for u in left] for left, right in zip(a, b)]
        np.testing.assert_array_equal(exact_products(a, b), want)
    assert exact_products(np.zeros((2, 0, 3), np.int64), np.ones((2, 4, 3), np.int64)).shape == (2, 0, 4)


def test_all_components_are_rounded_down_and_odd_vectors_left_out(spark):
    vectors = [[0.5, -0.001], [1.0, 2.0], None, [], [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0], [1.0], [3e38, 1.0], [0.0, 0.0]]
    rows = spark.createDataFrame([(i, None, v, "x") for i, v in enumerate(vectors)], "vec_id long, label int, embedding array<float>, units string")
    assert {r["vec_id"]: r["units"] for r in integer_vectors(rows, 100).collect()} == {0: [50, -1], 1: [100, 200], 9: [0, 0]}
    assert integer_vectors(rows.where("vec_id > 99"), 100).count() == 0
