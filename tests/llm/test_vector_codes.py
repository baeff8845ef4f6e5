import numpy as np
from pyspark.sql import functions as F

from quarry.llm import vector_codes
from quarry.llm.integer_vectors import integer_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, code string, error string"


def fitted(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """The same codebooks, codes and errors by plain loops over whole numbers."""
    pieces = [[tuple(int(x) for x in p) for p in np.split(v, parts)] for v in vectors]
    books = [[row[p] for row in pieces[:entries]] for p in range(parts)]

    def nearest(piece, book):
        distances = [sum((a - b) ** 2 for a, b in zip(piece, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)
    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = [nearest(row[p], book)[0] for row in pieces]
            for e in set(chosen):
                members = [row[p] for row, c in zip(pieces, chosen) if c == e]
                book[e] = tuple(sum(x) // len(members) for x in zip(*members))
    found = [[nearest(piece, book) for piece, book in zip(row, books)] for row in pieces]
    return books, [bytes(c for c, _ in row) for row in found], [sum(d for _, d in row) for row in found]


def test_equals_plain_loops_with_ties_and_repeated_rows(spark):
    rng = np.random.default_rng(5)
    points = np.round(rng.standard_normal((300, 12)), 1)
    points[40:140] = points[3]
    points[:, :3] = np.round(points[:, :3])  # few different parts, so many ties and unused entries
    data = [(i, None if i % 3 else 1, p.tolist(), "x", None) for i, p in enumerate(points)]
    rows = spark.createDataFrame([*data[::-1], (500, 1, None, None, None), (501, 1, [float("nan")] * 12, None, None)], SCHEMA)
    vectors = integer_vectors(rows, 64, keep=("vec_id", "label", "code", "error")).repartition(5)
    books = vector_codes.fit_codebooks(vectors, parts=4, entries=16, rounds=3)
    want_books, codes, errors = fitted(np.floor(points.astype(np.float32).astype(float) * 64), 4, 16, 3)
    np.testing.assert_array_equal(books, want_books)
    coded = vector_codes.encode(vectors, books)
    got = {r["vec_id"]: r for r in coded.collect()}
    assert len(got) == 300 and all(bytes(got[i]["code"]) == codes[i] and got[i]["error"] == errors[i] for i in range(300))
    back = vector_codes.decode(coded, books).where(F.col("vec_id") == 7).first()["units"]
    assert back == [x for p, c in enumerate(codes[7]) for x in want_books[p][c]]


def test_few_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(None, 1, [2.0, 0.0], None, None), (4, 1, [1.0, 0.0], None, None)], SCHEMA)
    vectors = integer_vectors(rows, 1)
    books = vector_codes.fit_codebooks(vectors, parts=2)
    assert books.tolist() == [[[1], [2]], [[0], [0]]]  # the null id comes last
    assert sorted(r["error"] for r in vector_codes.encode(vectors, books).collect()) == [0, 0]
    nothing = vectors.where("vec_id > 9")
    assert vector_codes.encode(nothing, vector_codes.fit_codebooks(nothing)).count() == 0
