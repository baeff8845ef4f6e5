"""Approximate nearest neighbours on a graph built by NN-descent.

Neighbours of neighbours are likely neighbours. Starting from those found in random splits of
the space, each round brings every node's neighbours together, compares them with each other
and keeps the nearest ones seen so far. A query walks the finished graph greedily: it visits
the neighbours of the nearest nodes it knows until they bring nothing nearer.

Equal vectors are one node, so a vector with many copies has no crowded surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry import session
from quarry.operators.core import top_n_per_key

_EDGES = "node bigint, near bigint, distance double"


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = session.fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable_vectors(rows: DataFrame, id_col: str, vector: str) -> DataFrame:
    """``(vec_id, vector)`` without null ids and without vectors that are null, empty or zero, hold
    null or non-finite components, or differ in length from most. Repeated rows count once."""
    v = F.col("vector")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = rows.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector).alias("vector")).where(
        F.col("vec_id").isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)).dropDuplicates()
    length = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (length["n"] if length else 0))


def _halved(vector: Column, scale: float) -> Column:
    """The vector in half precision, a quarter of the bytes of doubles, in units of ``scale``. Good enough to
    choose neighbours by; final distances use the vectors themselves."""
    def pack(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.binary())
        halves = (_matrix(vectors) / scale).astype(np.float16)
        return pa.array([row.tobytes() for row in halves], pa.binary())
    return F.arrow_udf(pack, "binary")(vector)


def _nearest(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each point the ``k`` nearest others: its place, theirs and the squared distances."""
    squares = (points ** 2).sum(axis=1)
    distances = squares[:, None] + squares - 2 * points @ points.T
    np.fill_diagonal(distances, np.inf)
    k = min(k, len(points) - 1)
    near = np.argpartition(distances, k - 1, axis=1)[:, :k] if k else np.zeros((len(points), 0), int)
    return np.repeat(np.arange(len(points)), k), near.ravel(), np.take_along_axis(distances, near, axis=1).ravel()


def _edge_batch(node: np.ndarray, near: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(node), pa.array(near), pa.array(np.maximum(distance, 0.0).astype(np.float64))], names=["node", "near", "distance"])


def _first_neighbours(nodes: DataFrame, k: int, tree: int, leaf: int = 160) -> DataFrame:
    """Nearest neighbours within the leaves of one random split of the space. Ranges along one
    random direction go to different tasks, which split theirs at medians along further ones."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), _matrix(b.column(1))) for b in batches if len(b)]
        if not parts:
            return
        ids, points = (np.concatenate(x) for x in zip(*parts))
        rng, waiting = np.random.default_rng(tree), [np.arange(len(ids))]
        while waiting:
            some = waiting.pop()
            if len(some) > leaf:
                order = some[np.argsort(points[some] @ rng.standard_normal(points.shape[1]), kind="stable")]
                waiting += [order[: len(order) // 2], order[len(order) // 2:]]
            else:
                a, b, distance = _nearest(points[some], k)
                yield _edge_batch(ids[some[a]], ids[some[b]], distance)

    def along(vectors: pa.Array) -> pa.Array:
        points = _matrix(vectors)
        return pa.array(points @ np.random.default_rng(1000 + tree).standard_normal(points.shape[1]) if len(points) else np.zeros(0))
    placed = nodes.withColumn("place", F.arrow_udf(along, "double")("vector"))
    return placed.repartitionByRange("place").select("node", "vector").mapInArrow(split, _EDGES)


def _best(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each node's neighbours found so far."""
    unique = edges.groupBy("node", "near").agg(F.min("distance").alias("distance"))
    return top_n_per_key(unique, ["node"], [F.col("distance"), F.col("near")], k)


def _compare(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    """Compares all nodes that met at one node; keeps what is nearer than a node's farthest neighbour."""
    for batch in batches:
        lists, found = batch.column(0), []
        if not len(lists):
            continue
        met = lists.flatten()
        ids, limits = met.field("near").to_numpy(), met.field("farthest").to_numpy()
        points = np.frombuffer(b"".join(met.field("half").to_pylist()), np.float16).astype(np.float32).reshape(len(ids), -1) * np.float32(scale)
        ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        for first, last in zip(ends[:-1], ends[1:]):
            p = points[first:last]
            squares = (p ** 2).sum(axis=1)
            distances = squares[:, None] + squares - 2 * p @ p.T
            np.fill_diagonal(distances, np.inf)
            a, b = np.nonzero(distances < limits[first:last, None])
            found.append((ids[first + a], ids[first + b], distances[a, b]))
        yield _edge_batch(*(np.concatenate(x) for x in zip(*found)))


def build_graph(nodes: DataFrame, k: int = 20, trees: int = 3, rounds: int = 4, least_news: float = 0.02) -> DataFrame:
    """``(node, near, distance)`` with about the ``k`` nearest neighbours of each of ``nodes(node, vector)``.

    A round brings together a node's neighbours and the ``k`` nearest of those that have it as
    theirs. It ends after ``rounds``, or when under ``least_news`` of the links are new.
    """
    edges = _first_neighbours(nodes, k, 0)
    for tree in range(1, trees):
        edges = edges.unionByName(_first_neighbours(nodes, k, tree))
    graph = _stored(_best(edges, k), "neighbour-graph")
    total = graph.count()
    scale = nodes.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 1.0
    halves = _stored(nodes.select(F.col("node").alias("near"), _halved(F.col("vector"), scale).alias("half")), "half-vectors")
    for _ in range(rounds if total else 0):
        back = graph.select(F.col("near").alias("node"), F.col("node").alias("near"), "distance")
        around = graph.unionByName(top_n_per_key(back, ["node"], [F.col("distance"), F.col("near")], k)).select("node", "near").distinct()
        farthest = graph.groupBy(F.col("node").alias("near")).agg(F.max("distance").alias("farthest"))
        carried = halves.join(farthest, "near")
        met = around.join(carried, "near").groupBy("node").agg(F.collect_list(F.struct("near", "farthest", "half")).alias("met"))
        closer = met.select("met").mapInArrow(lambda batches: _compare(batches, scale), _EDGES)
        better = _stored(_best(graph.unionByName(closer), k), "neighbour-graph")
        news = better.join(graph, ["node", "near"], "left_anti").count()
        graph = better
        if news < least_news * total:
            break
    return graph


def _distance(a: Column, b: Column) -> Column:
    """Euclidean distance in double precision."""
    def between(left: pa.Array, right: pa.Array) -> pa.Array:
        if not len(left):
            return pa.array([], pa.float64())
        return pa.array(np.sqrt(((_matrix(left) - _matrix(right)) ** 2).sum(axis=1)))
    return F.arrow_udf(between, "double")(a, b)


def _walk(queries: DataFrame, nodes: DataFrame, graph: DataFrame, width: int, starts: int) -> DataFrame:
    """``(query_id, node, score)``: the ``width`` nearest nodes each of ``queries(query_id, target)`` meets.

    A query sets out from the nearest of ``starts`` nodes chosen by hash, and from its own vector
    if the graph has it, and goes on until it has visited the neighbours of all nodes it keeps.
    """
    links = _stored(graph.select("node", "near").unionByName(graph.select(F.col("near").alias("node"), F.col("node").alias("near"))).distinct(), "links")
    entries = nodes.orderBy(F.xxhash64("node"), "node").limit(starts)
    measured = queries.join(F.broadcast(entries)).select("query_id", "node", _distance(F.col("target"), F.col("vector")).alias("score"))
    own = queries.join(nodes, queries["target"] == nodes["vector"]).select("query_id", "node", F.lit(0.0).alias("score"))
    nearest = lambda df, n: top_n_per_key(df, ["query_id"], [F.col("score"), F.col("node")], n)
    known = nearest(measured, 8).unionByName(own).distinct().withColumn("visited", F.lit(False))
    while True:
        known = _stored(known, "walk")
        leaving = known.where(~F.col("visited"))
        if leaving.isEmpty():
            break
        reached = leaving.join(links, "node").select("query_id", F.col("near").alias("node")).distinct().join(known, ["query_id", "node"], "left_anti")
        fresh = reached.join(nodes, "node").join(queries, "query_id").select(
            "query_id", "node", _distance(F.col("target"), F.col("vector")).alias("score"), F.lit(False).alias("visited"))
        known = nearest(known.withColumn("visited", F.lit(True)).unionByName(fresh), width)
    return known.select("query_id", "node", "score")


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 10, links: int = 28, width: int = 200, starts: int = 256,
                       id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows found nearest to each query row.

    Queries are the rows where ``is_query`` of ``vec_id`` holds; each is compared with every row but
    itself, by Euclidean distance in double precision, ties to the smaller id. With fewer other
    rows, all are returned. See ``usable_vectors`` for rows that take no part.
    """
    usable = _stored(usable_vectors(rows, id_col, vector), "vectors")
    # Of equal vectors, no query needs more than the k smallest ids beside its own.
    nodes = _stored(usable.groupBy("vector").agg(F.min("vec_id").alias("node")).select("node", "vector"), "nodes")
    members = _stored(top_n_per_key(usable.join(nodes, "vector").select("node", "vec_id"), ["node"], [F.col("vec_id")], k + 1), "members")
    queries = _stored(usable.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("target")), "queries")
    found = _walk(queries, nodes, build_graph(nodes, links), max(width, k + 1), starts)
    rows = found.join(members, "node").where("vec_id != query_id")
    ranked = top_n_per_key(rows, ["query_id"], [F.col("score"), F.col("vec_id")], k, "rank")
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
