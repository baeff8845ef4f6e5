"""Graph jobs over the follower graph and the friend lists of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from quarry.operators import graph as ops
from quarry.operators import suggestions
from quarry.plans import inputs


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return ops.follower_edges(inputs.table(spark, base, "follows"))


def _default_source(spark: SparkSession, base: str) -> int | None:
    return ops.smallest(inputs.table(spark, base, "follows"), "follower")


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def bfs_distances(spark: SparkSession, base: str, source: int | None = None,
                  max_depth: int | None = None) -> DataFrame:
    source = _default_source(spark, base) if source is None else source
    if source is None:
        return _empty(spark, "vertex long, distance int")
    return ops.bfs_distances(_edges(spark, base), source, max_depth)


def shortest_path(spark: SparkSession, base: str, source: int | None = None, target: int = 1) -> DataFrame:
    source = _default_source(spark, base) if source is None else source
    if source is None:
        return _empty(spark, "path string")
    return ops.shortest_path(_edges(spark, base), source, target)


def path_length(spark: SparkSession, base: str, source: int | None = None, target: int = 1) -> DataFrame:
    source = _default_source(spark, base) if source is None else source
    if source is None:
        return _empty(spark, "length int")
    return ops.path_length(_edges(spark, base), source, target)


def reverse_adjacency(spark: SparkSession, base: str) -> DataFrame:
    return ops.reverse_adjacency(inputs.table(spark, base, "friend_lists"))


def top_in_degree(spark: SparkSession, base: str, k: int = 49) -> DataFrame:
    return ops.top_in_degree(inputs.table(spark, base, "friend_lists"), k)


def mutual_friends(spark: SparkSession, base: str, k: int = 49) -> DataFrame:
    return ops.mutual_friends(inputs.table(spark, base, "friend_lists"), k)


def friend_set_overlap(spark: SparkSession, base: str, member: int = 1,
                       reference: list[int] | None = None) -> DataFrame:
    return ops.friend_set_overlap(inputs.table(spark, base, "friend_lists"), member, reference)


def friend_suggestions(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return suggestions.suggest_friends(inputs.table(spark, base, "friend_lists"), k)
