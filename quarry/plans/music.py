"""Listening and recommendation jobs over the plays and catalogue of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import music as ops
from quarry.plans import inputs

# Default range of plays_in_range: the first week of February 2024, UTC, exclusive bounds.
RANGE_AFTER = int(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc).timestamp())
RANGE_BEFORE = int(dt.datetime(2024, 2, 8, tzinfo=dt.timezone.utc).timestamp())


def _plays(spark: SparkSession, base: str) -> DataFrame:
    return inputs.table(spark, base, "plays")


def _catalogue(spark: SparkSession, base: str) -> DataFrame:
    return inputs.table(spark, base, "catalogue")


def co_listen_edges(spark: SparkSession, base: str, gap: int = 420, n: int = 40) -> DataFrame:
    return ops.co_listen_edges(_plays(spark, base), gap, n)


def user_track_edges(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    return ops.affinity_edges(_plays(spark, base), "user_id", "track_id", n)


def user_artist_edges(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return ops.affinity_edges(_plays(spark, base), "user_id", "artist_id", n)


def artist_track_edges(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return ops.affinity_edges(_plays(spark, base), "artist_id", "track_id", n)


def weakest_edges(spark: SparkSession, base: str, max_rank: int = 49, k: int = 40) -> DataFrame:
    return ops.weakest_edges(co_listen_edges(spark, base), max_rank, k)


def _user(spark: SparkSession, base: str, user: int | None) -> int | None:
    return ops.most_active_user(_plays(spark, base)) if user is None else user


def user_library(spark: SparkSession, base: str, user: int | None = None, k: int = 40) -> DataFrame:
    user = _user(spark, base, user)
    if user is None:
        return spark.createDataFrame([], "id long, kind string, name string, artist string")
    return ops.user_library(_plays(spark, base), _catalogue(spark, base), user, k)


def personalized_pagerank(spark: SparkSession, base: str, user: int | None = None, rounds: int = 5) -> DataFrame:
    """Random-walk scores ``(kind, vertex, score)`` for one user (the most active by default)."""
    user = _user(spark, base, user)
    if user is None:
        return spark.createDataFrame([], "kind string, vertex long, score double")
    plays = _plays(spark, base)
    return ops.personalized_pagerank(ops.music_graph(plays, user), ops.start_vector(plays, user), user, rounds=rounds)


def recommend_tracks(spark: SparkSession, base: str, user: int | None = None, k: int = 40) -> DataFrame:
    return ops.recommend_tracks(personalized_pagerank(spark, base, user), _catalogue(spark, base), k)


def plays_in_range(spark: SparkSession, base: str, after: int = RANGE_AFTER, before: int = RANGE_BEFORE,
                   n: int = 4) -> DataFrame:
    return ops.plays_in_range(_plays(spark, base), after, before, n)


def expiring_play_counts(spark: SparkSession, base: str, ttls: tuple[int, ...] = (10, 60, 300)) -> DataFrame:
    return ops.expiring_play_counts(_plays(spark, base), ttls)


def recent_plays(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return ops.recent_plays(_plays(spark, base), n)


def track_leaderboard(spark: SparkSession, base: str, lo: int = 5, hi: int = 50) -> DataFrame:
    return ops.track_leaderboard(_plays(spark, base), lo, hi)


def track_lookup(spark: SparkSession, base: str) -> DataFrame:
    return ops.track_lookup(_plays(spark, base), _catalogue(spark, base))


def play_entity_profile(spark: SparkSession, base: str) -> DataFrame:
    return ops.play_profile(inputs.table(spark, base, "plays"))


def weekly_track_chart(spark: SparkSession, base: str, n: int = 40) -> DataFrame:
    return ops.weekly_chart(_plays(spark, base), _catalogue(spark, base), n)
