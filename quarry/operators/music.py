"""Listening analytics and graph-based track recommendation over play events.

Vertices of the music graph are typed (user, track, artist), because user ids and track
ids share a numeric range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry import session
from quarry.operators.core import top_n_normalized, top_n_per_key

USER, TRACK, ARTIST = "user", "track", "artist"


def co_listen_counts(plays: DataFrame, gap: int = 420) -> DataFrame:
    """``(src, dst, count)``: pairs of plays by one user, of different tracks, at most ``gap``
    seconds apart, counted in both directions (repeated rows are separate plays).

    A band join: both sides are keyed by ``(user, ts div gap)``; the right side is copied
    into its own and both neighbouring buckets, so every pair meets exactly once and no
    key holds more than three buckets of one user's plays.
    """
    base = plays.select("user_id", "track_id", "ts").where(F.col("ts").isNotNull())
    left = base.withColumn("bucket", F.floor(F.col("ts") / gap))
    right = base.select(
        "user_id",
        F.col("track_id").alias("track2"),
        F.col("ts").alias("ts2"),
        F.explode(F.array(*[F.floor(F.col("ts") / gap) + d for d in (-1, 0, 1)])).alias("bucket"),
    )
    pairs = left.join(right, ["user_id", "bucket"]).where(
        (F.col("track_id") != F.col("track2")) & (F.abs(F.col("ts") - F.col("ts2")) <= gap)
    )
    return pairs.groupBy(F.col("track_id").alias("src"), F.col("track2").alias("dst")).agg(
        F.count(F.lit(1)).alias("count")
    )


def co_listen_edges(plays: DataFrame, gap: int = 420, n: int = 40) -> DataFrame:
    """Track-to-track weights: the ``n`` largest co-listen counts per track, normalised."""
    return top_n_normalized(co_listen_counts(plays, gap), "src", "dst", "count", n)


def affinity_edges(plays: DataFrame, src_col: str, dst_col: str, n: int) -> DataFrame:
    """``src_col``-to-``dst_col`` weights by play count: the ``n`` largest per source,
    divided by the sum of the kept counts."""
    counts = (
        plays.where(F.col(src_col).isNotNull() & F.col(dst_col).isNotNull())
        .groupBy(src_col, dst_col)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_n_normalized(counts, src_col, dst_col, "count", n)


def weakest_edges(edges: DataFrame, max_rank: int = 49, k: int = 40) -> DataFrame:
    """Edges whose rank by ascending weight (1 + edges strictly lighter) is at most
    ``max_rank``, first ``k`` by ids.

    Rank ``<= max_rank`` holds exactly when the weight is at most the ``max_rank``-th
    smallest weight, which a distributed top-k finds; no global window is needed.
    """
    cut = edges.select("weight").orderBy("weight").offset(max_rank - 1).limit(1).first()
    kept = edges if cut is None else edges.where(F.col("weight") <= F.lit(cut["weight"]))
    return kept.select("src", "dst", "weight").orderBy("src", "dst").limit(k)


def most_active_user(plays: DataFrame) -> int | None:
    """The user with the most plays (ties by the smaller id)."""
    row = (
        plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("user_id").asc())
        .first()
    )
    return None if row is None else row["user_id"]


def library(plays: DataFrame, catalogue: DataFrame, user: int) -> DataFrame:
    """Catalogue rows of the distinct tracks and artists ``user`` played: ``(id, kind, name, artist)``."""
    mine = plays.where(F.col("user_id") == user)
    ids = mine.select(F.col("track_id").alias("id")).union(
        mine.where(F.col("artist_id").isNotNull()).select(F.col("artist_id").alias("id"))
    ).distinct()
    return ids.join(catalogue.select("id", "kind", "name", "artist"), "id")


def user_library(plays: DataFrame, catalogue: DataFrame, user: int, k: int = 40) -> DataFrame:
    """First ``k`` library rows by artist, name (nulls last), id."""
    return library(plays, catalogue, user).orderBy(
        F.col("artist").asc_nulls_last(), F.col("name").asc_nulls_last(), F.col("id").asc()
    ).limit(k)


def music_graph(plays: DataFrame, user: int, co_listen_n: int = 1000) -> DataFrame:
    """Typed weighted edges ``(src_kind, src, dst_kind, dst, weight)`` of the music graph as a walk from
    ``user`` sees it: track-track co-listening (x1), user-track (x0.5), user-artist (x0.5), artist-track (x1).
    No edge leads to a user, so only this user's own edges matter."""
    mine = plays.where(F.col("user_id") == user)

    def typed(edges: DataFrame, src_kind: str, dst_kind: str, factor: float) -> DataFrame:
        return edges.select(
            F.lit(src_kind).alias("src_kind"), F.col("src"),
            F.lit(dst_kind).alias("dst_kind"), F.col("dst"),
            (F.col("weight") * factor).alias("weight"),
        )

    return (
        typed(co_listen_edges(plays, n=co_listen_n), TRACK, TRACK, 1.0)
        .unionByName(typed(affinity_edges(mine, "user_id", "track_id", 1000), USER, TRACK, 0.5))
        .unionByName(typed(affinity_edges(mine, "user_id", "artist_id", 100), USER, ARTIST, 0.5))
        .unionByName(typed(affinity_edges(plays, "artist_id", "track_id", 100), ARTIST, TRACK, 1.0))
    )


def personalized_pagerank(edges: DataFrame, start: DataFrame, user: int, alpha: float = 0.15,
                          rounds: int = 5) -> DataFrame:
    """Scores ``(kind, vertex, score)`` after ``rounds`` of
    ``x(v) = alpha * u(v) + (1 - alpha) * sum_{(s,v)} w(s,v) x(s)``, ``u`` being 1 at the user.

    ``start`` holds the typed vertices ``(kind, vertex)`` with initial score 1; mass at
    vertices without out-edges is lost. Edges are partitioned by source once and kept;
    each round is one join and one aggregate, checkpointed to cut lineage. Scores are
    rounded to 5 decimals at the end.
    """
    spark = edges.sparkSession
    session.checkpoint_dir(spark)
    by_src = edges.repartition("src_kind", "src").persist()
    x = start.select("kind", "vertex", F.lit(1.0).alias("score")).distinct().checkpoint(eager=True)
    restart = spark.createDataFrame([(USER, user, alpha)], "kind string, vertex long, r double")
    try:
        for _ in range(rounds):
            spread = x.join(by_src, (x["kind"] == by_src["src_kind"]) & (x["vertex"] == by_src["src"]))
            walked = spread.groupBy(F.col("dst_kind").alias("kind"), F.col("dst").alias("vertex")).agg(
                (F.sum(F.col("weight") * F.col("score")) * (1.0 - alpha)).alias("w")
            )
            merged = walked.join(F.broadcast(restart), ["kind", "vertex"], "full")
            x = merged.select(
                "kind", "vertex", (F.coalesce("w", F.lit(0.0)) + F.coalesce("r", F.lit(0.0))).alias("score")
            ).checkpoint(eager=True)
    finally:
        by_src.unpersist()
    return x.where(F.col("score") > 0).select("kind", "vertex", F.round("score", 5).alias("score"))


def start_vector(plays: DataFrame, user: int) -> DataFrame:
    """``(kind, vertex)``: the user and every track and artist this user has played."""
    mine = plays.where(F.col("user_id") == user)
    me = plays.sparkSession.createDataFrame([(USER, user)], "kind string, vertex long")
    tracks = mine.select(F.lit(TRACK).alias("kind"), F.col("track_id").alias("vertex"))
    artists = mine.select(F.lit(ARTIST).alias("kind"), F.col("artist_id").alias("vertex"))
    return me.unionByName(tracks).unionByName(artists).where("vertex is not null").distinct()


def recommend_tracks(scores: DataFrame, catalogue: DataFrame, k: int = 40) -> DataFrame:
    """The ``k`` best-scored track vertices that are catalogue tracks, with names."""
    tracks = catalogue.where(F.col("kind") == "track").select(F.col("id").alias("vertex"), "name", "artist")
    scored = scores.where(F.col("kind") == TRACK).join(tracks, "vertex")
    return scored.orderBy(F.col("score").desc(), F.col("vertex").asc()).limit(k).select(
        F.col("vertex").alias("track_id"), "name", "artist", "score"
    )


def plays_in_range(plays: DataFrame, after: int, before: int, n: int = 4) -> DataFrame:
    """Per user, the ``n`` earliest plays with ``after < ts < before`` (ties by track, artist)."""
    inside = plays.where((F.col("ts") > after) & (F.col("ts") < before))
    ranked = top_n_per_key(inside, ["user_id"], [F.col("ts"), F.col("track_id"), F.col("artist_id")], n, "seq")
    return ranked.select("user_id", F.col("seq").cast("int").alias("seq"), "ts", "track_id")


def expiring_play_counts(plays: DataFrame, ttls: Sequence[int] = (10, 60, 300),
                         bucket_seconds: int = 86_400) -> DataFrame:
    """Per user and ttl, counters over maximal runs of plays whose consecutive gaps are at
    most ``ttl`` seconds.

    Two phases, so a user with a large share of all plays is not sessionised in one task:
    session windows are formed per (user, ttl, time bucket), which splits a heavy user by
    bucket; then only each bucket's first and last session can merge with a neighbouring
    bucket, so the cross-bucket chaining runs over at most two rows per user and bucket.
    Sessions strictly inside a bucket are final after the first phase.
    """
    with_ttl = plays.where(F.col("ts").isNotNull()).select(
        "user_id", "ts", F.explode(F.array(*[F.lit(int(t)) for t in ttls])).alias("ttl")
    )
    gap = F.concat(F.col("ttl").cast("string"), F.lit(" seconds"))
    bucket = F.floor(F.col("ts") / bucket_seconds).alias("bucket")
    local = with_ttl.groupBy("user_id", "ttl", bucket, F.session_window(F.timestamp_seconds("ts"), gap)).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("plays")
    )
    return chain_sessions(local).select(
        "user_id", F.col("ttl").cast("int").alias("ttl"), "first_ts", "last_ts", F.col("plays").cast("bigint").alias("plays")
    )


def merge_sessions(parts: DataFrame) -> DataFrame:
    """Sessions ``(user_id, ttl, bucket, first_ts, last_ts, plays)`` from parts of sessions that may overlap."""
    in_bucket = Window.partitionBy("user_id", "ttl", "bucket").orderBy("first_ts", "last_ts")
    ended = F.max("last_ts").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(ended.isNull() | (F.col("first_ts") - ended > F.col("ttl")), 1).otherwise(0)
    numbered = parts.withColumn("__new", starts).withColumn("__session", F.sum("__new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "ttl", "bucket", "__session").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("plays").alias("plays")).drop("__session")


def chain_sessions(local: DataFrame) -> DataFrame:
    """Joins sessions ``(user_id, ttl, bucket, first_ts, last_ts, plays)`` formed per time bucket
    where they are at most ``ttl`` seconds apart across a bucket's border."""
    in_bucket = Window.partitionBy("user_id", "ttl", "bucket")
    marked = local.withColumn("__edge", (F.col("first_ts") == F.min("first_ts").over(in_bucket))
                              | (F.col("first_ts") == F.max("first_ts").over(in_bucket)))
    cols = ["user_id", "ttl", "first_ts", "last_ts", "plays"]
    interior = marked.where(~F.col("__edge")).select(*cols)
    edges = marked.where("__edge")
    in_user = Window.partitionBy("user_id", "ttl").orderBy("first_ts")
    starts = F.lag("last_ts").over(in_user).isNull() | (F.col("first_ts") - F.lag("last_ts").over(in_user) > F.col("ttl"))
    chained = edges.withColumn("__new", starts.cast("int")).withColumn(
        "__chain", F.sum("__new").over(in_user.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = chained.groupBy("user_id", "ttl", "__chain").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("plays").alias("plays")
    ).select(*cols)
    return interior.unionByName(merged)


def recent_plays(plays: DataFrame, n: int = 100, start: int = 0, stop: int | None = None) -> DataFrame:
    """Per user, the track ids of the newest ``n`` plays (ts desc, track desc), optionally only
    positions ``start``..``stop`` (0-based, inclusive) of that list. Only ``n`` rows per
    user are ever gathered."""
    ranked = top_n_per_key(plays, ["user_id"], [F.col("ts").desc(), F.col("track_id").desc()], n, "rn")
    if start or stop is not None:
        last = n - 1 if stop is None else min(stop, n - 1)
        ranked = ranked.where(F.col("rn").between(start + 1, last + 1))
    return ranked.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rn", "track_id"))), lambda s: s["track_id"]).alias("tracks")
    )


def track_leaderboard(plays: DataFrame, lo: int = 5, hi: int = 50) -> DataFrame:
    """Tracks with ``lo <= plays <= hi`` and their 0-based rank among all tracks (score desc,
    id asc).

    rank = tracks with a higher score + tracks with the same score and a smaller id. The
    first term comes from a running sum over the per-score histogram (one row per distinct
    score); the second from a window partitioned by score, so no task sees all tracks.
    """
    scores = plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("score"))
    hist = scores.groupBy("score").agg(F.count(F.lit(1)).alias("tracks"))
    above = hist.withColumn(
        "above",
        F.coalesce(
            F.sum("tracks").over(Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("score", "above")
    kept = scores.where(F.col("score").between(lo, hi))
    within = F.row_number().over(Window.partitionBy("score").orderBy("track_id")) - 1
    ranked = kept.withColumn("within", within).join(F.broadcast(above.where(F.col("score").between(lo, hi))), "score")
    return ranked.select("track_id", "score", (F.col("above") + F.col("within")).cast("bigint").alias("rank"))


def track_lookup(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every distinct played track id with its catalogue name, artist and kind (NULL if unknown)."""
    ids = plays.select("track_id").distinct()
    return ids.join(catalogue.select(F.col("id").alias("track_id"), "name", "artist", "kind"), "track_id", "left")


def play_profile(plays: DataFrame) -> DataFrame:
    """Per user: the last played track and artist, the time of the last play and all plays. A
    play without an artist leaves the last artist as it is."""
    artist_at = F.when(F.col("artist_id").isNotNull(), F.struct("ts", "artist_id"))
    return plays.groupBy("user_id").agg(
        F.max_by("track_id", F.struct("ts", "track_id")).alias("last_track"), F.max_by("artist_id", artist_at).alias("last_artist"),
        F.max("ts").alias("last_ts"), F.count("*").alias("plays"))


def weekly_chart(plays: DataFrame, catalogue: DataFrame, n: int = 40) -> DataFrame:
    """The ``n`` most played tracks of each week (from Monday, UTC), with last week's place, the best
    place so far and the number of charts a track has been on."""
    week = F.trunc(F.timestamp_seconds("ts"), "week").alias("week")
    counts = plays.groupBy(week, "track_id").agg(F.count("*").alias("plays"))
    charts = top_n_per_key(counts, ["week"], [F.desc("plays"), F.asc("track_id")], n, "rank")
    so_far = Window.partitionBy("track_id").orderBy("week")
    last_week = F.when(F.lag("week").over(so_far) == F.date_sub("week", 7), F.lag("rank").over(so_far))
    tracks = catalogue.where(F.col("kind") == TRACK).select(F.col("id").alias("track_id"), "name", "artist")
    placed = charts.select("*", last_week.alias("last_rank"), F.min("rank").over(so_far).alias("peak"), F.row_number().over(so_far).cast("bigint").alias("weeks"))
    return placed.join(tracks, "track_id", "left").select(
        "week", F.col("rank").cast("int").alias("rank"), "track_id", "name", "artist", "plays", F.col("last_rank").cast("int").alias("last_rank"),
        F.col("peak").cast("int").alias("peak"), "weeks")
