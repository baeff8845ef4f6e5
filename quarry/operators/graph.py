"""Graph search and friend-list analytics.

Searches expand a frontier with one join per hop against edges partitioned by source once,
anti-join the visited set, and checkpoint reliably every hop so lineage stays one hop long
and a lost executor recomputes only the last hop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry import session
from quarry.operators.core import bounded_broadcast, top_n_per_key


def follower_edges(follows: DataFrame, user_col: str = "user", follower_col: str = "follower") -> DataFrame:
    """Directed edges ``(src, dst)`` from follower to user, repeats and self-loops removed."""
    return (
        follows.select(F.col(follower_col).alias("src"), F.col(user_col).alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    session.checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bfs(edges: DataFrame, source: int, max_depth: int | None = None, target: int | None = None,
        with_path: bool = False) -> DataFrame:
    """Breadth-first search from ``source``: ``(vertex, distance[, path])``.

    Stops when no new vertex is found, at ``max_depth``, or once ``target`` is reached.
    With ``with_path``, every vertex carries the smallest (by vertex ids) of its shortest
    paths, an array from the source.

    Each hop's new vertices are checkpointed once; the visited set is the union of those
    checkpoints, so no hop rewrites earlier ones and lineage never grows past one hop.
    """
    spark = edges.sparkSession
    by_src = edges.select("src", "dst").repartition("src").persist()
    cols = "vertex long, distance int" + (", path array<long>" if with_path else "")
    start = [(source, 0, [source])] if with_path else [(source, 0)]
    frontier = spark.createDataFrame(start, cols)
    layers = [frontier]
    depth = 0
    try:
        while (max_depth is None or depth < max_depth) and not (target is not None and source == target):
            depth += 1
            visited = reduce(DataFrame.unionByName, [layer.select("vertex") for layer in layers])
            step = frontier.join(by_src, frontier["vertex"] == by_src["src"])
            if with_path:
                reached = step.groupBy(F.col("dst").alias("vertex")).agg(
                    F.min(F.concat("path", F.array("dst"))).alias("path")
                )
            else:
                reached = step.select(F.col("dst").alias("vertex")).distinct()
            new = reached.join(visited, "vertex", "left_anti").withColumn("distance", F.lit(depth))
            new = _checkpoint(new.select("vertex", "distance", *(["path"] if with_path else [])))
            hit = F.count_if(F.col("vertex") == F.lit(target)) if target is not None else F.lit(0)
            stats = new.agg(F.count(F.lit(1)).alias("n"), hit.alias("hit")).first()
            if stats["n"] == 0:
                break
            layers.append(new)
            frontier = new
            if stats["hit"] > 0:
                break
    finally:
        by_src.unpersist()
    return reduce(DataFrame.unionByName, layers)


def bfs_distances(edges: DataFrame, source: int, max_depth: int | None = None) -> DataFrame:
    """Fewest edges from ``source`` to every vertex it reaches (the source at 0)."""
    return bfs(edges, source, max_depth).select("vertex", "distance")


def shortest_path(edges: DataFrame, source: int, target: int) -> DataFrame:
    """One row ``path``: the smallest shortest path from ``source`` to ``target`` joined
    with ``,``; no row when unreachable."""
    found = bfs(edges, source, target=target, with_path=True)
    return found.where(F.col("vertex") == target).select(
        F.array_join(F.transform("path", lambda v: v.cast("string")), ",").alias("path")
    )


def path_length(edges: DataFrame, source: int, target: int) -> DataFrame:
    """One row ``length``: fewest edges from ``source`` to ``target``; 0 when equal."""
    found = bfs(edges, source, target=target)
    return found.where(F.col("vertex") == target).select(F.col("distance").cast("int").alias("length"))


def _entries(friend_lists: DataFrame, distinct: bool, *within: str) -> DataFrame:
    friends = F.coalesce(F.col("friends"), F.array().cast("array<bigint>"))
    if distinct:
        friends = F.array_distinct(friends)
    return friend_lists.select(*within, F.col("user").alias("owner"), F.explode(friends).alias("friend")).where(
        F.col("friend").isNotNull()
    )


def reverse_adjacency(friend_lists: DataFrame) -> DataFrame:
    """For every listed id, the sorted distinct users whose list holds it.

    Pairs are de-duplicated by a partial aggregate before the ids are gathered per friend.
    """
    pairs = _entries(friend_lists, distinct=True).distinct()
    return pairs.groupBy("friend").agg(F.array_sort(F.collect_list("owner")).alias("listed_by"))


def top_in_degree(friend_lists: DataFrame, k: int = 49) -> DataFrame:
    """Ids listed most often (repeats within a list count), ties by id."""
    counts = _entries(friend_lists, distinct=False).groupBy(F.col("friend").alias("user")).agg(
        F.count(F.lit(1)).alias("in_degree")
    )
    return counts.orderBy(F.col("in_degree").desc(), F.col("user").asc()).limit(k)


def _common_counts(entries: DataFrame, *within: str) -> DataFrame:
    left = entries.select(*within, "owner", F.col("friend").alias("u1"))
    right = entries.select(*within, "owner", F.col("friend").alias("u2"))
    pairs = left.join(right, [*within, "owner"]).where(F.col("u1") < F.col("u2"))
    return pairs.groupBy(*within, "u1", "u2").agg(F.count(F.lit(1)).alias("common"))


def mutual_friends(friend_lists: DataFrame, k: int = 49, probe: int = 200) -> DataFrame:
    """The ``k`` pairs ``u1 < u2`` with the most common listers (lists taken as sets).

    Exact top-k with threshold pruning instead of pairing every list in full: a pair's
    count is at most the smaller in-degree of its two users, so once a lower bound ``t`` on
    the k-th largest count is known, only users with in-degree ``>= t`` can be in a result
    pair. The bound comes from the exact counts among the ``probe`` users of highest
    in-degree. Pairs are then formed by a self-join on the list owner (split by the skew
    join when one list is long) and counted with a map-side partial aggregate.
    """
    entries = _entries(friend_lists, distinct=True).persist()
    try:
        degree = entries.groupBy("friend").agg(F.count(F.lit(1)).alias("deg"))
        heads = degree.orderBy(F.col("deg").desc(), F.col("friend").asc()).limit(probe).select("friend")
        probe_entries = entries.join(bounded_broadcast(heads, probe), "friend", "left_semi")
        probe_counts = _common_counts(probe_entries)
        kth = probe_counts.select("common").orderBy(F.col("common").desc()).offset(k - 1).limit(1).first()
        bound = kth["common"] if kth else 1
        eligible = degree.where(F.col("deg") >= bound).select("friend")
        kept = entries.join(eligible, "friend", "left_semi")
        counts = _common_counts(kept).where(F.col("common") >= bound)
        result = counts.orderBy(F.col("common").desc(), F.col("u1").desc(), F.col("u2").desc()).limit(k)
        return _checkpoint(result.select("common", "u1", "u2"))
    finally:
        entries.unpersist()


def mutual_friends_within(friend_lists: DataFrame, part: str, k: int = 49, probe: int = 200) -> DataFrame:
    """``(part, common, u1, u2)``: what :func:`mutual_friends` finds in the lists of each value of ``part``,
    for all of them at once."""
    entries = _entries(friend_lists, True, part).persist()
    try:
        degree = entries.groupBy(part, "friend").agg(F.count("*").alias("deg"))
        heads = top_n_per_key(degree, [part], [F.desc("deg"), F.asc("friend")], probe).select(part, "friend")
        probed = _common_counts(entries.join(heads, [part, "friend"], "left_semi"), part)
        bounds = top_n_per_key(probed, [part], [F.desc("common")], k, "place").where(F.col("place") == k)
        bounds = _checkpoint(bounds.select(part, F.col("common").alias("bound")))
        bound = F.coalesce("bound", F.lit(1))
        eligible = degree.join(bounds, part, "left").where(F.col("deg") >= bound).select(part, "friend")
        counts = _common_counts(entries.join(eligible, [part, "friend"], "left_semi"), part)
        top = top_n_per_key(counts.join(bounds, part, "left").where(F.col("common") >= bound), [part],
                            [F.desc("common"), F.desc("u1"), F.desc("u2")], k)
        return _checkpoint(top.select(part, "common", "u1", "u2"))
    finally:
        entries.unpersist()


def friend_set_overlap(friend_lists: DataFrame, member: int = 1,
                       reference: list[int] | None = None) -> DataFrame:
    """Per user: sorted distinct friends, their number, whether ``member`` is among them and
    the sorted ids shared with the ``reference`` set. A projection; no shuffle."""
    ref = list(range(1, 11)) if reference is None else reference
    raw = F.coalesce(F.col("friends"), F.array().cast("array<bigint>"))
    friends = F.array_sort(F.array_distinct(F.filter(raw, lambda x: x.isNotNull())))
    ref_array = F.array(*[F.lit(v).cast("bigint") for v in ref]) if ref else F.array().cast("array<bigint>")
    with_friends = friend_lists.select("user", friends.alias("friends"))
    return with_friends.select(
        "user",
        "friends",
        F.size("friends").cast("int").alias("n_friends"),
        F.array_contains("friends", F.lit(member).cast("bigint")).alias("has_member"),
        F.array_sort(F.array_intersect("friends", ref_array)).alias("shared"),
    )


def smallest(df: DataFrame, col: str | Column) -> int | None:
    """The smallest value of a column, or None for an empty table."""
    row = df.agg(F.min(col).alias("m")).first()
    return None if row is None else row["m"]
