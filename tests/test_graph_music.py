"""Graph and music jobs: reference SQL, a brute-force search, and boundary cases."""

from collections import deque

import pytest

from quarry.operators import graph as gops
from quarry.operators import music as mops
from quarry.plans import graph, music

CASES = [
    (graph, "reverse_adjacency", False), (graph, "top_in_degree", True), (graph, "mutual_friends", True),
    (graph, "friend_set_overlap", False),
    (music, "co_listen_edges", False), (music, "user_track_edges", False), (music, "user_artist_edges", False),
    (music, "artist_track_edges", False), (music, "weakest_edges", True), (music, "user_library", True),
    (music, "plays_in_range", False), (music, "expiring_play_counts", False), (music, "recent_plays", False),
    (music, "track_leaderboard", False), (music, "track_lookup", False),
    (music, "personalized_pagerank", False), (music, "recommend_tracks", True),
]


def _brute_bfs(pairs, source):
    adj = {}
    for s, d in pairs:
        if s != d:
            adj.setdefault(s, set()).add(d)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        for w in adj.get(v, ()):
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    return dist, adj


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    follows = spark.read.parquet(f"{base}/follows.parquet").collect()
    pairs = [(r["follower"], r["user"]) for r in follows]
    source = min(p[0] for p in pairs)
    dist, adj = _brute_bfs(pairs, source)
    got = {r["vertex"]: r["distance"] for r in graph.bfs_distances(spark, base).collect()}
    assert got == dist
    lengths = graph.path_length(spark, base).collect()
    paths = graph.shortest_path(spark, base).collect()
    if 1 in dist:
        assert [r["length"] for r in lengths] == [dist[1]]
        ids = [int(v) for v in paths[0]["path"].split(",")]
        assert ids[0] == source and ids[-1] == 1 and len(ids) == dist[1] + 1
        assert all(b in adj[a] for a, b in zip(ids, ids[1:]))
    else:
        assert lengths == [] and paths == []


def test_search_edge_cases(spark):
    edges = gops.follower_edges(spark.createDataFrame(
        [(2, 1), (3, 2), (1, 3), (4, 1), (4, 4), (4, 1)], "user long, follower long"))
    assert [tuple(r) for r in gops.path_length(edges, 1, 1).collect()] == [(0,)]
    assert [tuple(r) for r in gops.shortest_path(edges, 1, 1).collect()] == [("1",)]
    assert gops.path_length(edges, 1, 9).collect() == []
    assert [tuple(r) for r in gops.shortest_path(edges, 1, 4).collect()] == [("1,4",)]
    got = {r["vertex"]: r["distance"] for r in gops.bfs_distances(edges, 1, max_depth=1).collect()}
    assert got == {1: 0, 2: 1, 4: 1}


def test_co_listen_gap_boundary(spark):
    plays = spark.createDataFrame(
        [(1, 1, 10, 0), (1, 1, 20, 420), (2, 1, 10, 0), (2, 1, 20, 421), (3, 1, 10, 0), (3, 1, 10, 5)],
        "user_id long, artist_id long, track_id long, ts long")
    got = {(r["src"], r["dst"]): r["count"] for r in mops.co_listen_counts(plays, 420).collect()}
    assert got == {(10, 20): 1, (20, 10): 1}


def test_expiring_counts_ttl_boundary(spark):
    plays = spark.createDataFrame([(1, 1, 1, t) for t in (0, 10, 21, 31)] + [(1, 1, 1, 31)],
                                  "user_id long, artist_id long, track_id long, ts long")
    got = sorted(tuple(r) for r in mops.expiring_play_counts(plays, (10,)).collect())
    assert got == [(1, 10, 0, 10, 2), (1, 10, 21, 31, 3)]


def test_normalised_weights_sum_to_one(spark, sf001):
    from pyspark.sql import functions as F
    sums = music.co_listen_edges(spark, sf001).groupBy("src").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_expiring_counts_chain_across_buckets(spark):
    ts = [0, 8, 16, 24, 40, 95, 101, 200]
    plays = spark.createDataFrame([(1, 1, 1, t) for t in ts] + [(2, 1, 1, 5)],
                                  "user_id long, artist_id long, track_id long, ts long")
    want = sorted(tuple(r) for r in mops.expiring_play_counts(plays, (10,), bucket_seconds=10**9).collect())
    for width in (5, 7, 10, 33):
        got = sorted(tuple(r) for r in mops.expiring_play_counts(plays, (10,), bucket_seconds=width).collect())
        assert got == want
    assert want == [(1, 10, 0, 24, 4), (1, 10, 40, 40, 1), (1, 10, 95, 101, 2), (1, 10, 200, 200, 1), (2, 10, 5, 5, 1)]


def test_recent_items_capped_and_sliced(spark):
    plays = spark.createDataFrame([(1, 1, i, i) for i in range(110)], "user_id long, artist_id long, track_id long, ts long")
    full = mops.recent_plays(plays, 100).first()["tracks"]
    assert full == list(range(109, 9, -1))
    assert mops.recent_plays(plays, 100, start=2, stop=4).first()["tracks"] == [107, 106, 105]
