"""People a user may know: the users whose friend lists share most with their own.

Most shared friends are listed by few users, and joining on those alone gives few pairs. Friends
whom many list are kept as one short set per user, ordered from the rarest, and first bring together
only the users with the smallest ids among those who list them. Sets are compared only where they
could still change a user's best suggestions, and every distinct set once: the rarest friend that
two sets with ``t`` in common share is among the ``size - t + 1`` rarest of both. So a friend whom
nearly everybody lists never brings all of them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry import session
from quarry.operators.core import bounded_broadcast, top_n_per_key
from quarry.sources.sinks import stored


def meeting_pairs(listed: DataFrame, rare: DataFrame, widely: DataFrame, first: DataFrame) -> DataFrame:
    """``(user, suggested, rare, lists, listed)``: the users that a common friend brings together.

    Sharing is mutual, so a pair is there once, with the smaller id first. ``rare`` counts its common
    rarely listed friends; ``lists`` and ``listed`` say whether the first lists the second and the
    other way round.
    """
    user, suggested = F.col("user"), F.col("suggested")
    ordered = lambda pairs, *columns: pairs.where(user != suggested).select(
        F.least(user, suggested).alias("user"), F.greatest(user, suggested).alias("suggested"), *columns)
    by_rare = rare.join(rare.withColumnRenamed("user", "suggested"), "friend").where(user < suggested)
    pairs = ordered(by_rare, F.lit(1).alias("rare")).unionByName(ordered(widely.join(first, "friend"), F.lit(0).alias("rare")))
    met = pairs.groupBy("user", "suggested").agg(F.sum("rare").alias("rare"))
    entries = ordered(listed.withColumnRenamed("friend", "suggested"), (user < suggested).alias("lists"), (user > suggested).alias("listed"))
    known = entries.groupBy("user", "suggested").agg(F.max("lists").alias("lists"), F.max("listed").alias("listed"))
    return met.join(known, ["user", "suggested"], "left").fillna(False, ["lists", "listed"])


def suggest_friends(friend_lists: DataFrame, k: int = 10, widely_listed: int = 100, first_listers: int = 32) -> DataFrame:
    """``(user, rank, suggested, common)``: per user, the ``k`` other users with a list of their own
    who aren't in the user's list and share most friends with it; ties to the smaller id.

    Lists ``(user, friends)`` count as sets without nulls. Friends in more than ``widely_listed``
    lists are compared as sets, after meeting the ``first_listers`` of each; the result doesn't depend on these.
    """
    session.prepare(friend_lists.sparkSession)
    listed = stored(friend_lists.select("user", F.explode("friends").alias("friend")).where("friend is not null").distinct(), "friend-entries")
    degrees = listed.groupBy("friend").agg(F.count("*").alias("listers"))
    wide = bounded_broadcast(degrees.where(F.col("listers") > widely_listed))
    marked = listed.join(wide, "friend", "left")
    by_rarity = F.transform(F.array_sort(F.collect_list(F.when(F.col("listers").isNotNull(), F.struct("listers", "friend")))), lambda x: x["friend"])
    users = stored(marked.groupBy("user").agg(by_rarity.alias("wide"), F.count("*").alias("n_friends")), "friend-sets")

    rare = marked.where("listers is null").select("user", "friend")
    widely = marked.where("listers is not null").select("user", "friend")
    first = top_n_per_key(widely.withColumnRenamed("user", "suggested"), ["friend"], [F.col("suggested")], first_listers)
    met = meeting_pairs(listed, rare, widely, first).where("not (lists and listed)")
    shared = met.join(users.select("user", "wide"), "user").join(users.select(F.col("user").alias("suggested"), F.col("wide").alias("other")), "suggested")
    counted = shared.select("user", "suggested", "lists", "listed", (F.col("rare") + F.size(F.array_intersect("wide", "other"))).alias("common"))
    both_ways = counted.select("common", F.expr("stack(2, user, suggested, lists, suggested, user, listed) as (user, suggested, known)"))
    unknown = lambda pairs: pairs.join(listed.withColumnRenamed("friend", "suggested"), ["user", "suggested"], "left_anti")
    best = lambda pairs: top_n_per_key(pairs, ["user"], [F.desc("common"), F.asc("suggested")], k, "rank")
    near = stored(best(both_ways.where("not known").drop("known")), "suggestions")

    # A user who shares only widely listed friends can still come in where the last of the k shares no
    # more than the user has of these. One such friend is not enough where the first who list it have
    # been met and k of them can't be in the user's own list.
    last = near.groupBy("user").agg(F.min(F.when(F.col("rank") == k, F.col("common"))).alias("least"))
    enough = F.when(F.col("n_friends") + k < first_listers, 2).otherwise(1)
    waiting = users.join(last, "user", "left").withColumn("least", F.greatest("least", enough)).where(F.size("wide") >= F.col("least"))
    waiting = stored(waiting, "users-to-compare")
    sets = waiting.groupBy("wide").agg(F.min("least").alias("least"), (F.max("n_friends") + k + 1).alias("wanted"))
    prefixes = sets.select("*", F.explode(F.slice("wide", F.lit(1), (F.size("wide") - F.col("least") + 1).cast("int"))).alias("friend"))
    others = users.where(F.size("wide") > 0).select(F.col("wide").alias("other")).distinct()
    alike = prefixes.join(others.select("other", F.posexplode("other").alias("before", "friend")), "friend").where(
        F.size("other") - F.col("before") >= F.col("least")).select("wide", "other", "least", "wanted").distinct()
    alike = alike.select("wide", "other", F.size(F.array_intersect("wide", "other")).alias("common"), "least", "wanted").where("common >= least")

    # Of users with equal sets, the first ids do: as many as are wanted, and one for each that may be left out.
    most = waiting.agg(F.max("n_friends")).first()[0] or 0
    first = top_n_per_key(users.select(F.col("wide").alias("other"), F.col("user").alias("suggested")), ["other"], [F.col("suggested")], k + most + 1, "among")
    place = F.row_number().over(Window.partitionBy("wide").orderBy(F.desc("common"), "suggested"))
    ranked = alike.join(first, "other").where("among <= wanted").withColumn("place", place).where("place <= wanted").select("wide", "suggested", "common", "place")
    further = waiting.join(ranked, "wide").where((F.col("place") <= k + F.col("n_friends") + 1) & (F.col("user") != F.col("suggested"))).select("user", "suggested", "common")
    every = near.select("user", "suggested", "common").unionByName(unknown(further)).groupBy("user", "suggested").agg(F.max("common").alias("common"))
    return best(every).select("user", F.col("rank").cast("int").alias("rank"), "suggested", F.col("common").cast("bigint").alias("common"))
