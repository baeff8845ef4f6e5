"""What a site's id service knows: which of its user ids belong together, and how many lookups of
partner ids it could answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.operators.keyed import asof_latest


def identity_groups(requests: DataFrame) -> DataFrame:
    """``(uid, group_uid, group_size)``: user ids that were synced with the same id of a partner, also
    over a chain of such ids. A group is named by its first uid in code-point order.

    Each partner id links its uids to the first of them only, so an id that very many share makes
    no more links than it has uids.
    """
    syncs = requests.where("kind = 'sync' and uid is not null").select("partner_id", "partner_uid", "uid").distinct()
    known = syncs.where("partner_uid is not null")
    first = known.groupBy("partner_id", "partner_uid").agg(F.min("uid").alias("b"))
    groups = connected_components(known.join(first, ["partner_id", "partner_uid"]).select(F.col("uid").alias("a"), "b"))
    named = syncs.select("uid").distinct().join(groups.withColumnRenamed("node", "uid"), "uid", "left").select(
        "uid", F.coalesce("component", "uid").alias("group_uid"))
    sizes = named.groupBy("group_uid").agg(F.count("*").alias("group_size"))
    return named.join(sizes, "group_uid").select("uid", "group_uid", "group_size")


def answer_lookups(requests: DataFrame) -> DataFrame:
    """``(request_id, partner_id, direction, id, ts, synced, resolved)`` per lookup that asks for one of two ids.

    The latest sync before a lookup answers it, if less than the lookup's time-to-live passed
    since; without a time-to-live no sync is fresh enough. ``synced`` is the time of that sync, fresh or not.
    """
    timed = requests.withColumn("ts", F.col("ts").cast("timestamp"))
    syncs = timed.where("kind = 'sync' and uid is not null and partner_uid is not null")
    age = (F.unix_micros("ts") - F.unix_micros("__match.__ts")) / 1e6
    answers = []
    for direction, given, wanted in (("to_partner", "uid", "partner_uid"), ("to_own", "partner_uid", "uid")):
        asked = timed.where((F.col("kind") == "lookup") & F.col(given).isNotNull() & F.col(wanted).isNull())
        found = asof_latest(asked.select("partner_id", given, "ts", "request_id", "ttl"), syncs.select("partner_id", given, wanted, "ts"), ["partner_id", given], "ts", [wanted])
        answers.append(found.select("request_id", "partner_id", F.lit(direction).alias("direction"), F.col(given).alias("id"), "ts",
                                    F.col("__match.__ts").alias("synced"), F.when(age < F.col("ttl"), F.col(f"__match.{wanted}")).alias("resolved")))
    return answers[0].unionByName(answers[1])


def match_report(requests: DataFrame) -> DataFrame:
    """``(partner_id, direction, lookups, matched, expired, unknown)``: what became of the lookups."""
    known, matched = F.col("synced").isNotNull(), F.col("resolved").isNotNull()
    return answer_lookups(requests).groupBy("partner_id", "direction").agg(
        F.count("*").alias("lookups"), F.count_if(matched).alias("matched"), F.count_if(known & ~matched).alias("expired"), F.count_if(~known).alias("unknown"))
