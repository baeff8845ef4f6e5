"""Q&A-site analytics over parsed posts and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.core import board_ranks
from quarry.operators.estimate import medians_by
from quarry.sources.forum import ROW_LINE


def posts_per_month(posts: DataFrame) -> DataFrame:
    """Posts per calendar month, in time order."""
    dated = posts.where(F.col("creation_time").isNotNull())
    return (
        dated.groupBy(F.year("creation_time").alias("year"), F.date_format("creation_time", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("posts"))
        .orderBy("year", "month")
    )


def tag_rank_shift(posts: DataFrame, year: int = 2016, base: int = 2009, k: int = 10) -> DataFrame:
    """Question counts and competition ranks per tag in ``year`` and ``base``.

    Counting is one pass with two conditional counts; the two ranks run over the
    aggregated tags only (one row per tag), never over posts.
    """
    questions = posts.where((F.col("post_type_id") == 1) & F.col("tags").isNotNull())
    tagged = questions.select(
        F.year("creation_time").alias("y"), F.explode(F.array_distinct("tags")).alias("tag")
    ).where(F.col("y").isin(year, base))
    counts = tagged.groupBy("tag").agg(
        F.count_if(F.col("y") == year).alias("count_now"),
        F.count_if(F.col("y") == base).alias("count_base"),
    )
    ranked = counts.select(
        "tag",
        F.rank().over(Window.orderBy(F.col("count_now").desc())).alias("rank_now"),
        "count_now",
        F.rank().over(Window.orderBy(F.col("count_base").desc())).alias("rank_base"),
        "count_base",
    )
    return ranked.orderBy("rank_now", "tag").limit(k).select(
        "tag",
        F.col("rank_now").cast("int").alias(f"rank_{year}"),
        F.col("count_now").alias(f"count_{year}"),
        F.col("rank_base").cast("int").alias(f"rank_{base}"),
        F.col("count_base").alias(f"count_{base}"),
    )


def activity_by_age(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Questions and answers per known user age.

    Posts are counted per owner first, so an owner with a large share of posts is one
    row when joined to the users.
    """
    per_owner = posts.where(F.col("owner_user_id").isNotNull()).groupBy("owner_user_id").agg(
        F.count_if(F.col("post_type_id") == 1).alias("q"),
        F.count_if(F.col("post_type_id") == 2).alias("a"),
        F.count(F.lit(1)).alias("n"),
    )
    known = users.where(F.col("age").isNotNull() & F.col("id").isNotNull()).select("id", "age")
    joined = per_owner.join(known, per_owner["owner_user_id"] == known["id"])
    return (
        joined.groupBy("age")
        .agg(F.sum("q").alias("questions"), F.sum("a").alias("answers"), F.sum("n").alias("n"))
        .where(F.col("n") > 0)
        .select("age", "questions", "answers")
        .orderBy("age")
    )


def tag_response_times(posts: DataFrame) -> DataFrame:
    """Questions, answered ones and the median hours to the first answer, per tag. Answers older
    than their question don't count."""
    posts = posts.where("creation_time is not null")
    asked = posts.where("post_type_id = 1").select("id", "creation_time", F.array_distinct("tags").alias("tags"))
    answers = posts.where("post_type_id = 2").select(F.col("parent_id").alias("id"), F.col("creation_time").alias("answered_at"))
    hours = (F.unix_micros("answered_at") - F.unix_micros("creation_time")) / 3_600_000_000.0
    waits = (asked.select("id", "creation_time").distinct().join(answers, "id").where("answered_at >= creation_time")
             .groupBy("id", "creation_time").agg(F.min(hours).alias("wait")))
    tagged = asked.join(waits, ["id", "creation_time"], "left").select(F.explode("tags").alias("tag"), "wait")
    totals = tagged.groupBy("tag").agg(F.count("*").alias("questions"), F.count("wait").alias("answered"))
    return totals.join(medians_by(tagged, "tag", "wait", "median_hours"), "tag", "left")


def tag_experts(posts: DataFrame) -> DataFrame:
    """One board per tag: users by the summed score of their answers to questions with that tag."""
    tags = posts.where("post_type_id = 1").select(F.col("id").alias("parent_id"), F.explode("tags").alias("tag")).distinct()
    answers = posts.where("post_type_id = 2 and owner_user_id is not null and score is not null")
    scores = answers.select("parent_id", F.col("owner_user_id").alias("user_id"), "score").join(tags, "parent_id").groupBy("tag", "user_id").agg(
        F.sum("score").alias("score"), F.count("*").alias("answers"))
    return board_ranks(scores, "tag", "user_id", "score")


def attribute_profile(lines: DataFrame) -> DataFrame:
    """How many rows of each kind of dump file carry an attribute, how many hold an integer there,
    and how many different values occur."""
    kind = F.regexp_extract("file", "^(users|posts)", 1)
    rows = lines.where((kind != "") & F.col("line").rlike(ROW_LINE)).select(kind.alias("kind"), "line")
    part = lambda i: F.regexp_extract_all("line", F.lit(r'\s([^\s="]+)="([^"]*)"'), i)
    found = rows.select("kind", part(1).alias("names"), part(2).alias("texts"))
    each = found.select("kind", "names", "texts", F.posexplode("names").alias("at", "attribute")).where(
        F.array_position("names", F.col("attribute")) == F.col("at") + 1)
    values = each.groupBy("kind", "attribute", F.get("texts", F.col("at")).alias("value")).agg(F.count("*").alias("n"))
    is_integer = F.col("value").rlike(r"^-?[0-9]+\z")
    profile = values.groupBy("kind", "attribute").agg(
        F.sum("n").alias("present"), F.coalesce(F.sum(F.when(is_integer, F.col("n"))), F.lit(0)).alias("integers"),
        F.count("*").alias("distinct_values"))
    totals = rows.groupBy("kind").agg(F.count("*").alias("total"))
    return profile.join(totals, "kind").select(
        "kind", "attribute", "present", (F.col("total") - F.col("present")).alias("missing"), "integers", "distinct_values")
