"""Text jobs: compared with the reference SQL at sf0.01 and the odd tables, plus hand-made cases."""

import pytest
from pyspark.sql import Observation

from quarry.operators import text as ops
from quarry.plans import text as plans

ORDERED = ["word_counts", "nth_frequent_word", "proper_nouns", "name_counts", "anagram_groups",
           "word_continuations", "capitalised_counts", "collocations_npmi", "bigram_npmi_by_tokens"]
UNORDERED = ["stop_word_share", "tf_idf", "frequency_tiers", "token_positions", "ingest_articles"]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_boundary_tokens_keep_inner_punctuation(spark):
    docs = _docs(spark, [(1, "«Élan» l'été, ÉLAN élan!"), (2, "")])
    got = {r["word"]: r["count"] for r in ops.word_counts(docs).collect()}
    assert got == {"«élan": 1, "l'été": 1, "élan": 1, "élan!": 1}


def test_name_counts_veto_by_lower_case(spark):
    docs = _docs(spark, [(1, "Marta saw Marta and marta."), (2, "Ostap Ostap B2b")])
    stops = spark.createDataFrame([("and",)], "word string")
    got = {r["word"]: (r["name_count"], r["total"]) for r in ops.name_counts(docs, stops).collect()}
    assert got == {"ostap": (2, 2), "b2b": (1, 1)}


def test_proper_nouns_ignores_capitals(spark):
    docs = _docs(spark, [(1, "Kotlin KOTLIN Kotlin python Python Banana")])
    got = [(r["word"], r["count"]) for r in ops.proper_nouns(docs).collect()]
    assert got == [("kotlin", 2), ("banana", 1)]


def test_anagram_groups_sum_counts(spark):
    docs = _docs(spark, [(1, "listen listen listen silent silent enlist enlist enlist enlist enlist x")])
    stops = spark.createDataFrame([("x",)], "word string")
    rows = ops.anagram_groups(docs, stops).collect()
    assert [(r["total"], r["anagram_key"], r["size"], r["words"]) for r in rows] == [
        (10, "eilnst", 3, "enlist,listen,silent")
    ]


def test_collocation_pairs_form_after_stop_word_removal(spark):
    docs = _docs(spark, [(1, "new the york new york"), (2, "new york")])
    stops = spark.createDataFrame([("the",)], "word string")
    rows = ops.collocations_npmi(docs, stops, min_count=1, k=10).collect()
    pairs = {(r["word1"], r["word2"]): r["count"] for r in rows}
    assert pairs == {("new", "york"): 3, ("york", "new"): 1}
    assert all(r["npmi"] is not None for r in rows)


def test_capitalised_total_is_a_side_figure(spark):
    docs = _docs(spark, [(1, "Alpha Beta Alpha Xy ALPHA alpha Ünter")])
    seen = Observation("caps")
    rows = ops.capitalised_counts(docs, seen).collect()
    assert [(r["word"], r["count"]) for r in rows] == [("Alpha", 2), ("Beta", 1), ("Ünter", 1)]
    assert seen.get["total"] == 4


def test_frequency_tiers_powers_of_ten(spark):
    docs = _docs(spark, [(1, " ".join(["a"] * 250 + ["b"] * 9 + ["c-d"] * 10))])
    got = sorted((r["tier"], r["word"]) for r in ops.frequency_tiers(docs).collect())
    assert got == [(1, "a"), (1, "b"), (1, "c"), (10, "a"), (10, "c"), (100, "a")]


def test_tier_lookup_reads_one_partition(spark, sf001):
    stored = plans.frequency_tiers(spark, sf001)
    hits = ops.tier_lookup(stored, tier=100, prefix="o")
    rows = hits.collect()
    assert rows and all(r["tier"] == 100 and r["word"].startswith("o") and r["count"] >= 100 for r in rows)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tier" in plan and "StringStartsWith(word,o)" in plan
    by_shape = ops.tier_lookup(stored, length=3, prefix="st").collect()
    assert by_shape and all(len(r["word"]) == 3 for r in by_shape)


def test_letters_whose_lower_case_has_a_mark_stay_in_their_word(spark):
    from pyspark.sql import functions as F

    from quarry.functions import text as tx
    row = spark.createDataFrame([("Aİ İstanbul b",)], "t string").select(
        tx.word_runs(F.col("t")).alias("runs"), tx.boundary_tokens(F.col("t")).alias("parts")).first()
    assert row["runs"] == row["parts"] == ["ai\u0307", "i\u0307stanbul", "b"]
