import pytest
from pyspark.sql import functions as F

from quarry.llm import ngrams, quality_classifier, toxicity

ODD = [(None, None), ("", 1), (None, 0), (" \n ", None)]


def held_out(spark, folder, label):
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = docs.select("doc_id", "text").join(labels.select("doc_id", F.col(label).alias("label")), "doc_id")
    kept = quality_classifier.fold(F.col("doc_id"), 4) == 2
    return rows.where(~kept), rows.where(kept)


def shares(scored):
    rows = scored.groupBy("label").agg(F.avg((F.col("score") >= 0.3).cast("int"))).collect()
    return dict(map(tuple, rows))


def test_quality_on_held_out_documents(spark, data_root):
    train, test = held_out(spark, f"{data_root}/sf0.1", "quality")
    found = shares(quality_classifier.score(test, quality_classifier.fit(train)))
    assert found[1] > 0.98 and found[0] < 0.1


def test_toxicity_on_held_out_documents(spark, data_root):
    train, test = held_out(spark, f"{data_root}/sf0.1", "toxic")
    prior = train.agg(F.avg("label")).first()[0]
    found = shares(toxicity.score(test, toxicity.fit(train, prior)))
    assert found[1] > 0.75 and found[0] < 0.03


@pytest.mark.parametrize("rows", [[], ODD, [("good text", 1)] * 3])
def test_few_or_odd_rows(spark, rows):
    table = spark.createDataFrame(rows, "text string, label int").withColumn("doc_id", F.lit(None).cast("bigint"))
    texts = spark.createDataFrame([(t, 0.0, "x") for t in (None, "", "a b", "w " * 20_000)], "text string, score double, label string")
    for scored in (quality_classifier.score(texts, quality_classifier.fit(table)),
                   toxicity.score(texts, toxicity.fit(table.fillna(0), 0.1))):
        assert all(0 <= r["score"] <= 1 for r in scored.collect())


def test_copies_are_sampled_one_by_one(spark):
    copies = spark.range(40_000).select(F.col("id").alias("key"), F.lit("the same text").alias("text"))
    assert 900 < ngrams.sample(copies, 1000, 40_000).count() < 1100


def test_empty_table_and_repeated_rows_are_scored(spark):
    model = quality_classifier.fit(spark.createDataFrame([], "doc_id long, text string, label int"))
    texts = spark.createDataFrame([(1, "a b")] * 3, "doc_id long, text string")
    assert quality_classifier.score(texts, model).count() == 3
    assert quality_classifier.score(texts.where("doc_id > 1"), model).count() == 0
