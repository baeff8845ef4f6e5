"""One job per corpus operator over the tables of a folder, with production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (bpe, hard_negatives, line_dedup, mixing, neighbours, quality_classifier, quality_rules, sharding, simhash, suffix_dedup,
                        toxicity, url_filter, vector_codes)
from quarry.llm.integer_vectors import integer_vectors, stored
from quarry.operators.core import bounded_broadcast
from quarry.sources.tables import read_table


def vocabulary_path() -> str:
    """The word vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Word and repetition measurements of every document, and whether it is kept."""
    rows = quality_rules.ledger(read_table(spark, base, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "measures.*", (~quality_rules.passes("length-and-repetition-1")).alias("base_failed"),
                       quality_rules.passes("standard-1").alias("kept"), "failures")


def frequent_line_removal(spark: SparkSession, base: str) -> DataFrame:
    """Digest of every document after lines found in ten or more documents are dropped."""
    cleaned = line_dedup.drop_frequent_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources at target weights takes."""
    chosen = mixing.copies(read_table(spark, base, "documents"))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                         "source", "copies")


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = bpe.encode(read_table(spark, base, "documents").select("doc_id", "text"), vocabulary_path())
    decoded = bpe.decode(encoded.select("doc_id", "ids"), vocabulary_path())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth of the ids is held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = quality_classifier.fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit(docs.where(~held_out).join(bounded_broadcast(labels), "doc_id"))
    return _scored(quality_classifier.score(docs, model), held_out)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is toxic; a quarter of the ids is held out.

    Learns from documents labelled toxic and from the others as unlabelled text; the share of
    toxic documents among the labelled ones is the class prior.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = quality_classifier.fold(F.col("doc_id"), 4) == 2
    labels = read_table(spark, base, "labels").where(~held_out).select("doc_id", "toxic")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = labels.where("toxic = 1").select("doc_id", F.lit(1).alias("label"))
    texts = docs.where(~held_out).join(bounded_broadcast(confirmed), "doc_id", "left").select("doc_id", "text", F.coalesce("label", F.lit(0)).alias("label"))
    return _scored(toxicity.score(docs, toxicity.fit(texts, prior)), held_out)


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


# Hosts and paths with a fixed verdict.
URL_RULES = (
    url_filter.Rule("com", "/", allow=True),
    url_filter.Rule("example.com", "/en/", allow=False),
    url_filter.Rule("www.example.com", "/en/", allow=True),
    url_filter.Rule("net", "/es/", allow=False),
    url_filter.Rule("net", "/fr/", allow=False),
)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by what is known of urls like it."""
    return url_filter.judge(read_table(spark, base, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten rows found nearest to every hundredth vector."""
    return neighbours.nearest_neighbours(read_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_string_removal(spark: SparkSession, base: str) -> DataFrame:
    """Digest of every document without the bytes of 200-byte strings that occur elsewhere too."""
    cleaned = suffix_dedup.remove_repeated_strings(read_table(spark, base, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mined_negatives(spark: SparkSession, base: str) -> DataFrame:
    """For every fiftieth vector and each of its five best matches, the three hardest negatives.

    Every seventh vector's label is moved on by one, which adds known label noise.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, base, "embeddings").select("vec_id", label.alias("label"), "embedding")
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)


def compressed_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Eight-byte code of every vector and what it loses, alone and summed over its label."""
    vectors = stored(integer_vectors(read_table(spark, base, "embeddings"), 4096), "vectors")
    books = vector_codes.fit_codebooks(vectors)
    codes = stored(vector_codes.encode(vectors, books), "codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and place of every document when the corpus is cut into 40 shards of equal size."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base, "documents").select("doc_id", F.octet_length(text).alias("bytes"), F.crc32(text.cast("binary")).alias("text_crc32"))
    shards = sharding.contiguous_shards(rows, 40, F.col("bytes") + 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
