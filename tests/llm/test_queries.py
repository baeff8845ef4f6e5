"""The corpus jobs over a folder of tables: columns, digests and the order of the stages."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from quarry.llm import queries

COLUMNS = {
    "url_verdicts": ["page_id", "host", "path", "rule", "verdict"],
    "frequent_line_removal": ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
    "source_mix": ["doc_id", "size", "source_size", "target", "taken"],
    "encoded_documents": ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    "quality_verdicts": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    "mined_negatives": ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"],
    "compressed_vectors": ["vec_id", "code", "error", "label_error", "codebooks_sha256"],
    "document_shards": ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
}


@pytest.mark.parametrize("job", COLUMNS)
def test_columns(spark, odd, job):
    rows = getattr(queries, job)(spark, odd)
    assert rows.columns[: len(COLUMNS[job])] == COLUMNS[job] and rows.count() > 0


def test_line_digests_match_a_direct_count(spark, odd):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    common = Counter(k for text in texts.values() for k in {key(line) for line in text.split("\n")} if k)
    for r in queries.frequent_line_removal(spark, odd).collect():
        lines = texts[r["doc_id"]].split("\n")
        kept = [line for line in lines if common[key(line)] < 10]
        assert (r["n_lines"], r["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert r["kept_sha256"] == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_stages_keep_the_columns_and_every_decision(spark, odd):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "line dedup", "near duplicates", "source mix", "encoding"]
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = corpus_pipeline.drop_low_quality(spark, docs, odd)
    good = {r["doc_id"] for r in queries.quality_verdicts(spark, odd).where("kept").collect()}
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.select("doc_id").collect()} == good
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, odd).select("doc_id").collect()} <= good
