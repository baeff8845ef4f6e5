import os

import pytest
from tokenizers import Tokenizer

from quarry.llm import bpe
from tests.llm import rows

ODD_TEXTS = ["Hello's wörld 12a!! <|endoftext|>x Σας İx", "<|startoftext|><|endoftext|>", "aaaa" * 300 + "!" * 501, "é Å ﬁ 漢字 🙂🙂",
             "a\x1cb\x85c d", "I'LL we've 'sa '", "<|endoftext", "١٢ ½ x²"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equals_the_tokenizers_library(spark, sf0001, vocabulary):
    texts = [r[0] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    data = [(i, t) for i, t in enumerate([*texts, *ODD_TEXTS, *(r[1] for r in rows.documents())])]
    encoded = bpe.encode(spark.createDataFrame(data, "doc_id long, text string"), vocabulary)
    library = Tokenizer.from_file(vocabulary)
    for r in bpe.decode(encoded, vocabulary).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids, r["text"][:200]
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_forgetting_words_changes_nothing(vocabulary, monkeypatch):
    with open(vocabulary, encoding="utf-8") as file:
        known = bpe._KnownWords(bpe.Vocabulary(file.read()))
    first = known.encode(ODD_TEXTS)[0].tolist()
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 3)
    assert known.encode(ODD_TEXTS)[0].tolist() == first


def test_null_ids_and_empty_table(spark, vocabulary):
    some = spark.createDataFrame([(None,), ([],), ([320, 10**6, 321],)], "ids array<int>")
    assert [r["decoded"] for r in bpe.decode(some, vocabulary).collect()] == ["", "", "a</w> b</w>"]
    assert bpe.encode(spark.createDataFrame([], rows.SCHEMA), vocabulary).count() == 0
