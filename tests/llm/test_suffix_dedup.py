import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import suffix_dedup, suffix_sort
from tests.llm import rows


def direct(texts, length):
    data = [(t or "").encode() for t in texts]
    found = Counter(d[i: i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d) + 1)
        for i in range(len(d) - length + 1):
            if found[d[i: i + length]] > 1:
                gone[i: i + length] = b"\1" * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        out.append((bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans))
    return out


@pytest.mark.parametrize("length", [128, 200])
def test_matches_a_direct_search(spark, length):
    rng, data = random.Random(length), rows.documents(8, 30)
    passage = rows.text(rng, 90)
    for i in range(25):
        edge = rng.randrange(len(passage) - 250)
        data.append((500 + i, rows.text(rng, 30) + passage[edge: edge + rng.choice([199, 200, 201, 240])] + rows.text(rng, 5), *[None] * 6))
    data += [(600, "a" * 700, *[None] * 6), (601, "ab" * 90 + "x" + "ab" * 101, *[None] * 6), (602, "é" * 100, *[None] * 6), (603, "é" * 99 + "\x00", *[None] * 6)]
    got = suffix_dedup.remove_repeated_strings(spark.createDataFrame(data, rows.SCHEMA), length).collect()
    want = Counter((r[0], *x) for r, x in zip(data, direct([r[1] for r in data], length)))
    assert Counter((r["doc_id"], bytes(r["kept"]), *tuple(r)[2:]) for r in got) == want


# With 300 bytes no anchor may keep two different pieces, so anchors grow as wide as the strings.
@pytest.mark.parametrize("most, n_texts", [(20_000, 150), (300, 12)])
def test_passage_that_goes_on_differently_in_each_text(spark, monkeypatch, most, n_texts):
    sort_shards = suffix_dedup._sort_shards

    def checked(batches, length):
        sizes, batches = Counter(), list(batches)
        for batch in batches:
            for anchor, piece in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                sizes[anchor] += len(piece)
        assert max(sizes.values(), default=0) <= most
        yield from sort_shards(iter(batches), length)

    monkeypatch.setattr(suffix_dedup, "ANCHOR_BYTES", most)
    monkeypatch.setattr(suffix_dedup, "_sort_shards", checked)
    rng = random.Random(4)
    passage = rows.text(rng, 120)
    texts = [rows.text(rng, 20) + passage + rows.text(rng, 60) for _ in range(n_texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r["doc_id"], bytes(r["kept"]), *tuple(r)[2:]) for r in suffix_dedup.remove_repeated_strings(docs).collect())
    assert got == [(i, *x) for i, x in enumerate(direct(texts, 200))]


def test_shards_are_sorted_as_their_pieces_arrive():
    rng, read = np.random.default_rng(3), []

    def batches():
        for anchor in range(6):
            read.append(anchor)
            piece = rng.bytes(suffix_dedup.SHARD_BYTES // 2 + 1)
            yield pa.record_batch([pa.array([anchor] * 2), pa.array([0, 1]), pa.array([piece, piece[:300]])], names=["a", "b", "c"])

    found = suffix_dedup._sort_shards(batches(), 200)
    next(found)
    assert len(read) < 6
    assert sum(len(b) for b in found) > 0 and len(read) == 6


def test_empty_table(spark):
    assert suffix_dedup.remove_repeated_strings(spark.createDataFrame([], rows.SCHEMA)).count() == 0


@pytest.mark.parametrize("held", [2, 1 << 20])
def test_suffixes_are_sorted(monkeypatch, held):
    monkeypatch.setattr(suffix_sort.SymbolQueue.__init__, "__defaults__", (held,))
    rng = np.random.default_rng(held)
    for trial in range(40):
        parts = [rng.integers(1, rng.choice([3, 4, 257]), rng.integers(1, 40)) for _ in range(rng.integers(1, 8))]
        parts += [parts[0], np.full(30, 2)]
        text = np.concatenate([np.append(p, 0) for p in parts]).astype(np.int16)
        found = np.concatenate([*suffix_sort.sorted_suffixes(text, 400)][::-1]).tolist()
        symbols = text.tolist()
        assert [i for i in found if i != len(text) - 1] == sorted(range(len(text) - 1), key=lambda i: symbols[i:])
