import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import simhash
from quarry.operators.components import connected_components
from tests.llm import rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i: i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def direct_groups(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if group[a] > group[b] and linked(a, b):
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("max_bits", [2, 3])
def test_links_join_all_close_fingerprints(spark, max_bits):
    rng = random.Random(max_bits)
    values = {0}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            low = rng.choice([0, 0, 22, 43])
            for bit in rng.sample(range(low, low + rng.choice([6, 21])), rng.choice([1, 2, 3, 3, 4])):
                value ^= 1 << bit
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = direct_groups(signed, lambda a, b: (a ^ b).bit_count() <= max_bits if a ^ b >= 0 else ((a ^ b) + (1 << 64)).bit_count() <= max_bits)
    assert {v: found.get(v, v) for v in signed} == want
    assert len(set(want.values())) < len(signed)


def test_documents_match_a_direct_search(spark):
    data = rows.documents(3, 40)
    got = simhash.near_duplicates(spark.createDataFrame(data, rows.SCHEMA)).collect()
    assert len(got) == len(data)
    prints = {r[0]: direct_fingerprint(r[1]) for r in data}
    for r in got:
        assert r["fingerprint"] == prints[r["doc_id"]]
    ids = sorted(i for i in prints if i is not None)
    want = direct_groups(ids, lambda a, b: ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == want


def test_one_document_of_a_group_stays(spark):
    data = rows.documents(3, 40)
    docs = spark.createDataFrame(data, rows.SCHEMA)
    kept = [r["doc_id"] for r in simhash.one_per_group(docs).collect()]
    groups = simhash.near_duplicates(docs).where("doc_id is not null").agg(F.collect_set("component_id")).first()[0]
    assert sorted(k for k in kept if k is not None) == sorted(groups)
    assert kept.count(None) == 1


def test_missing_and_shared_ids(spark):
    rng = random.Random(8)
    first, second, third = (rows.text(rng, 60) for _ in range(3))
    data = [(None, first), (None, first + " "), (None, second), (1, third), (1, "other " + rows.text(rng, 50)), (None, third)]
    kept = simhash.one_per_group(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"].strip()) for r in kept) == sorted(
        [(0, first.strip()), (0, second.strip()), (1, third.strip()), (1, data[4][1].strip())])


def test_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(201)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], rows.SCHEMA)
    assert simhash.near_duplicates(docs).count() == simhash.one_per_group(docs).count() == 0
