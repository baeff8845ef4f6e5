"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared by meeting in the middle: each one is sent out in all variants
within half the allowed distance, and two that are close enough meet at a common variant. An
allowed distance of three is odd, so one of three bit blocks is left out of the variant in
turn; a pair with three differing bits has a block that holds exactly one of them (the others
meet as variants) or all three.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry import session
from quarry.llm import flat
from quarry.operators.components import connected_components

_BLOCKS = (range(0, 22), range(22, 43), range(43, 64))
_LANES = np.uint64(0x0101010101010101)


def _bits(positions) -> np.uint64:
    return np.uint64(sum(1 << p for p in positions))


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes."""
    ones, groups = np.zeros(64, np.int64), np.arange(0, len(hashes), 255)
    for shift in range(8):
        # Eight counters of one byte each add up in one number; 255 hashes can't overflow them.
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, groups)
        ones[shift::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << int(p) for p in np.flatnonzero(2 * ones > len(hashes)))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(words)]
    ends = ends[shingle_words - 1:] or ends[-1:]
    hash_of = xxhash.xxh64_intdigest
    return _majority(np.array([hash_of(words[a:b], 42) for a, b in zip(starts, ends)], np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, fingerprint)`` per row of ``docs``, the fingerprint as a signed 64-bit integer.

    A-Z count as lower case. The hashed shingles are runs of ``shingle_words`` words, repeats
    included; a shorter text is one shingle, and one without words has fingerprint 0.
    """
    def of_texts(texts: pa.Array) -> pa.Array:
        found = np.array([_fingerprint(t, shingle_words) for t in flat.as_bytes(texts)], np.uint64)
        return pa.array(found.view(np.int64))
    return docs.select(F.col(id_col).alias("doc_id"), F.arrow_udf(of_texts, "bigint")(F.col(text)).alias("fingerprint"))


def _pack(values: np.ndarray, block: int) -> np.ndarray:
    """The bits outside a block, closed up, under the block's number."""
    low, high = _BLOCKS[block].start, _BLOCKS[block].stop
    below = values & _bits(range(low))
    above = values >> np.uint64(high) << np.uint64(low) if high < 64 else np.uint64(0)
    return below | above | np.uint64(block << 62)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        for block, inside in enumerate(_BLOCKS):
            for flip in [None, *(p for p in range(64) if p not in inside)]:
                moved = prints if flip is None else prints ^ _bits([flip])
                yield pa.record_batch([pa.array(_pack(moved, block).view(np.int64)), batch.column(0)], names=["variant", "fingerprint"])


def _lookup(middles: np.ndarray, owners: np.ndarray, bits: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Owners of middles that differ in exactly ``bits``. ``middles`` is sorted."""
    at = np.minimum(np.searchsorted(middles, middles ^ bits), len(middles) - 1)
    hit = middles[at] == middles ^ bits
    return owners[hit], owners[at[hit]]


def _meet(variants: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links between fingerprints that share a variant and differ in at most ``max_bits`` bits.

    Fingerprints that meet at one point are linked in a chain, and points that differ inside the
    left-out block are looked up, so the work grows with the rows and not with their pairs.
    """
    order = np.argsort(variants)
    variants, prints = variants[order], prints[order]
    same = variants[1:] == variants[:-1]
    shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
    variants, prints, links = variants[shared], prints[shared], []
    for block, inside in enumerate(_BLOCKS):
        mine = variants >> np.uint64(62) == block
        if not mine.any():
            continue
        packed, owners = variants[mine] & ~np.uint64(3 << 62), prints[mine]
        low = np.uint64(inside.start)
        below = packed & _bits(range(inside.start))
        above = packed >> low << np.uint64(inside.stop) if inside.stop < 64 else np.uint64(0)
        middles = below | above | owners & _bits(inside)
        order = np.argsort(middles)
        middles, owners = middles[order], owners[order]
        met = middles[1:] == middles[:-1]
        links.append((owners[:-1][met], owners[1:][met]))
        links += [_lookup(middles, owners, _bits([p])) for p in inside]
        unmoved = middles == owners
        if unmoved.sum() > 1:
            links += [_lookup(middles[unmoved], owners[unmoved], _bits(three)) for three in combinations(inside, 3)]
    pairs = np.concatenate([np.stack(x) for x in links], axis=1) if links else np.zeros((2, 0), np.uint64)
    near = (pairs[0] != pairs[1]) & (np.bitwise_count(pairs[0] ^ pairs[1]) <= max_bits)
    return np.unique(np.sort(pairs[:, near], axis=0), axis=1)


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` between distinct values of ``prints.fingerprint`` that join all those
    within ``max_bits`` (2 or 3) bits of each other, directly or over others.

    The rows of a variant are different fingerprints close to one point, so no group of copies
    makes a variant's rows many.
    """
    if max_bits not in (2, 3):
        raise ValueError("max_bits must be 2 or 3")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if parts:
            variants, owners = (np.concatenate(x).view(np.uint64) for x in zip(*parts))
            found = _meet(variants, owners, max_bits).view(np.int64)
            yield pa.record_batch([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

    distinct = prints.select("fingerprint").distinct()
    sent = distinct.mapInArrow(_variants, "variant bigint, fingerprint bigint")
    return sent.repartition("variant").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, text: str = "text",
                    id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and a component
    is named by the smallest id that links reach. Repeated rows share a component; a null id never
    names one, so a component of null ids alone is null. Texts without words are linked like
    any others.
    """
    spark = docs.sparkSession
    path = session.fresh_path(spark, "fingerprints")
    fingerprints(docs, shingle_words, text, id_col).write.parquet(path)
    prints = spark.read.parquet(path)
    groups = connected_components(close_fingerprints(prints, max_bits))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = firsts.join(groups, firsts["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, text: str = "text",
                  id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    A null id comes after all others. Rows are told apart by id and text, so different texts with
    one id are different documents, and of repeated rows one stays.
    """
    row = F.xxhash64(id_col, text)
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), row.alias("row"))
    groups = near_duplicates(docs.select(key.alias("key"), F.col(text).alias("text")), shingle_words, max_bits, "text", "key")
    # A group is named by the smallest key in it.
    kept = groups.select(F.col("component_id.id").alias("__id"), F.col("component_id.row").alias("__kept")).distinct()
    keyed = docs.withColumn("__row", row)
    same = (keyed["__row"] == kept["__kept"]) & keyed[id_col].eqNullSafe(kept["__id"])
    return keyed.join(kept, same, "left_semi").dropDuplicates([id_col, "__row"]).drop("__row")
