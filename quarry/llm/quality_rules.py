"""Document quality rules kept as a ledger: measurements and one bit per failed rule.

Each text is measured once and each rule is evaluated once. Policies are named, versioned sets
of rules; applying one, or finding out what each of its rules adds, only reads the bits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import flat

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


@dataclass(frozen=True)
class Rule:
    """A document fails the rule where ``fails`` of its measurements is true."""

    name: str
    fails: Callable[[Column], Column]


# A rule keeps its place for good, as its place is its bit; new rules go to the end.
RULES = (
    Rule("few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_words", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["word_chars"]),
    Rule("word_length", lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"])),
)

POLICIES = {
    "length-and-repetition-1": ("few_words", "repeated_words"),
    "standard-1": ("few_words", "repeated_words", "symbols", "word_length"),
}


def _measure_block(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n, hashes = len(offsets) - 1, flat.SpanHashes(data)
    starts, ends = flat.word_spans(data)
    bounds = np.searchsorted(starts, offsets)
    n_words = np.diff(bounds)
    of_word = np.repeat(np.arange(n), n_words)
    in_word = ~flat.IS_SPACE[data]
    word_chars = np.add.reduceat(in_word & _STARTS_CHARACTER[data], offsets[:-1], dtype=np.int64)
    n_symbols = np.add.reduceat(_IS_SYMBOL[data], offsets[:-1], dtype=np.int64)

    # Lines that hold a word, by document and content: all but the first of equal ones count.
    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    of_line = np.searchsorted(offsets, line_starts, "right") - 1
    keys = flat.mix64(hashes(line_starts, line_ends) + of_line.astype(np.uint64))
    order = np.argsort(keys)
    again = np.flatnonzero(keys[order][1:] == keys[order][:-1]) + 1
    n_dup_lines = np.bincount(of_line[order[again]], minlength=n)

    # Windows of three words found twice or more in a document mark the words they cover.
    words = hashes(starts, ends)
    covered = np.zeros(len(words), bool)
    if len(words) > 2:
        windows = flat.mix64(flat.mix64(words[:-2] + of_word[:-2].astype(np.uint64)) + words[1:-1]) + words[2:]
        at = np.flatnonzero(of_word[:-2] == of_word[2:])
        windows = flat.mix64(windows[at])
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        found = at[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(at) else at
        for k in range(3):
            covered[found + k] = True
    n_repeat = np.bincount(of_word[covered], minlength=n)
    return np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat]).astype(np.int64)


def measure_texts(texts: pa.Array) -> pa.Array:
    """The measurements of every text, as a struct array."""
    found = [_measure_block(data, offsets) for data, offsets in flat.blocks(texts)]
    rows = np.concatenate(found, axis=1) if found else np.zeros((len(MEASURES), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(x) for x in rows], names=list(MEASURES))


def _bit(name: str) -> int:
    return 1 << [r.name for r in RULES].index(name)


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(_bit(name) for name in POLICIES[policy])


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with two more columns: ``measures`` (a struct) and ``failures`` (one bit per rule).

    Words are runs of characters other than white space. ``n_dup_lines`` counts lines that hold
    a word and equal an earlier line; ``n_repeat_words`` counts the words in three-word windows
    found twice or more in the text. A null text measures as an empty one: all zeros. Other
    columns and repeated rows pass through; columns named like the new ones are replaced.
    """
    kind = "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">"
    measured = docs.withColumn("measures", F.arrow_udf(measure_texts, kind)(F.col(text)))
    return measured.withColumn("failures", _failures())


def _failures() -> Column:
    bits = [F.when(rule.fails(F.col("measures")), F.lit(_bit(rule.name))).otherwise(F.lit(0)) for rule in RULES]
    return sum(bits[1:], bits[0]).cast("bigint")


def passes(policy: str) -> Column:
    """True for ledger rows that fail no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    Documents are first counted per combination of failed rules, so the rest works on at most
    one row per combination. An empty ledger gives zeros.
    """
    combined = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    count_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0)).cast("bigint")
    sums = [F.struct(F.lit(name).alias("rule"),
                     count_if(F.col("bits").bitwiseAND(F.lit(_bit(name))) != 0).alias("failed"),
                     count_if(F.col("bits") == _bit(name)).alias("rejected_alone")) for name in POLICIES[policy]]
    return combined.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
