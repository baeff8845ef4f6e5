"""Tokenisers as column expressions (JVM-side regex, no Python per row).

Java's ``\\w`` and ``\\s`` are ASCII-only, so the Unicode classes are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word character is a Unicode letter, a Unicode decimal digit or an underscore.
WORD = r"[\p{L}\p{Nd}_]"
NON_WORD = r"[^\p{L}\p{Nd}_]"
# Whitespace by Unicode's White_Space property.
WHITESPACE = r"\p{IsWhite_Space}"

# Split points of the ``boundary`` mode: non-word*, whitespace+, non-word*.
BOUNDARY_SPLIT = f"{NON_WORD}*{WHITESPACE}+{NON_WORD}*"


def _non_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def _lowered(tokens: Column, lower: bool) -> Column:
    """Lower-cases tokens one by one: a lower-case form may hold characters that split a text."""
    return F.transform(tokens, F.lower) if lower else tokens


def boundary_tokens(text: Column, lower: bool = True) -> Column:
    """Split at ``non-word* whitespace+ non-word*``; punctuation inside a token and at the
    two ends of the text stays; empty tokens are dropped."""
    return _non_empty(_lowered(F.split(text, BOUNDARY_SPLIT), lower))


def trimmed_boundary_tokens(text: Column, lower: bool = True) -> Column:
    """As :func:`boundary_tokens` after stripping non-word characters from both text ends."""
    stripped = F.regexp_replace(text, f"^{NON_WORD}+|{NON_WORD}+$", "")
    return boundary_tokens(stripped, lower)


def word_runs(text: Column, lower: bool = True) -> Column:
    """Maximal runs of word characters, in order."""
    return _lowered(F.regexp_extract_all(text, F.lit(f"({WORD}+)"), 1), lower)


def ascii_letter_runs(text: Column) -> Column:
    """Maximal runs of ASCII letters A-Z, a-z, case kept."""
    return F.regexp_extract_all(text, F.lit("([A-Za-z]+)"), 1)


def squashed_tokens(text: Column, lower: bool = True) -> Column:
    """Pieces between whitespace runs with every non-word character deleted; empties dropped."""
    pieces = F.split(text, f"{WHITESPACE}+")
    squashed = F.transform(pieces, lambda p: F.regexp_replace(p, NON_WORD, ""))
    if lower:
        squashed = F.transform(squashed, F.lower)
    return _non_empty(squashed)


def first_word_tokens(text: Column, lower: bool = True) -> Column:
    """The first word-character run of every whitespace-separated piece; pieces without one
    give nothing."""
    pieces = F.split(text, f"{WHITESPACE}+")
    firsts = F.transform(pieces, lambda p: F.regexp_extract(p, f"({WORD}+)", 1))
    if lower:
        firsts = F.transform(firsts, F.lower)
    return _non_empty(firsts)


def space_tokens(text: Column) -> Column:
    """Split on the single space character; empty tokens stay."""
    return F.split(text, " ")


def adjacent_pairs(tokens: Column) -> Column:
    """Array of ``struct(first, second)`` for every adjacent pair of an array.

    Pass a column reference, not a computed expression: the expression would be evaluated
    again for every element inside the lambda.
    """
    return F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))),
        lambda t, i: F.struct(t.alias("first"), F.get(tokens, i + 1).alias("second")),
    )


def stop_set(stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Distinct trimmed, lower-cased stop words as one column ``word``."""
    return (
        stop_words.select(F.lower(F.trim(F.col(col))).alias("word"))
        .where(F.col("word").isNotNull())
        .distinct()
    )
