"""Article lines ``id<TAB>text`` to typed ``(doc_id, text)`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import WHITESPACE

_ID = r"^-?[0-9]+$"


def _split(line: Column) -> Column:
    stripped = F.regexp_replace(line, rf"^{WHITESPACE}+|{WHITESPACE}+$", "")
    return F.split(stripped, "\t", 2)


def is_accepted(line: Column) -> Column:
    """True for a line that has a tab after stripping and an integer id that fits bigint."""
    parts = _split(line)
    head = F.get(parts, 0)
    return (
        (F.size(parts) == 2)
        & head.rlike(_ID)
        & head.try_cast("bigint").isNotNull()
    )


def parse_articles(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Accepted lines as ``(doc_id bigint, text string)``; repeated lines stay repeated.

    The line is stripped of surrounding whitespace and split at its first tab; later tabs
    stay in the text. Lines without a tab or with a non-integer id are left out.
    """
    parts = _split(F.col(line_col))
    return lines.where(is_accepted(F.col(line_col))).select(
        F.get(parts, 0).try_cast("bigint").alias("doc_id"),
        F.get(parts, 1).alias("text"),
    )


def rejected_count(line_col: str = "line") -> Column:
    """Aggregate counting rejected lines, for ``observe`` on the raw lines."""
    return F.count_if(~is_accepted(F.col(line_col))).alias("rejected")
