"""Generic building blocks: bounded broadcast, top-n per key, normalised top-n, totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest row count a table may have to be shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so a large table is never counted
    in full; above the bound the join falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def remove_words(tokens: DataFrame, words: DataFrame, token_col: str = "token",
                 word_col: str = "word") -> DataFrame:
    """Anti-join of tokens against a word list (the list is broadcast when small)."""
    small = bounded_broadcast(words.select(F.col(word_col).alias("__w")).distinct())
    return tokens.join(small, tokens[token_col] == small["__w"], "left_anti")


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group of ``keys`` in ``order``.

    ``row_number`` with a filter lets Spark plan a per-partition group limit before the
    shuffle, so only ``n`` rows per key and task cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    if rank_col:
        return ranked.withColumnRenamed("__rn", rank_col)
    return ranked.drop("__rn")


def top_n_normalized(counts: DataFrame, src: str, dst: str, weight: str, n: int) -> DataFrame:
    """Keeps the ``n`` heaviest edges per ``src`` (ties by ``dst`` ascending) and divides each
    weight by the sum of the kept weights of its source. Output ``(src, dst, weight)``."""
    kept = top_n_per_key(counts, [src], [F.col(weight).desc(), F.col(dst).asc()], n)
    total = F.sum(weight).over(Window.partitionBy(src))
    return kept.select(
        F.col(src).alias("src"),
        F.col(dst).alias("dst"),
        (F.col(weight) / total).cast("double").alias("weight"),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of a total order (``TakeOrderedAndProject``: a per-task top-k, then one merge)."""
    return df.orderBy(*order).limit(k)


def nth(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The ``n``-th row (1-based) of a total order; no row when there are fewer."""
    return df.orderBy(*order).offset(n - 1).limit(1)


def board_ranks(scores: DataFrame, board: str, member: str, score: str) -> DataFrame:
    """Adds ``rank``: the 0-based place on each board, by score descending, then member.

    A place is the number of members with a higher score plus the place among equals, so no task
    sorts a whole board: the first part comes from counts per distinct score.
    """
    higher = Window.partitionBy(board).orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = scores.groupBy(board, score).agg(F.count("*").alias("__n")).select(
        board, score, F.coalesce(F.sum("__n").over(higher), F.lit(0)).alias("__above"))
    among = F.row_number().over(Window.partitionBy(board, score).orderBy(member)) - 1
    return scores.withColumn("__among", among).join(above, [board, score]).select(
        *scores.columns, (F.col("__above") + F.col("__among")).cast("bigint").alias("rank"))
