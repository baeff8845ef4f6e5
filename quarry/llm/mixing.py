"""Mixes the documents of several sources to target weights by pivotal dependent rounding.

A source's target gives each of its documents the same expected number of copies. The whole
part is taken as it is. The fraction is rounded so that the source's total hardly moves: two
documents exchange words of their expected shares, at random but fairly, until one is fully in
or out; the other goes on to the next exchange. Small groups of documents do so side by side,
each hands on one undecided document, and these meet in the same way, level by level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry import session
from quarry.operators.core import bounded_broadcast

# Documents that meet in one group. Each level of the tree has so many times fewer documents.
GROUP_DOCS = 64
# Shares are counted in whole parts of a word, so that exchanges lose nothing to rounding.
WORD_PARTS = 1 << 20

# Repeats of a row are made in runs of so many, as each run is an array in memory first.
_RUN = 1 << 16

# ``draw`` is equal in equal rows, ``turn`` differs.
_DOC = "struct<turn:bigint,draw:bigint,doc_id:{id},size:bigint,share:bigint>"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
                   max_repeat: float = 2.0) -> DataFrame:
    """``(source, n_docs, source_size, target)`` from ``sizes(source, size)``.

    Sources in code point order, null last, take the weights in turn and share ``total_share``
    times all words. A target stops at ``max_repeat`` times its source's words, and what it can't
    take is shared by weight among the others. The windows run over one row per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_source = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = by_source.select("*", F.get(cycle, place % len(weights)).alias("weight"),
                               (F.col("source_size") * max_repeat).alias("most"))
    # Sources that reach their limit first come first; the level at which the rest share what
    # is left is the largest of the levels found by filling the sources in that order.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * total_share - F.sum("most").over(order) + F.col("most")
    to_come = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    filled = weighed.withColumn("level", left / to_come)
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return filled.select("source", "n_docs", "source_size", F.greatest(target, F.lit(0.0)).alias("target"))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat(rows: DataFrame, times: str, number: str) -> DataFrame:
    """Each row as often as its column ``times`` says, numbered from 0 in column ``number``."""
    runs = rows.withColumn(number, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(times) - 1, F.lit(_RUN).cast("bigint"))))
    return runs.withColumn(number, F.explode(F.sequence(F.col(number), F.least(F.col(number) + _RUN, F.col(times)) - 1)))


def _with_share(doc: Column, share: Column) -> Column:
    return F.struct(doc["turn"].alias("turn"), doc["draw"].alias("draw"), doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), share.alias("share"))


def _exchange(state: Column, doc: Column) -> Column:
    """The undecided document of ``state`` meets the next one; one of them is decided."""
    open_ = state["open"]
    full = lambda d: d["size"] * F.lit(WORD_PARTS)
    gain = F.least(full(open_) - open_["share"], doc["share"])
    loss = F.least(open_["share"], full(doc) - doc["share"])
    chance = F.pmod(F.xxhash64(open_["turn"], doc["turn"]), F.lit(1 << 30)) / F.lit(float(1 << 30))
    moved = F.when(chance * (gain + loss) < loss, gain).otherwise(-loss)

    def settle(by: Column) -> Column:
        first, second = _with_share(open_, open_["share"] + by), _with_share(doc, doc["share"] - by)
        decided = (open_["share"] + by == 0) | (open_["share"] + by == full(open_))
        return F.struct(F.when(decided, second).otherwise(first).alias("open"),
                        F.array_append(state["done"], F.when(decided, first).otherwise(second)).alias("done"))
    return _let(moved, settle)


def _round_groups(docs: DataFrame, level: int, kind: str) -> DataFrame:
    """Splits each source's documents into groups and rounds within them: ``open`` is the one
    document a group leaves undecided, ``done`` has the others."""
    n_groups = F.ceil(F.col("n_docs") / GROUP_DOCS)
    group = F.pmod(F.xxhash64("doc.turn", F.lit(level)), n_groups)
    grouped = (docs.groupBy("source", "source_size", "target", "n_docs", group.alias("group"))
               .agg(F.sort_array(F.collect_list("doc")).alias("docs")))
    start = F.struct(F.get("docs", F.lit(0)).alias("open"), F.array().cast(f"array<{kind}>").alias("done"))
    state = F.aggregate(F.slice("docs", F.lit(2), F.size("docs")), start, _exchange)
    return grouped.select("source", "source_size", "target", n_groups.alias("n_docs"), state.alias("state"))


def copies(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, max_repeat: float = 2.0,
           seed: int = 0, text: str = "text", id_col: str = "doc_id", source: str = "source") -> DataFrame:
    """How often each document enters the mix:
    ``(doc_id, source, draw, size, source_size, target, copies)``, a row per row of ``docs``.

    ``size`` counts words. Each source's copied words come within one document of its target, and
    no document has more than ``max_repeat`` copies, rounded up. A null source is a source of its own; a
    text without words has size 0 and takes only the whole part of its expected copies. The
    choice depends on ``seed`` and the rows alone, so a rerun repeats it.
    """
    spark = docs.sparkSession
    path = session.fresh_path(spark, "document-sizes")
    counted = docs.select(F.col(id_col).alias("doc_id"), F.col(source).alias("source"),
                          F.xxhash64(F.lit(seed), id_col, source, text).alias("draw"),
                          word_count(F.col(text)).alias("size")).groupBy("doc_id", "source", "draw", "size").agg(F.count("*").alias("times"))
    # Equal rows would all meet in one group, so each gets a turn of its own.
    turn = F.when(F.col("number") == 0, F.col("draw")).otherwise(F.xxhash64("draw", "number"))
    _repeat(counted, "times", "number").select("doc_id", "source", "draw", turn.alias("turn"), "size").write.parquet(path)
    sizes = spark.read.parquet(path)
    targets = source_targets(sizes, weights, total_share, max_repeat)
    stats = session.fresh_path(spark, "source-targets")
    targets.write.parquet(stats)
    targets = spark.read.parquet(stats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share = F.round((rate - F.floor(rate)) * F.col("size") * WORD_PARTS).cast("bigint")
    kind = _DOC.format(id=dict(sizes.dtypes)["doc_id"])
    named = bounded_broadcast(targets.withColumnRenamed("source", "target_source"))
    level_docs = sizes.join(named, sizes["source"].eqNullSafe(named["target_source"])).select(
        "source", "source_size", "target", "n_docs", F.struct("turn", "draw", "doc_id", "size", share.alias("share")).alias("doc"))

    most = targets.agg(F.max("n_docs")).first()[0] or 0
    decided, level = [], 0
    while True:
        path = session.fresh_path(spark, f"mix-level-{level}")
        _round_groups(level_docs, level, kind).write.parquet(path)
        rounded = spark.read.parquet(path)
        decided.append(rounded.select("source", "source_size", "target", F.explode("state.done").alias("doc")))
        level_docs = rounded.select("source", "source_size", "target", "n_docs", F.col("state.open").alias("doc"))
        if most <= GROUP_DOCS:
            break
        most, level = -(-most // GROUP_DOCS), level + 1
    for rows in decided[1:]:
        decided[0] = decided[0].unionByName(rows)
    full = F.col("doc.size") * WORD_PARTS
    # One document per source is still undecided: its share is its chance.
    chance = F.pmod(F.xxhash64("doc.turn", F.lit("last")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    last = level_docs.select("source", "source_size", "target", F.struct(
        "doc.turn", "doc.draw", "doc.doc_id", "doc.size", F.when(chance * full < F.col("doc.share"), full).otherwise(0).cast("bigint").alias("share")).alias("doc"))
    extra = F.when((F.col("doc.share") > 0) & (F.col("doc.share") == full), 1).otherwise(0)
    return decided[0].unionByName(last).select(
        "doc.doc_id", "source", "doc.draw", "doc.size", "source_size", "target", (F.floor(rate) + extra).cast("bigint").alias("copies"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, max_repeat: float = 2.0,
        seed: int = 0, text: str = "text", id_col: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with each document repeated as often as it enters the mix; see ``copies``.

    Rows with the same id, source and text count as repeats of one document.
    """
    chosen = copies(docs, weights, total_share, max_repeat, seed, text, id_col, source)
    totals = (chosen.groupBy(F.col("doc_id").alias("__id"), F.col("draw").alias("__drawn"))
              .agg(F.sum("copies").alias("__copies")).where("__copies > 0"))
    drawn = docs.withColumn("__draw", F.xxhash64(F.lit(seed), id_col, source, text)).dropDuplicates([id_col, "__draw"])
    same = (drawn["__draw"] == totals["__drawn"]) & drawn[id_col].eqNullSafe(totals["__id"])
    return _repeat(drawn.join(totals, same).select(*[drawn[c] for c in docs.columns], "__copies"), "__copies", "__copy").drop("__copies", "__copy")
