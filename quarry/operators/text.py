"""Text statistics over a corpus ``(doc_id, text)``: counts, shares, names, anagrams,
TF-IDF, continuations, collocations and frequency tiers.

Tokenising is a JVM-side split or regex extract followed by an explode, so every count
is a partial (map-side) aggregate, one exchange and a final aggregate.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from quarry import session
from quarry.functions import text as tx
from quarry.operators.core import bounded_broadcast, nth, remove_words

# Stop lists up to this size are inlined as a literal array and filtered inside the
# token array; larger lists go through a join.
INLINE_STOP_WORDS = 100_000

NAME_SHAPED = r"^\p{Lu}[^\p{Lu}]*[\p{Ll}\p{Lt}][^\p{Lu}]*$"
CAPITALISED = r"^\p{Lu}\p{Ll}{2,}$"
ONLY_LETTERS = r"^\p{L}+$"


def _explode(docs: DataFrame, tokens: Column, keep_doc: bool = False) -> DataFrame:
    cols = [F.col("doc_id")] if keep_doc else []
    return docs.select(*cols, F.explode(tokens).alias("token"))


MODES = {
    "space": lambda text, lower: tx.space_tokens(F.lower(text) if lower else text),
    "boundary": lambda text, lower: tx.boundary_tokens(text, lower),
    "boundary_trim": lambda text, lower: tx.trimmed_boundary_tokens(text, lower),
    "ascii_letters": lambda text, lower: tx.ascii_letter_runs(F.lower(text) if lower else text),
    "squash": lambda text, lower: tx.squashed_tokens(text, lower),
    "first_word": lambda text, lower: tx.first_word_tokens(text, lower),
    "words": lambda text, lower: tx.word_runs(text, lower),
}


def tokens(docs: DataFrame, mode: str = "words", lower: bool = True,
           stop_words: DataFrame | None = None) -> DataFrame:
    """``(doc_id, pos, token)`` in one of the tokeniser modes: ``space`` (single spaces, empty
    tokens kept), ``boundary``, ``boundary_trim``, ``ascii_letters``, ``squash``,
    ``first_word`` or ``words``. Stop words, when given, are removed before positions are
    assigned, so positions stay consecutive."""
    array = MODES[mode](F.col("text"), lower)
    if stop_words is not None:
        docs = _without_listed(docs.select("doc_id", "text"), array, stop_words, keep=["doc_id"])
        array = F.col("tokens")
    return docs.select("doc_id", F.posexplode(array).alias("pos", "token"))


def token_positions(articles: DataFrame) -> DataFrame:
    """One row per lower-cased word-character run: ``(doc_id, pos, token)``, ``pos`` 0-based."""
    return articles.select("doc_id", F.posexplode(tx.word_runs(F.col("text"))).alias("pos", "token"))


def token_counts(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """``(word, count)`` for every distinct token."""
    return tokens.groupBy(F.col(token_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_counts(articles: DataFrame) -> DataFrame:
    """Frequency of every lower-cased ``boundary`` token, most frequent first, then by word."""
    counts = token_counts(_explode(articles, tx.boundary_tokens(F.col("text"))))
    return counts.orderBy(F.col("count").desc(), F.col("word").asc())


def nth_frequent_word(articles: DataFrame, n: int = 7) -> DataFrame:
    """The word at place ``n`` of the frequency ranking (count desc, word asc)."""
    counts = token_counts(_explode(articles, tx.boundary_tokens(F.col("text"))))
    return nth(counts, [F.col("count").desc(), F.col("word").asc()], n)


def stop_word_share(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Stop tokens, all tokens and their percentage, in one pass over the tokens."""
    tokens = _explode(articles, tx.boundary_tokens(F.col("text")))
    stops = bounded_broadcast(tx.stop_set(stop_words).withColumn("__stop", F.lit(True)))
    marked = tokens.join(stops, tokens["token"] == stops["word"], "left")
    totals = marked.agg(
        F.count_if(F.col("__stop").isNotNull()).alias("stop_tokens"),
        F.count(F.lit(1)).alias("all_tokens"),
    )
    percent = F.round(F.try_divide(F.col("stop_tokens") * 100.0, F.col("all_tokens")), 3)
    return totals.select("stop_tokens", "all_tokens", percent.cast("double").alias("percent"))


def proper_nouns(articles: DataFrame, min_len: int = 6, max_len: int = 9, k: int = 10) -> DataFrame:
    """Words of ``min_len``..``max_len`` ASCII letters always written with a capital initial.

    Counts name forms (capital then lower-case); any occurrence starting lower-case vetoes
    the word; other forms (all capitals) neither count nor veto.
    """
    tokens = _explode(articles, tx.ascii_letter_runs(F.col("text")))
    t = F.col("token")
    grouped = tokens.where(F.length(t).between(min_len, max_len)).groupBy(F.lower(t).alias("word")).agg(
        F.count_if(t.rlike("^[A-Z][a-z]*$")).alias("count"),
        F.count_if(t.rlike("^[a-z]")).alias("vetoes"),
    )
    return (
        grouped.where((F.col("count") > 0) & (F.col("vetoes") == 0))
        .select("word", "count")
        .orderBy(F.col("count").desc(), F.col("word").asc())
        .limit(k)
    )


def name_counts(articles: DataFrame, stop_words: DataFrame, min_share: float = 0.995) -> DataFrame:
    """Words written name-shaped in at least ``min_share`` of their uses."""
    tokens = _explode(articles, tx.trimmed_boundary_tokens(F.col("text"), lower=False))
    lowered = tokens.select(F.lower("token").alias("word"), F.col("token").rlike(NAME_SHAPED).alias("shaped"))
    kept = remove_words(lowered, tx.stop_set(stop_words), token_col="word")
    grouped = kept.groupBy("word").agg(
        F.count_if("shaped").alias("name_count"), F.count(F.lit(1)).alias("total")
    )
    # Exact share test in integers: name_count / total >= num / den.
    share = Fraction(min_share).limit_denominator(1_000_000)
    exact = F.col("name_count") * F.lit(share.denominator) >= F.col("total") * F.lit(share.numerator)
    return grouped.where(exact).orderBy(
        F.col("name_count").desc(), F.col("word").asc()
    )


def anagram_groups(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Groups of two or more distinct letter-only words with the same sorted letters."""
    tokens = _explode(articles, tx.boundary_tokens(F.col("text")))
    letters = tokens.where(F.col("token").rlike(ONLY_LETTERS))
    kept = remove_words(letters, tx.stop_set(stop_words))
    counts = token_counts(kept)
    keyed = counts.withColumn("anagram_key", F.array_join(F.array_sort(F.split("word", "")), ""))
    groups = keyed.groupBy("anagram_key").agg(
        F.sum("count").alias("total"),
        F.count(F.lit(1)).cast("int").alias("size"),
        F.array_join(F.array_sort(F.collect_list("word")), ",").alias("words"),
    )
    return groups.where(F.col("size") >= 2).select("total", "anagram_key", "size", "words").orderBy(
        F.col("total").desc(), F.col("anagram_key").asc()
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = session.fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tf_idf(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``tf = Nt/N`` per document after stop-word removal, ``idf = 1 / ln(1 + Dt)``.

    Term counts and document frequencies are stored before they are joined on the term: the skew
    join can split a term found in most documents only between tables read as they are.
    """
    tokens = _explode(articles, tx.trimmed_boundary_tokens(F.col("text")), keep_doc=True)
    kept = remove_words(tokens, tx.stop_set(stop_words))
    per_doc = kept.groupBy("doc_id", F.col("token").alias("term")).agg(F.count(F.lit(1)).alias("nt"))
    counts = _stored(per_doc.withColumn("n", F.sum("nt").over(Window.partitionBy("doc_id"))), "term-counts")
    joined = counts.join(_stored(counts.groupBy("term").agg(F.count("*").alias("dt")), "document-frequencies"), "term")
    score = (F.col("nt") / F.col("n")) / F.log(F.lit(1.0) + F.col("dt"))
    return joined.select("doc_id", "term", score.alias("tf_idf"))


def _pairs(docs: DataFrame, tokens: Column) -> DataFrame:
    # Tokens become a column first: inside the pair lambda an expression would be
    # re-evaluated for every element.
    arrays = docs.select(tokens.alias("__tokens"))
    return arrays.select(F.explode(tx.adjacent_pairs(F.col("__tokens"))).alias("p")).select(
        F.col("p.first").alias("word1"), F.col("p.second").alias("word2")
    )


def word_continuations(articles: DataFrame, word: str | None = None, min_len: int = 5) -> DataFrame:
    """Adjacent pairs ``first_second`` starting with ``word``, counted, in pair order.

    The default word is the most frequent token of ``min_len`` or more characters (ties by
    the smaller token), found by a distributed top-1 and then used as a literal filter.
    """
    tokens = tx.trimmed_boundary_tokens(F.col("text"))
    if word is None:
        counts = token_counts(_explode(articles, tokens))
        top = (
            counts.where(F.length("word") >= min_len)
            .orderBy(F.col("count").desc(), F.col("word").asc())
            .first()
        )
        if top is None:
            return articles.sparkSession.createDataFrame([], "pair string, count bigint")
        word = top["word"]
    pairs = _pairs(articles, tokens).where(F.col("word1") == F.lit(word))
    pair = F.concat_ws("_", "word1", "word2")
    return pairs.groupBy(pair.alias("pair")).agg(F.count(F.lit(1)).alias("count")).orderBy("pair")


def _stop_list(stop_words: DataFrame) -> list[str] | None:
    stops = tx.stop_set(stop_words)
    rows = stops.limit(INLINE_STOP_WORDS + 1).collect()
    if len(rows) > INLINE_STOP_WORDS:
        return None
    return sorted(r["word"] for r in rows)


def _without_listed(docs: DataFrame, tokens: Column, stop_words: DataFrame,
                    keep: list[str] | None = None) -> DataFrame:
    """``docs`` with column ``tokens`` holding the token array minus stop words, order kept.

    A bounded stop list is filtered inside each array (no shuffle). A larger one is joined
    to the exploded tokens and the arrays are rebuilt per article row by position.
    """
    keep = keep or []
    listed = _stop_list(stop_words)
    if listed is not None:
        if not listed:
            return docs.select(*keep, tokens.alias("tokens"))
        # ``isin`` over literals becomes a hash-set lookup (InSet), not a scan of the list.
        return docs.select(*keep, F.filter(tokens, lambda t: ~t.isin(*listed)).alias("tokens"))
    rows = docs.select(*keep, F.monotonically_increasing_id().alias("__row"), tokens.alias("__t"))
    exploded = rows.select(*keep, "__row", F.posexplode("__t").alias("__pos", "token"))
    kept = remove_words(exploded, tx.stop_set(stop_words))
    rebuilt = kept.groupBy(*keep, "__row").agg(
        F.array_sort(F.collect_list(F.struct("__pos", "token"))).alias("__s"))
    return rebuilt.select(*keep, F.transform("__s", lambda s: s["token"]).alias("tokens"))


def _unigrams_and_pairs(docs: DataFrame) -> DataFrame:
    """Unigram and adjacent-pair counts from one pass over the token arrays.

    Each token is exploded once with its successor; one grouping-sets aggregate counts
    ``(word1)`` and ``(word1, word2)`` together (one exchange). Rows with ``word2`` NULL
    are unigram counts; the others pair counts.
    """
    tokens = F.col("tokens")
    with_next = F.transform(tokens, lambda t, i: F.struct(t.alias("word1"), F.get(tokens, i + 1).alias("word2")))
    rows = docs.select(F.explode(with_next).alias("p")).select("p.word1", "p.word2")
    counted = rows.groupingSets([["word1"], ["word1", "word2"]], "word1", "word2").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("gid")
    )
    return counted.where((F.col("gid") == 1) | F.col("word2").isNotNull()).select(
        "word1", F.when(F.col("gid") == 0, F.col("word2")).alias("word2"), "count"
    )


def _npmi(counts: DataFrame, pair_total: float, word_total: float, min_count: int, k: int) -> DataFrame:
    unigrams = counts.where(F.col("word2").isNull()).select(F.col("word1").alias("word"), "count")
    frequent = counts.where(F.col("word2").isNotNull() & (F.col("count") >= min_count))
    u1 = unigrams.select(F.col("word").alias("word1"), F.col("count").alias("c1"))
    u2 = unigrams.select(F.col("word").alias("word2"), F.col("count").alias("c2"))
    joined = frequent.join(u1, "word1").join(u2, "word2")
    p_ab = F.col("count") / F.lit(pair_total)
    p_a = F.col("c1") / F.lit(word_total)
    p_b = F.col("c2") / F.lit(word_total)
    npmi = F.try_divide(F.log(p_ab / (p_a * p_b)), -F.log(p_ab))
    return (
        joined.where(p_ab < 1)
        .select("word1", "word2", "count", npmi.alias("npmi"))
        .orderBy(F.col("npmi").desc(), F.col("word1").asc(), F.col("word2").asc())
        .limit(k)
    )


def _counted(articles: DataFrame, tokens: Column, stop_words: DataFrame) -> tuple[DataFrame, float, float]:
    """Checkpointed unigram/pair counts and their totals (words, pairs).

    Only the aggregated counts are written, never the tokens; the totals are two numbers
    read from them, so every total includes pairs pruned later. A reliable checkpoint
    (rather than a cache) leaves nothing pinned in executor memory after the job.
    """
    session.checkpoint_dir(articles.sparkSession)
    counts = _unigrams_and_pairs(_without_listed(articles, tokens, stop_words)).checkpoint(eager=True)
    totals = counts.agg(
        F.sum(F.when(F.col("word2").isNull(), F.col("count"))).alias("w"),
        F.sum(F.when(F.col("word2").isNotNull(), F.col("count"))).alias("b"),
    ).first()
    return counts, float(totals["w"] or 0), float(totals["b"] or 0)


def collocations_npmi(articles: DataFrame, stop_words: DataFrame, min_count: int = 500,
                      k: int = 39) -> DataFrame:
    """Top NPMI pairs after stop-word removal; ``P(ab)`` over all pairs, ``P(a)`` over all
    tokens; totals include pruned pairs."""
    counts, words, pairs = _counted(articles, tx.trimmed_boundary_tokens(F.col("text")), stop_words)
    return _npmi(counts, pairs, words, min_count, k)


def bigram_npmi_by_tokens(articles: DataFrame, stop_words: DataFrame, min_count: int = 500,
                          k: int = 38) -> DataFrame:
    """Top NPMI pairs of squashed tokens with both probabilities over all kept tokens."""
    counts, words, _ = _counted(articles, tx.squashed_tokens(F.col("text")), stop_words)
    return _npmi(counts, words, words, min_count, k)


def frequency_tiers(articles: DataFrame) -> DataFrame:
    """``(tier, word, count)`` for every power of ten ``tier <= count`` of each word."""
    counts = token_counts(_explode(articles, tx.first_word_tokens(F.col("text"))))
    digits = F.length(F.col("count").cast("string")) - 1
    exploded = counts.select("word", "count", F.explode(F.sequence(F.lit(0), digits)).alias("j"))
    tier = F.pow(F.lit(10), F.col("j")).cast("bigint")
    return exploded.select(tier.alias("tier"), "word", "count")


def capitalised_counts(articles: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Counts of capitalised word-character runs (3+ characters, case kept), with their total
    gathered as a side figure of the same pass when an ``observation`` is given."""
    tokens = _explode(articles, tx.word_runs(F.col("text"), lower=False))
    counted = tokens.where(F.col("token").rlike(CAPITALISED))
    if observation is not None:
        counted = counted.observe(observation, F.count(F.lit(1)).alias("total"))
    return token_counts(counted).orderBy(F.col("count").desc(), F.col("word").asc())


def tier_lookup(tiers: DataFrame, tier: int | None = None, length: int | None = None,
                prefix: str | None = None) -> DataFrame:
    """Words of stored frequency tiers: those of one ``tier``, and/or of a given ``length``
    and ``prefix``. On the table stored by tier, the tier filter reads one partition folder
    and the prefix is pushed to the scan."""
    out = tiers
    if tier is not None:
        out = out.where(F.col("tier") == tier)
    if length is not None:
        out = out.where(F.length("word") == length)
    if prefix is not None:
        out = out.where(F.col("word").startswith(prefix))
    return out.orderBy(F.col("tier").desc(), F.col("count").desc(), F.col("word"))
