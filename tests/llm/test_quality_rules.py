import re
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm import quality_rules
from tests.llm import rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i: i + 3])] > 1 for k in range(3)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(n - 1 for n in lines.values()), len(covered))


def test_measurements_match_a_direct_count(spark):
    data = rows.documents() + [(999, "a#b |x| <i> é& " * 9, None, None, None, None, None, None)]
    got = quality_rules.ledger(spark.createDataFrame(data, rows.SCHEMA)).select("doc_id", "text", "measures.*").collect()
    assert len(got) == len(data)
    for r in got:
        assert tuple(r)[2:] == direct(r["text"]), r["doc_id"]


def test_different_lines_stay_different(spark):
    # A sequence and its complement, for which polynomial hashes modulo a power of two agree at any point.
    line = "".join("ab"[n.bit_count() % 2] for n in range(1024))
    other = line.translate(str.maketrans("ab", "ba"))
    texts = [f"{line}\n{other}", " ".join([line, "x", "y", other, "x", "y"]), f"{line}\n{line}"]
    got = quality_rules.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").select("measures.*").collect()
    assert [(r["n_dup_lines"], r["n_repeat_words"]) for r in got] == [(0, 0), (0, 0), (1, 0)]


def test_policy_and_ablation_agree_with_the_rows(spark):
    ledger = quality_rules.ledger(spark.createDataFrame(rows.documents(), rows.SCHEMA)).cache()
    kept = ledger.where(quality_rules.passes("standard-1")).count()
    report = {r["rule"]: r for r in quality_rules.ablation(ledger, "standard-1").collect()}
    few = ledger.where("measures.n_words < 50").count()
    assert report["few_words"]["failed"] == few
    without = ledger.where(F.col("failures").bitwiseAND(F.lit(quality_rules.mask("standard-1") & ~1)) == 0).count()
    assert report["few_words"]["rejected_alone"] == without - kept > 0


def test_empty_table(spark):
    ledger = quality_rules.ledger(spark.createDataFrame([], rows.SCHEMA))
    assert ledger.count() == 0
    assert [r["failed"] for r in quality_rules.ablation(ledger, "standard-1").collect()] == [0, 0, 0, 0]


def test_most_documents_labelled_good_are_kept(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_rules.ledger(docs).join(labels, "doc_id").where("measures.n_words >= 50")
    shares = judged.groupBy("quality").agg(F.avg(quality_rules.passes("standard-1").cast("int"))).collect()
    shares = dict(map(tuple, shares))
    assert shares[1] > 0.99 and shares[0] < 0.6
