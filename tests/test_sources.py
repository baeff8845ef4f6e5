"""Readers and writers: round trips with malformed rows mixed in, and tokeniser modes."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import text as tops
from quarry.sources import sinks, tables


def test_recursive_lines_and_delimited_round_trip(spark, scratch):
    os.makedirs(f"{scratch}/a/b")
    with open(f"{scratch}/a/one.txt", "w") as f:
        f.write("x\ny\n")
    with open(f"{scratch}/a/b/two.txt", "w") as f:
        f.write("z\n")
    assert sorted(r["value"] for r in tables.read_lines(spark, f"{scratch}/a").collect()) == ["x", "y", "z"]
    df = spark.createDataFrame([(1, "a|b", None), (2, "c", 3.5)], "id int, s string, v double")
    path = sinks.write_delimited(df, f"{scratch}/tsv", files=1)
    try:
        sinks.write_delimited(df, path)
        raise AssertionError("an existing folder must not be replaced")
    except Exception as exists:
        assert "already exists" in str(exists) or "PATH_ALREADY_EXISTS" in str(exists)
    back = tables.read_delimited(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == [(1, "a|b", None), (2, "c", 3.5)]


def test_pipe_separated_with_bad_number(spark, scratch):
    os.makedirs(f"{scratch}/people")
    with open(f"{scratch}/people/u.txt", "w") as f:
        f.write("1|24|M|writer|85711\n2|53|F|other|N4L 3A\n")
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("user_id", T.IntegerType()), ("age", T.IntegerType()), ("gender", T.StringType()),
        ("occupation", T.StringType()), ("zip", T.IntegerType())]])
    rows = tables.read_delimited(spark, f"{scratch}/people", schema, sep="|").orderBy("user_id").collect()
    assert [r["zip"] for r in rows] == [85711, None]


def test_inferred_csv_drops_malformed(spark, scratch):
    os.makedirs(f"{scratch}/c")
    with open(f"{scratch}/c/x.csv", "w") as f:
        f.write("a,b\n1,2.5\n2,3.5\n3,4.5,extra\n")
    df = tables.read_csv_inferred(spark, f"{scratch}/c")
    assert dict(df.dtypes) == {"a": "int", "b": "double"}
    # Counting alone skips parsing; rows are dropped when their fields are read.
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2.5), (2, 3.5)]


def test_table_formats_round_trip(spark, scratch):
    df = spark.createDataFrame([("007", "receipt", 5), ("1", "bso", None)], "user_inn string, subtype string, total_sum bigint")
    for fmt in ("parquet", "orc"):
        back = tables.read_columnar(spark, sinks.write_table(df, f"{scratch}/{fmt}", fmt), fmt)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_partition_runs_replace_only_present_partitions(spark, scratch):
    path = f"{scratch}/parts"
    schema = "id int, year int, v string"
    first = spark.createDataFrame([(1, 2015, "a"), (2, 2016, "b"), (3, None, "c")], schema)
    run1 = sinks.write_partitioned(first, path, ["year"])
    sinks.write_partitioned(spark.createDataFrame([(4, 2016, "d")], schema), path, ["year"])
    current = sinks.read_partitioned(spark, path, ["year"], first.schema)
    assert sorted((r["id"], r["year"]) for r in current.collect()) == [(1, 2015), (4, 2016)]
    assert current.where(F.col("year") == 2016).count() == 1
    # The first run's files are still there; only readers moved on.
    assert spark.read.parquet(path).where(F.col("run") == run1).count() == 2


def test_filter_on_a_partitioned_table_reads_its_partition_only(spark, scratch):
    df = spark.range(40).selectExpr("id", "int(id % 4) as year")
    sinks.write_partitioned(df, f"{scratch}/pruned", ["year"])
    asked = sinks.read_partitioned(spark, f"{scratch}/pruned", ["year"], df.schema).where("year = 3")
    scans = [line for line in asked._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in line]
    assert scans and all("= 3)" in line.split("PartitionFilters")[1] for line in scans)
    assert asked.count() == 10


def test_views_for_sql(spark, sf0001):
    tables.register_views(spark, sf0001, ["stop_words"])
    assert spark.sql("select count(*) from stop_words").first()[0] > 0


def test_tokeniser_modes(spark):
    docs = spark.createDataFrame([(1, "Hello,  wörld_2 it's-x!")], "doc_id long, text string")

    def toks(mode, **kw):
        return [r["token"] for r in tops.tokens(docs, mode, **kw).orderBy("pos").collect()]

    assert toks("space") == ["hello,", "", "wörld_2", "it's-x!"]
    assert toks("boundary") == ["hello", "wörld_2", "it's-x!"]
    assert toks("boundary_trim") == ["hello", "wörld_2", "it's-x"]
    assert toks("ascii_letters", lower=False) == ["Hello", "w", "rld", "it", "s", "x"]
    assert toks("squash") == ["hello", "wörld_2", "itsx"]
    assert toks("first_word") == ["hello", "wörld_2", "it"]
    assert toks("words") == ["hello", "wörld_2", "it", "s", "x"]
    stops = spark.createDataFrame([("it",)], "word string")
    assert [(r["pos"], r["token"]) for r in tops.tokens(docs, "words", stop_words=stops).orderBy("pos").collect()] == [
        (0, "hello"), (1, "wörld_2"), (2, "s"), (3, "x")]


def test_typed_rows_from_text(spark):
    df = tables.from_rows(spark, [("1", "2.5", "x"), ("oops", None, "y")], "id int, v double, s string")
    assert [tuple(r) for r in df.collect()] == [(1, 2.5, "x"), (None, None, "y")]


def test_line_with_more_than_one_object_is_quarantined(spark):
    from quarry.sources import receipts
    # Made-up fiscal documents for the test.
    good = '{"_id":{"$oid":"a"},"subtype":"receipt","content":{"totalSum":"5"}}'
    bad = [good + " trailing", good + good, good + "," + good, good[:-1], "[]", "", "null", good + "]", good + "]}"]
    lines = spark.createDataFrame([(x,) for x in [good, " " + good + " ", *bad]], "line string")
    assert sorted(r["line"] for r in receipts.quarantine(lines).collect()) == sorted(bad)
    assert [(r["oid"], r["total_sum"]) for r in receipts.parse_documents(lines).collect()] == [("a", 5)]


def test_copies_of_a_document_that_differ(spark):
    from quarry.sources import receipts

    def line(oid, total, pad=""):
        # Made-up fiscal documents for the test.
        return f'{{"_id":{oid},"content":{{"totalSum":{total}}}{pad}}}'
    a, b, none = '{"$oid":"a"}', '{"$oid":"b"}', "null"
    lines = [line(a, 7), line(a, 5), line(a, 5, " "), line(b, 3), line(b, 3), line(none, 9), line(none, 8)]
    docs = receipts.parse_documents(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert docs.columns == receipts.DOCUMENT_COLUMNS
    assert sorted(((r["oid"], r["total_sum"]) for r in docs.collect()), key=str) == [("a", 5), ("b", 3), (None, 8)]
    # No line is left in the plan once all documents are clear.
    clear = receipts.parse_documents(spark.createDataFrame([(line(b, 3),)] * 2, "line string"))
    assert clear.count() == 1 and "line" not in clear._jdf.queryExecution().optimizedPlan().toString()


def test_text_copy_keeps_spaces(spark, scratch):
    from quarry.sources.sinks import write_table
    path = write_table(spark.createDataFrame([(" 007 ",)], "id string"), f"{scratch}/text", "text")
    assert spark.read.schema("id string").option("sep", "\t").csv(path).first()["id"] == " 007 "


def test_one_file_per_partition_value(spark, scratch):
    import glob

    from quarry.sources.sinks import write_partitioned
    write_partitioned(spark.range(1000).selectExpr("id", "id % 5 as month").repartition(8), f"{scratch}/runs", ["month"])
    assert len(glob.glob(f"{scratch}/runs/month=*/run=*/*.parquet")) == 5
