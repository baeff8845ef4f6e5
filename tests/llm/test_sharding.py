from itertools import accumulate

from pyspark.sql import functions as F

from quarry.llm import sharding

from .rows import SCHEMA, documents


def cut(sizes: list[int], n: int) -> list[int]:
    """The shard of each row by its middle, from plain running sums."""
    total = max(1, sum(sizes))
    return [min(n - 1, (2 * end - size) * n // (2 * total)) for end, size in zip(accumulate(sizes), sizes)]


def test_equals_running_sums_over_the_whole_table(spark):
    data = sorted(documents(), key=lambda r: (r[0] is not None, r[0]))
    rows = spark.createDataFrame(data, SCHEMA).withColumns({"shard": F.lit("x"), "size": F.lit("y")}).repartition(7)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    got = sharding.contiguous_shards(rows, 6, size).orderBy("shard", "slot").collect()
    sizes = [len((r[1] or "").encode()) + 16 for r in data]
    assert [r["doc_id"] for r in got] == [r[0] for r in data] and [r["size"] for r in got] == sizes
    assert [r["shard"] for r in got] == cut(sizes, 6)
    for shard in range(6):
        slots = [r["slot"] for r in got if r["shard"] == shard]
        assert slots == list(range(len(slots)))


def test_empty_table_sizes_of_zero_and_equal_rows(spark):
    rows = spark.createDataFrame([(1, "a")] * 90, "doc_id long, text string")
    shards = sharding.contiguous_shards(rows, 9, F.lit(5))
    assert {r["count"] for r in shards.groupBy("shard").count().collect()} == {10}
    assert {r["shard"] for r in sharding.contiguous_shards(rows, 9, F.lit(0)).collect()} == {0}
    assert sharding.contiguous_shards(rows.where("doc_id > 1"), 9, F.lit(5)).count() == 0


def test_written_shards_hold_all_texts_in_order(spark, scratch):
    rows = spark.createDataFrame(documents(), SCHEMA).where("doc_id is not null and (text is null or length(text) < 5000)").select("doc_id", "text")
    sharding.write_shards(rows, f"{scratch}/shards", 5, F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
    read = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(str, read.select("doc_id", "text").collect())) == sorted(map(str, rows.collect()))
    ends = read.groupBy("shard").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).orderBy("shard").collect()
    assert len(ends) == 5 and all(x["b"] <= y["a"] for x, y in zip(ends, ends[1:]))
