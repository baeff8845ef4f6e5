"""Log, receipt and forum jobs: reference SQL at sf0.01 and on the odd tables, and edge cases."""

import datetime as dt

import pytest

from quarry.operators import receipts as rops
from quarry.plans import forum, logs, receipts
from quarry.sources import logs as log_src
from quarry.sources import receipts as rsrc

CASES = [
    (logs, "ingest_server_log", False), (logs, "ingest_access_log", False), (logs, "daily_severity", True),
    (logs, "top_ips", True), (logs, "hourly_visitors", True), (logs, "agent_token_counts", True),
    (logs, "request_rate_flags", False),
    (receipts, "ingest_receipts", False), (receipts, "top_sellers", True), (receipts, "best_day_of_month", False),
    (receipts, "morning_heavy_sellers", True), (receipts, "shift_violations", True),
    (receipts, "receipt_cells", False), (receipts, "cell_prefix_scan", True), (receipts, "register_profile", False),
    (forum, "ingest_forum_posts", False), (forum, "posts_per_month", True), (forum, "tag_rank_shift", True),
    (forum, "activity_by_age", True), (receipts, "quarantined_receipts", False), (forum, "posts_in_month", False),
]


def test_daily_unique_clients_within_three_percent(spark, sf001):
    from pyspark.sql import functions as F

    from quarry.plans import inputs
    approx = {r["date"]: r["clients"] for r in logs.daily_unique_clients_approx(spark, sf001).collect()}
    exact = {
        r["date"]: r["n"]
        for r in inputs.requests(spark, sf001).groupBy(F.to_date("ts").alias("date"))
        .agg(F.count_distinct("ip").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.03 * exact[d] for d in exact)


def test_access_log_rejects_junk(spark):
    # Made-up log lines for the test.
    lines = spark.createDataFrame([
        ("access/a.log", '1.2.3.4 - - [01/Jan/2024:10:00:01 +0300] "GET /x HTTP/1.1" 200 - "-" "-"'),
        ("access/a.log", '1.2.3.4 - - [01/Foo/2024:10:00:01 +0300] "GET /x HTTP/1.1" 200 5 "-" "-"'),
        ("access/a.log", "-"),
        ("server/a.log", '1.2.3.4 - - [01/Jan/2024:10:00:01 +0300] "GET /x HTTP/1.1" 200 5 "-" "-"'),
    ], "file string, line string")
    rows = log_src.parse_access_log(lines).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["ts"], r["bytes"], r["referer"], r["hour"]) == (dt.datetime(2024, 1, 1, 10, 0, 1), None, "-", 10)


def test_server_log_needs_dot_and_thread(spark):
    # Made-up log lines for the test.
    lines = spark.createDataFrame([
        ("server/a.log", "[2024-01-01.10:00:00] [Server thread/WARN]: low memory"),
        ("server/a.log", "[2024-01-01 10:00:00] [Server thread/WARN]: no dot"),
        ("server/a.log", "[2024-01-01.10:00:00] [Server/ERROR]: no thread word"),
        ("server/a.log", "\tat some.Frame(Frame.java:1)"),
        ("server/a.log", "[2024-01-01.10:00:01] [Async Chat Thread - #4 thread/ERROR]: "),
    ], "file string, line string")
    rows = [(r["thread"], r["level"], r["message"]) for r in log_src.parse_server_log(lines).collect()]
    assert rows == [("Server", "WARN", "low memory"), ("Async Chat Thread - #4", "ERROR", "")]


def _doc(oid, reg, subtype, inn, ts, doc_id, total=None):
    content = f'"userInn":"{inn}","dateTime":{{"$date":{ts}}}' + (f',"totalSum":{total}' if total is not None else "")
    return (f'{{"_id":{{"$oid":"{oid}"}},"kktRegId":"{reg}","subtype":"{subtype}",'
            f'"documentId":{doc_id},"content":{{{content}}}}}',)


def test_shift_state_carries_across_days(spark):
    day = 86_400_000
    # Made-up fiscal documents for the test: register r1 opens on day 0 and sells on day 1
    # (fine); register r2 closes on day 0 and sells on day 1 (violation); r3 sells first.
    lines = [
        _doc("a", "r1", "openShift", "001", 0, 1), _doc("b", "r1", "receipt", "001", day + 5, 2, 10),
        _doc("c", "r2", "openShift", "002", 0, 1), _doc("d", "r2", "closeShift", "002", 10, 2),
        _doc("e", "r2", "receipt", "002", day + 5, 3, 10),
        _doc("f", "r3", "receipt", "003", 5, 1, 1), _doc("g", "r3", "openShift", "003", 6, 2),
        ("{truncated",),
    ]
    raw = spark.createDataFrame(lines, "line string")
    docs = rsrc.parse_documents(raw)
    assert [r["user_inn"] for r in rops.shift_violations(docs).collect()] == ["002", "003"]
    assert [r["user_inn"] for r in rops.shift_violations(docs, rule="any_receipt").collect()] == ["001", "002", "003"]
    assert [r["line"] for r in rsrc.quarantine(raw).collect()] == ["{truncated"]


def test_best_day_drops_taxpayer_when_undated_group_wins(spark):
    lines = [_doc("a", "r", "receipt", "001", 0, 1, 5), _doc("b", "r", "receipt", "002", 0, 1, 5),
             ('{"_id":{"$oid":"c"},"subtype":"receipt","content":{"userInn":"001","totalSum":"9"}}',)]
    docs = rsrc.parse_documents(spark.createDataFrame(lines, "line string"))
    rows = [tuple(r) for r in rops.best_day_of_month(docs).collect()]
    assert rows == [("002", 1, 5)]


def test_prefix_scan_with_named_qualifiers(spark):
    cells = spark.createDataFrame([
        ("001#r1#20240101", "receipt", "a", "5"), ("001#r1#20240101", "receipt", "b", "7"),
        ("001#r1#20240102", "receipt", "c", None), ("002#r1#20240101", "receipt", "a", "9"),
        ("001#r2#20240101", "openShift", "d", None),
    ], "row_key string, family string, qualifier string, value string")
    rows = [(r["row_key"], r["cells"]) for r in rops.cell_prefix_scan(cells, "001#", qualifiers=["a", "d"]).collect()]
    assert rows == [("001#r1#20240101", {"a": "5"})]
