"""Receipt analytics over de-duplicated fiscal documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.scan import scan_groups

OPEN = "openShift"
CLOSE = "closeShift"


def top_sellers(docs: DataFrame, k: int = 1, subtype: str = "receipt") -> DataFrame:
    """Taxpayers with the largest summed amount over ``subtype`` documents; a taxpayer whose
    amounts are all missing has a NULL total and ranks last; ties by taxpayer id as text."""
    sums = (
        docs.where((F.col("subtype") == subtype) & F.col("user_inn").isNotNull())
        .groupBy("user_inn")
        .agg(F.sum("total_sum").alias("total"))
    )
    return sums.orderBy(F.col("total").desc_nulls_last(), F.col("user_inn").asc()).limit(k)


def best_day_of_month(docs: DataFrame) -> DataFrame:
    """Per taxpayer, the day(s) of month with the largest summed amount (missing as 0).

    Documents without a time form their own group; when that group holds the maximum and
    no dated day ties it, the taxpayer has no row. The window runs over at most 32 rows
    per taxpayer, after aggregation.
    """
    per_day = docs.groupBy("user_inn", F.dayofmonth("doc_time").alias("day")).agg(
        F.sum(F.coalesce(F.col("total_sum"), F.lit(0))).alias("total")
    )
    best = F.max("total").over(Window.partitionBy("user_inn"))
    return (
        per_day.withColumn("__best", best)
        .where((F.col("total") == F.col("__best")) & F.col("day").isNotNull())
        .select("user_inn", "day", "total")
    )


def morning_heavy_sellers(docs: DataFrame, split_hour: int = 13, k: int = 50) -> DataFrame:
    """Taxpayers whose mean amount before ``split_hour`` exceeds their mean from it on.

    Both means come from one aggregation pass; they are compared unrounded and reported
    rounded half up; the first ``k`` by morning mean ascending, then taxpayer.
    """
    amount = F.coalesce(F.col("total_sum"), F.lit(0))
    morning = F.hour("doc_time") < split_hour
    means = (
        docs.where(F.col("user_inn").isNotNull() & F.col("doc_time").isNotNull())
        .groupBy("user_inn")
        .agg(F.avg(F.when(morning, amount)).alias("m"), F.avg(F.when(~morning, amount)).alias("e"))
    )
    return (
        means.where(F.col("m").isNotNull() & F.col("e").isNotNull() & (F.col("m") > F.col("e")))
        .select(
            "user_inn",
            F.round("m", 0).cast("bigint").alias("morning_avg"),
            F.round("e", 0).cast("bigint").alias("evening_avg"),
        )
        .orderBy(F.col("morning_avg").asc(), F.col("user_inn").asc())
        .limit(k)
    )


def shift_violations(docs: DataFrame, k: int = 50, open_marker: str = OPEN,
                     close_marker: str = CLOSE, rule: str = "shift_state") -> DataFrame:
    """Taxpayers with a receipt issued while its register had no open shift.

    Per register, documents are ordered by (time, subtype, document id); a receipt is a
    violation when the latest earlier shift marker is not an open (or there is none).

    This is an as-of lookup done in day buckets so that a busy register is not sorted in
    one task: within a (register, day) the window finds the last earlier marker; a receipt
    with none takes the last marker of the register's previous days, found by a window
    over the small (register, day) summary.

    ``rule="any_receipt"`` instead flags the taxpayers of every register that issued a
    receipt at all, with no shift test; it exists to compare against outputs produced that
    way.
    """
    if rule == "any_receipt":
        issued = docs.where((F.col("subtype") == "receipt") & F.col("kkt_reg_id").isNotNull())
        return issued.select("user_inn").distinct().orderBy("user_inn").limit(k)
    if rule != "shift_state":
        raise ValueError(rule)
    dated = docs.where(F.col("doc_time").isNotNull() & F.col("kkt_reg_id").isNotNull()).select(
        "kkt_reg_id", "user_inn", "subtype", "doc_time", "document_id",
        F.to_date("doc_time").alias("day"),
    )
    marker = F.when(F.col("subtype").isin(open_marker, close_marker), F.col("subtype"))
    order = [F.col("doc_time"), F.col("subtype"), F.col("document_id")]
    within = Window.partitionBy("kkt_reg_id", "day").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = dated.withColumn("__marker", marker).withColumn(
        "__before", F.last("__marker", ignorenulls=True).over(within)
    )
    markers = dated.where(marker.isNotNull())
    day_last = markers.groupBy("kkt_reg_id", "day").agg(
        F.max_by(F.col("subtype"), F.struct(*order)).alias("__day_last")
    )
    days = dated.select("kkt_reg_id", "day").distinct().join(day_last, ["kkt_reg_id", "day"], "left")
    carried = days.withColumn(
        "__carried",
        F.last("__day_last", ignorenulls=True).over(
            Window.partitionBy("kkt_reg_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("kkt_reg_id", "day", "__carried")
    receipts = flagged.where(F.col("subtype") == "receipt").join(carried, ["kkt_reg_id", "day"])
    state = F.coalesce(F.col("__before"), F.col("__carried"))
    bad = receipts.where(state.isNull() | (state != open_marker))
    return bad.select("user_inn").distinct().orderBy("user_inn").limit(k)


def receipt_cells(docs: DataFrame) -> DataFrame:
    """Sparse cells keyed ``user_inn#kkt_reg_id#yyyyMMdd``: family = subtype, qualifier = oid,
    value = amount as text."""
    keyed = docs.where(
        F.col("user_inn").isNotNull() & F.col("kkt_reg_id").isNotNull() & F.col("doc_time").isNotNull()
    )
    row_key = F.concat_ws("#", "user_inn", "kkt_reg_id", F.date_format("doc_time", "yyyyMMdd"))
    return keyed.select(
        row_key.alias("row_key"),
        F.col("subtype").alias("family"),
        F.col("oid").alias("qualifier"),
        F.col("total_sum").cast("string").alias("value"),
    )


def cell_prefix_scan(cells: DataFrame, prefix: str, family: str = "receipt",
                     qualifiers: list[str] | None = None) -> DataFrame:
    """Row keys starting with ``prefix`` with their ``family`` cells as a map, in key order;
    with ``qualifiers``, only those cells, and a row holding none of them is left out.

    The prefix is a literal, so the scan of stored cells pushes it down as a string-prefix
    filter.
    """
    hits = cells.where(F.col("row_key").startswith(prefix) & (F.col("family") == family))
    if qualifiers is not None:
        hits = hits.where(F.col("qualifier").isin(*qualifiers))
    rows = hits.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells")
    )
    return rows.orderBy("row_key")


def busiest_taxpayer(cells: DataFrame) -> DataFrame:
    """One row: the taxpayer with the most cells (ties by the smaller id), read from the
    taxpayer part of the row keys."""
    counts = cells.select(F.substring_index("row_key", "#", 1).alias("user_inn"))
    return (
        counts.groupBy("user_inn").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("user_inn").asc())
        .limit(1)
    )


def register_profile(docs: DataFrame) -> DataFrame:
    """Per register: shift and taxpayer of the latest document (time, then document id;
    missing times lowest), and the count and summed amount of its receipts."""
    latest = F.struct(F.col("doc_time"), F.col("document_id"))
    is_receipt = F.col("subtype") == "receipt"
    agg = docs.where(F.col("kkt_reg_id").isNotNull()).groupBy("kkt_reg_id").agg(
        F.max_by(F.struct("shift_number", "user_inn"), latest).alias("__last"),
        F.count_if(is_receipt).alias("receipts"),
        F.coalesce(F.sum(F.when(is_receipt, F.coalesce(F.col("total_sum"), F.lit(0)))), F.lit(0)).alias("amount"),
    )
    return agg.select(
        "kkt_reg_id",
        F.col("__last.shift_number").alias("last_shift"),
        F.col("__last.user_inn").alias("last_inn"),
        "receipts",
        F.col("amount").cast("bigint").alias("amount"),
    )


def shift_gaps(docs: DataFrame) -> DataFrame:
    """Shifts of a register without an opening or a closing document, with all their documents
    counted. A shift still running lacks its close."""
    has = lambda subtype: F.coalesce(F.bool_or(F.col("subtype") == subtype), F.lit(False))
    shifts = docs.where("kkt_reg_id is not null and shift_number is not null").groupBy("kkt_reg_id", "shift_number").agg(
        has(OPEN).alias("has_open"), has(CLOSE).alias("has_close"), F.count("*").alias("documents"))
    return shifts.where("not (has_open and has_close)")


def weekly_statement(docs: DataFrame) -> DataFrame:
    """Receipts, amounts and registers per taxpayer and week (from Monday, UTC), and the change of
    the amount on the calendar week before.

    Counting per register first keeps the distinct count exact and a busy taxpayer's rows few.
    """
    sold = docs.where("subtype = 'receipt' and user_inn is not null and doc_time is not null")
    by_register = sold.groupBy("user_inn", F.trunc("doc_time", "week").alias("week"), "kkt_reg_id").agg(
        F.count("*").alias("receipts"), F.sum("total_sum").alias("amount"), F.max("total_sum").alias("largest"))
    weeks = by_register.groupBy("user_inn", "week").agg(
        F.sum("receipts").alias("receipts"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"),
        F.max("largest").alias("largest"), F.count("kkt_reg_id").alias("registers"))
    in_order = Window.partitionBy("user_inn").orderBy("week")
    before = F.when(F.lag("week").over(in_order) == F.date_sub("week", 7), F.lag("amount").over(in_order)).otherwise(0)
    return weeks.withColumn("change", F.col("amount") - before)


STATEMENT = "kkt_reg_id string, seq bigint, opened timestamp, closed timestamp, ending string, receipts bigint, amount bigint"


def _follow_shifts(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Statements of one register's shifts from its documents in order. Between batches it
    remembers the shift that is open."""
    names = ["kkt_reg_id", "seq", "opened", "closed", "ending", "receipts", "amount"]
    types = [pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.timestamp("us", "UTC"), pa.string(), pa.int64(), pa.int64()]
    shift, seq = None, 0

    def table(ended: list[list]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*ended), types)], names=names)

    for batch in batches:
        ended = []
        for subtype, time, receipts, amount in zip(*(batch.column(c).to_pylist() for c in ("subtype", "doc_time", "receipts", "amount"))):
            if subtype in (OPEN, CLOSE):
                if shift:
                    shift[3:5] = (time, "closed") if subtype == CLOSE else (None, "reopened")
                    ended.append(shift)
                shift = None
                if subtype == OPEN:
                    seq += 1
                    shift = [key[0].as_py(), seq, time, None, "running", 0, 0]
            elif shift:
                shift[5] += receipts
                shift[6] += amount
        if ended:
            yield table(ended)
    if shift:
        yield table([shift])


def shift_statements(docs: DataFrame) -> DataFrame:
    """Every shift of a cash register, from its opening document to the register's next opening or
    closing one: receipts, amount and how it ended.

    Receipts of the same second are summed up first; only these sums and the documents that open or
    close a shift are scanned in order.
    """
    known = docs.where("kkt_reg_id is not null and doc_time is not null")
    receipt = F.col("subtype") == "receipt"
    summed = known.where(receipt).groupBy("kkt_reg_id", "doc_time", "subtype").agg(
        F.count("*").alias("receipts"), F.coalesce(F.sum("total_sum"), F.lit(0)).alias("amount"))
    marks = known.where(F.col("subtype").isin(OPEN, CLOSE)).select("kkt_reg_id", "doc_time", "subtype", F.lit(0).cast("bigint").alias("receipts"), F.lit(0).cast("bigint").alias("amount"))
    return scan_groups(marks.unionByName(summed), ["kkt_reg_id"], ["doc_time", "subtype"], _follow_shifts, STATEMENT)
