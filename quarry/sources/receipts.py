"""Fiscal-document JSON lines to typed, de-duplicated documents, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.core import bounded_broadcast
from quarry.sources.sinks import stored

_DATE = T.StructType([T.StructField("$date", T.StringType())])

# The parts of a fiscal document the jobs read. Every leaf is read as text and cast
# afterwards, so a number written as a quoted string parses as well as a bare one and a
# well-formed object is never rejected for a value's type.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
    T.StructField("kktRegId", T.StringType()),
    T.StructField("subtype", T.StringType()),
    T.StructField("receiveDate", _DATE),
    T.StructField("documentId", T.StringType()),
    T.StructField("content", T.StructType([
        T.StructField("userInn", T.StringType()),
        T.StructField("totalSum", T.StringType()),
        T.StructField("dateTime", _DATE),
        T.StructField("shiftNumber", T.StringType()),
    ])),
    T.StructField("_corrupt", T.StringType()),
])

_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def _doc():
    # As the first of two elements of an array, so that anything after the object shows.
    return F.from_json(F.concat(F.lit("["), F.col("line"), F.lit(",{}]")), T.ArrayType(DOCUMENT_SCHEMA), _OPTIONS)


def _is_object(line):
    return F.ltrim(line).startswith("{")


def with_document(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``doc`` (the parsed struct) and ``ok`` (the line is one JSON object)."""
    src = lines.select(F.col(line_col).alias("line"))
    parsed = src.withColumn("docs", _doc()).select("line", F.get("docs", F.lit(0)).alias("doc"), (F.size("docs") == 2).alias("single"))
    ok = F.coalesce("single", F.lit(False)) & F.col("doc").isNotNull() & F.col("doc._corrupt").isNull() & _is_object(F.col("line"))
    return parsed.select("line", "doc", ok.alias("ok"))


def quarantine(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are not one JSON object, unchanged."""
    return with_document(lines, line_col).where(~F.col("ok")).select("line")


def _int(c):
    return F.col(c).try_cast("bigint").try_cast("int")


def documents_with_line(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every parseable line as a typed document, keeping its ``line`` text (copies included)."""
    return with_document(lines, line_col).where("ok").select(
        F.col("doc._id.$oid").alias("oid"),
        F.col("doc.kktRegId").alias("kkt_reg_id"),
        F.col("doc.subtype").alias("subtype"),
        F.col("doc.content.userInn").alias("user_inn"),
        F.timestamp_millis(F.col("doc.receiveDate.$date").try_cast("bigint")).alias("receive_time"),
        F.timestamp_millis(F.col("doc.content.dateTime.$date").try_cast("bigint")).alias("doc_time"),
        F.col("doc.content.totalSum").try_cast("bigint").alias("total_sum"),
        _int("doc.content.shiftNumber").alias("shift_number"),
        _int("doc.documentId").alias("document_id"),
        F.col("line"),
    )


DOCUMENT_COLUMNS = ["oid", "kkt_reg_id", "subtype", "user_inn", "receive_time", "doc_time",
                    "total_sum", "shift_number", "document_id"]


def parse_documents(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per distinct ``oid``: of the copies, the one whose line text sorts first.

    Only the typed columns are shuffled, and stored. Where copies of a document differ in them,
    the lines of these copies alone are read again and compared.
    """
    docs = documents_with_line(lines, line_col)
    typed = stored(docs.select(*DOCUMENT_COLUMNS).distinct(), "documents")
    differing = typed.groupBy("oid").count().where("count > 1").select(F.col("oid").alias("differing"))
    if differing.isEmpty():
        return typed
    is_differing = F.col("oid").eqNullSafe(F.col("differing"))
    fields = [c for c in DOCUMENT_COLUMNS if c != "oid"]
    first = docs.join(bounded_broadcast(differing), is_differing, "left_semi").groupBy("oid").agg(
        F.min_by(F.struct(*fields), F.col("line")).alias("d")).select("oid", "d.*")
    return typed.join(differing, is_differing, "left_anti").unionByName(stored(first, "first-copies"))
