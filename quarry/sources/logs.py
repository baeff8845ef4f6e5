"""Server-log and combined-format access-log lines to typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# [YYYY-MM-dd.HH:mm:ss] [<name> thread/<LEVEL>]: message -- from the first character.
SERVER_LINE = r"(?s)^\[(\d{4}-\d{2}-\d{2})\.(\d{2}:\d{2}:\d{2})\] \[(.+?) thread/([A-Z]+)\]: (.*)$"

# English month abbreviations accepted in access-log stamps.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# ip - - [dd/MMM/yyyy:HH:mm:ss zone] "method url protocol" status bytes "referer" "agent"
ACCESS_LINE = (
    r'(?s)^([^ ]+) - - \[(\d{2}/(?:' + MONTHS + r')/\d{4}:\d{2}:\d{2}:\d{2}) ([^\]]*)\] '
    r'"([^ "]+) ([^"]*) ([^ "]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"$'
)


def parse_server_log(lines: DataFrame, file_col: str = "file", line_col: str = "line",
                     prefix: str = "server/") -> DataFrame:
    """Rows ``(file, ts, thread, level, message)`` of well-formed server-log lines.

    Stack-trace lines, blank lines, stamps without the dot and brackets lacking
    `` thread/`` do not match and are dropped. The stamp is read as UTC.
    """
    line = F.col(line_col)
    stamp = F.concat_ws(" ", F.regexp_extract(line, SERVER_LINE, 1), F.regexp_extract(line, SERVER_LINE, 2))
    return (
        lines.where(F.col(file_col).startswith(prefix) & line.rlike(SERVER_LINE))
        .select(
            F.col(file_col).alias("file"),
            F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"),
            F.regexp_extract(line, SERVER_LINE, 3).alias("thread"),
            F.regexp_extract(line, SERVER_LINE, 4).alias("level"),
            F.regexp_extract(line, SERVER_LINE, 5).alias("message"),
        )
        .where(F.col("ts").isNotNull())
    )


def parse_access_log(lines: DataFrame, file_col: str = "file", line_col: str = "line",
                     prefix: str = "access/") -> DataFrame:
    """Typed request rows of well-formed combined-format lines; junk lines are dropped.

    The clock time is read as written (UTC) and the zone is ignored; ``-`` as bytes gives
    NULL; referer and agent stay exactly as written.
    """
    line = F.col(line_col)

    def group(i: int):
        return F.regexp_extract(line, ACCESS_LINE, i)

    parsed = lines.where(F.col(file_col).startswith(prefix) & line.rlike(ACCESS_LINE)).select(
        group(1).alias("ip"),
        F.try_to_timestamp(group(2), F.lit("dd/MMM/yyyy:HH:mm:ss")).alias("ts"),
        group(4).alias("method"),
        group(5).alias("url"),
        group(6).alias("protocol"),
        group(7).try_cast("int").alias("status"),
        F.when(group(8) != "-", group(8).try_cast("bigint")).alias("bytes"),
        group(9).alias("referer"),
        group(10).alias("agent"),
    )
    return parsed.where(F.col("ts").isNotNull() & F.col("status").isNotNull()).withColumn(
        "hour", F.hour("ts")
    )
