"""Q&A-site XML dump lines (``<row .../>``, attributes in any order) to typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_LINE = r"^\s*<row "


def attribute(line: Column, name: str) -> Column:
    """Value of attribute ``name`` (whole name, any position), NULL when absent."""
    value = F.regexp_extract(line, r'\s' + name + r'="([^"]*)"', 1)
    present = line.rlike(r'\s' + name + r'="')
    return F.when(present, value)


def _int(line: Column, name: str, kind: str = "int") -> Column:
    return attribute(line, name).try_cast("bigint").try_cast(kind)


def _time(line: Column, name: str) -> Column:
    return attribute(line, name).try_cast("timestamp")


def decode_entities(text: Column) -> Column:
    """Decodes ``&lt; &gt; &quot;`` and then ``&amp;``, so ``&amp;lt;`` stays ``&lt;``."""
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"')):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def _rows(lines: DataFrame, prefix: str, file_col: str, line_col: str) -> DataFrame:
    return lines.where(F.col(file_col).startswith(prefix) & F.col(line_col).rlike(ROW_LINE))


def parse_posts(lines: DataFrame, file_col: str = "file", line_col: str = "line",
                prefix: str = "posts") -> DataFrame:
    """Post rows with ``tags`` as an array in written order and ``year``/``month`` keys."""
    line = F.col(line_col)
    tags = attribute(line, "Tags")
    created = _time(line, "CreationDate")
    return _rows(lines, prefix, file_col, line_col).select(
        _int(line, "Id", "bigint").alias("id"),
        _int(line, "PostTypeId").alias("post_type_id"),
        created.alias("creation_time"),
        _int(line, "Score").alias("score"),
        F.when(tags.isNotNull(), F.regexp_extract_all(tags, F.lit("&lt;(.*?)&gt;"), 1)).alias("tags"),
        _int(line, "OwnerUserId", "bigint").alias("owner_user_id"),
        _int(line, "ParentId", "bigint").alias("parent_id"),
        _int(line, "FavoriteCount").alias("favorite_count"),
        F.year(created).alias("year"),
        F.date_format(created, "yyyy-MM").alias("month"),
    )


def parse_users(lines: DataFrame, file_col: str = "file", line_col: str = "line",
                prefix: str = "users") -> DataFrame:
    """User rows; the display name has its XML entities decoded."""
    line = F.col(line_col)
    return _rows(lines, prefix, file_col, line_col).select(
        _int(line, "Id", "bigint").alias("id"),
        _int(line, "Reputation").alias("reputation"),
        _time(line, "CreationDate").alias("creation_time"),
        decode_entities(attribute(line, "DisplayName")).alias("display_name"),
        attribute(line, "Location").alias("location"),
        _int(line, "Age").alias("age"),
    )
