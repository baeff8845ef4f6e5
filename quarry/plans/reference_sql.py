"""Reference SQL (DuckDB dialect) stating what a job returns, over the raw tables as views.

One file per job in the ``sql/`` folder beside the job's code (batch plans and streaming
jobs), named after the job. The test suite runs each file in DuckDB and compares its rows
with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
STREAM_SQL_DIR = Path(__file__).parent.parent / "streaming" / "sql"


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in (SQL_DIR, STREAM_SQL_DIR) for p in folder.glob("*.sql")}


def names() -> list[str]:
    return sorted(_files())


def reference_sql(name: str) -> str:
    return _files()[name].read_text()
