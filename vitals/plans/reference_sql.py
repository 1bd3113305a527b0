"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named like the tables.

Used to check the Spark jobs against an independent formulation.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def over_daily(name: str) -> str:
    """A statement written over a view named ``daily``, with the daily table inlined."""
    body = "\n".join(line for line in load(name).splitlines() if not line.startswith("--"))
    if body.lstrip().startswith("WITH"):
        return f"WITH daily AS (\n{load('daily_table')}\n),{body.lstrip()[len('WITH'):]}"
    return f"WITH daily AS (\n{load('daily_table')}\n)\n{body}"


def weekly_report_sql() -> str:
    """The weekly rollup over the daily table, as one statement."""
    body = "\n".join(line for line in load("weekly_rollup").splitlines() if not line.startswith("--"))
    assert body.lstrip().startswith("WITH")
    rest = body.lstrip()[len("WITH"):]
    return f"WITH daily AS (\n{load('daily_table')}\n),{rest}"
