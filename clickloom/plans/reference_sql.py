"""DuckDB SQL that states what some jobs return, used to test the Spark jobs.

Each job's SQL is its own file in ``plans/sql`` named after the job.  The SQL
reads the input tables as views named after the tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
