"""DuckDB SQL that states what each report returns, used to test the jobs.

``star_views.sql`` derives the cleaned tables, facts and dimensions from the
raw tables as a WITH list; every other file in the folder is the body of one
report, named after it. :func:`duckdb_sql` joins the two into one statement
over views named like the raw tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX = "star_views"


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PREFIX)


def duckdb_sql(name: str) -> str:
    prefix = (SQL_DIR / f"{PREFIX}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{prefix}\n{body}"
