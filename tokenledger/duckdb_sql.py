"""DuckDB statements of what each batch query returns.

Each ``operators/sql/<query>.sql`` file states one job's result in plain SQL over
the source tables (registered as views under their table names).  They are
independent checks of the Spark jobs: the tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "operators" / "sql"


def sql_names() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """The DuckDB statement for one query."""
    return (SQL_DIR / f"{name}.sql").read_text()
