"""Ready-made warehouse reports and jobs, each a function ``(spark, root)``
returning a DataFrame over the tables under ``root``."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """Plain-SQL statement of what report ``name`` returns, for testing the
    Spark plan against an independent engine; None when there is none."""
    p = SQL_DIR / f"{name}.sql"
    return p.read_text() if p.exists() else None


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
