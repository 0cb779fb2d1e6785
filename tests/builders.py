"""Tiny warehouses written by the tests themselves."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from marquee.sources.warehouse import SCHEMAS, TABLES, table_path


def day_key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def calendar(start: dt.date, end: dt.date) -> list[tuple]:
    rows, d = [], start
    while d <= end:
        rows.append((day_key(d), d, d.day, d.month, d.strftime("%B"), (d.month - 1) // 3 + 1, d.year,
                     d.year // 10 * 10))
        d += dt.timedelta(days=1)
    return rows


def write_warehouse(spark, tables: dict[str, list[tuple]], root: str | None = None) -> str:
    """Write each table (rows in declared column order; missing tables are
    empty, dim_time defaults to 2016-2026) and return the folder."""
    root = root or tempfile.mkdtemp(prefix="marquee-wh-")
    tables = dict(tables)
    tables.setdefault("dim_time", calendar(dt.date(2016, 1, 1), dt.date(2026, 12, 31)))
    for name in {*TABLES, *tables}:
        spark.createDataFrame(tables.get(name, []), SCHEMAS[name]).coalesce(1).write.parquet(table_path(root, name))
    return root


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def exists(root: str, name: str) -> bool:
    return os.path.exists(table_path(root, name))
