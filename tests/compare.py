"""Compare a Spark result with an independent DuckDB query over the same
Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from marquee.sources.warehouse import SCHEMAS, table_path


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SCHEMAS:
        if os.path.exists(table_path(root, t)):
            con.sql(f"create view {t} as select * from read_parquet('{table_path(root, t)}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b) -> bool:
    if isinstance(a, Decimal) and isinstance(b, Decimal):
        return a == b
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, columns: list[str], oracle: tuple[list[str], list[tuple]], ordered: bool = False):
    ocols, orows = oracle
    assert [c.lower() for c in ocols] == [c.lower() for c in columns], (ocols, columns)
    got = [tuple(r) for r in spark_rows]
    assert len(got) == len(orows), f"{len(got)} rows from Spark, {len(orows)} from the oracle"

    def key(row):
        return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)

    if not ordered:
        got, orows = sorted(got, key=key), sorted(orows, key=key)
    for i, (g, o) in enumerate(zip(got, orows)):
        assert all(_close(a, b) for a, b in zip(g, o)), f"row {i}: spark {g} != oracle {o}"
