"""Join helpers: broadcast only what is proven small, and fan-out arithmetic
that replaces a self-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The row count is checked first (a metadata-only job for a plain Parquet
    table).  Larger inputs are returned unmarked, so Spark plans a shuffle
    join and adaptive execution can still split skewed keys or switch to a
    broadcast at run time once the real size is known.
    """
    small = df.count() <= max_rows
    return (F.broadcast(df) if small else df), small


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str | list[str]]]) -> DataFrame:
    """Inner-join a fact to each ``(dimension, key)`` in turn; rows whose key
    has no dimension row drop out."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def self_join_multiplier(keys: list[str]) -> Column:
    """Number of rows sharing this row's ``keys``.

    Summing ``x * n`` equals summing ``x`` over a self-join of the table on
    ``keys`` (each of n rows meets n partners) without materialising the
    n-squared pairs.
    """
    return F.count(F.lit(1)).over(Window.partitionBy(*keys))
