"""Column expressions shared by the corpus operators.

A word is a longest run of characters other than ASCII white space.  A null
text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_of(col: str | Column) -> Column:
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def words(col: str | Column) -> Column:
    return F.regexp_extract_all(text_of(col), F.lit(WORD), F.lit(0))


def word_count(col: str | Column) -> Column:
    return F.regexp_count(text_of(col), F.lit(WORD)).cast("long")


def spread_key(*cols: str | Column, bits: int = 62) -> Column:
    """A non-negative, evenly spread hash of the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - bits)
