"""Column expressions shared by every report.

All helpers build native Spark expressions (no Python UDFs), so they stay
inside whole-stage code generation and run on the executors.

Numeric rules
-------------
Ratios, percentages and means are computed *exactly* on unscaled integers
(cents for money, units for counts) and rounded half away from zero.  Spark's
decimal division keeps only six fractional digits once precision runs out, and
doubles drift, so neither is used for a value that is rounded for display.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of Unicode letters/digits, or a run of anything else.
_WORD_OR_GAP = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"

MONEY = "decimal(38,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --------------------------------------------------------------------------- text


def word_cap(col: Column | str) -> Column:
    """Lower-case, then upper-case every character that starts the string or
    follows a character that is not a Unicode letter or digit.

    ``"o'darrow's SKY-high 3rd_act"`` becomes ``"O'Darrow'S Sky-High 3rd_Act"``.
    Spark's own ``initcap`` only splits on white space, so it would leave
    ``Sky-high``.  Null stays null; an empty string stays empty.
    """
    parts = F.regexp_extract_all(F.lower(_c(col)), F.lit(_WORD_OR_GAP), 1)
    return F.array_join(
        F.transform(parts, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))),
        "",
    )


def clean_name(col: Column | str) -> Column:
    """Trim spaces (only spaces; tabs stay) and word-capitalise: the grouping
    form of titles, cities, chains."""
    return word_cap(F.trim(_c(col)))


def blank_to(col: Column | str, default: str) -> Column:
    """Trimmed value, or ``default`` when it is null or empty after trimming."""
    return F.coalesce(F.nullif(F.trim(_c(col)), F.lit("")), F.lit(default))


# ---------------------------------------------------------------------- numbers


def unscaled(col: Column | str, scale: int) -> Column:
    """Exact integer ``col * 10**scale`` as decimal(38,0) (cents for scale 2)."""
    c = _c(col)
    if scale:
        c = c * F.lit(10**scale)
    return c.cast("decimal(38,0)")


def round_div(num: Column, den: Column, digits: int, mult: int = 1) -> Column:
    """``num / den * mult`` rounded half away from zero to ``digits`` places,
    exactly, as decimal(38, digits) (digits <= 6).  ``num`` and ``den`` must be exact
    integers (see :func:`unscaled`).  Null when ``den`` is 0 or null.
    """
    den = F.nullif(den, F.lit(0))
    a = F.abs(num)
    b = F.abs(den)
    top = a * F.lit(2 * mult * 10**digits) + b
    bottom = b * F.lit(2)
    q = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    negative = (num < 0) != (den < 0)
    r = F.when(negative, -q).otherwise(q)
    if digits:
        return (r / F.lit(10**digits)).cast(f"decimal(38,{digits})")
    return r


def pct(num: Column | str, den: Column | str, scale: int = 2, digits: int = 2) -> Column:
    """Percent ``num / den * 100`` of two values with ``scale`` decimals,
    rounded half away from zero to ``digits`` places, as double."""
    return round_div(unscaled(num, scale), unscaled(den, scale), digits, mult=100).cast("double")


def growth_pct(cur: Column | str, prior: Column | str, scale: int = 2, digits: int = 2) -> Column:
    """``(cur - prior) / prior * 100`` exactly, rounded; null when prior is 0
    or null."""
    c, p = _c(cur), _c(prior)
    return round_div(unscaled(c, scale) - unscaled(p, scale), unscaled(p, scale), digits, mult=100).cast("double")


def mean_round(total: Column | str, count: Column | str, scale: int = 2, digits: int = 2) -> Column:
    """Exact mean ``total / count`` rounded half away from zero, as
    decimal(38, digits); ``total`` carries ``scale`` decimals."""
    den = _c(count).cast("decimal(38,0)")
    if scale:
        den = den * F.lit(10**scale)
    return round_div(unscaled(total, scale), den, digits)


def money_sum(col: Column | str) -> Column:
    """Sum of a money column, nulls skipped, as decimal(38,2)."""
    return F.sum(_c(col)).cast(MONEY)


# ------------------------------------------------------------------ report text


def money_text(col: Column | str, digits: int = 0) -> Column:
    """``'$'`` + comma-grouped value rounded half away from zero to ``digits``
    places: ``$1,234``, ``$-1,235``, ``$12.50``.  Null stays null."""
    v = F.round(_c(col).cast("decimal(38,6)"), digits)
    return F.concat(F.lit("$"), F.format_number(v, digits))


def count_text(col: Column | str, digits: int = 0) -> Column:
    """Comma-grouped number rounded half away from zero: ``1,234``."""
    v = F.round(_c(col).cast("decimal(38,6)"), digits)
    return F.format_number(v, digits)


def quarter_text(date_col: Column | str) -> Column:
    """``'2024-Q2'`` for any day of that quarter."""
    d = _c(date_col)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))
