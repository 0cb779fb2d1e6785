"""Window-based analytic operators: top-N per group, previous/next period,
moving means, running totals and shares of a total.

All of them run on *aggregated* rows (one per group and period), so a window
partition is small even when a key is hot in the facts.  Ranks of all members of
a group that grows with the data can be taken without sorting it in one task
(:func:`rank_in_group`).  Frames count rows, not calendar steps: a missing year or month is
skipped, never filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import mean_round
from marquee.sources.storage import materialize

_RANKERS = {"dense_rank": F.dense_rank, "rank": F.rank, "row_number": F.row_number}


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", method: str = "dense_rank") -> DataFrame:
    """Keep rows ranked ``<= n`` within ``by``; ties share a rank.

    A rank filter directly on one window lets Spark insert a
    ``WindowGroupLimit`` before and after the shuffle, so only candidate rows
    travel.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, _RANKERS[method]().over(w)).filter(F.col(rank_col) <= n)


def rank_in_group(df: DataFrame, by: Sequence[str], value: str, rank_col: str, method: str = "dense_rank",
                  large: bool = False) -> DataFrame:
    """Add each row's rank in its group by ``value``, largest first and nulls
    last.  ``large`` is for groups that are too big to sort in one task; the ranks
    are the same."""
    order = F.col(value).desc_nulls_last()
    if not large:
        return df.withColumn(rank_col, _RANKERS[method]().over(Window.partitionBy(*by).orderBy(order)))
    return _rank_by_counts(df, by, value, order, rank_col, method)


def _rank_by_counts(df: DataFrame, by: Sequence[str], value: str, order: Column, rank_col: str, method: str) -> DataFrame:
    """Ranks from the number of rows (or of values) that come before a value.

    The distinct values are range-partitioned in the order of the ranks, so a
    large group is spread over many slices.  Each slice counts for itself, and
    what the slices before it hold is added from one total for each slice and
    group.  The ranks then go back to the rows by value.
    """
    rows = F.count(F.lit(1))
    values = df.groupBy(*by, value).agg((rows if method == "rank" else F.least(rows, F.lit(1))).alias("_n"))
    # Written, since rows keep their slice only then.
    values = materialize(values.repartitionByRange(*by, order).withColumn("_slice", F.spark_partition_id()))
    inside = Window.partitionBy("_slice", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    totals = values.groupBy("_slice", *by).agg(F.sum("_n").alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_slice", *by, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = values.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    ranked = _join_with_nulls(ranked, totals, ["_slice", *by])
    ranked = ranked.select(*by, value, (F.col("_before") + F.col("_inside") + 1).cast("int").alias(rank_col))
    return _join_with_nulls(df, ranked, [*by, value])


def _join_with_nulls(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join in which null equals null."""
    renamed = right.select(*(F.col(c).alias(f"_right_{c}" if c in on else c) for c in right.columns))
    same = F.lit(True)
    for c in on:
        same = same & F.col(c).eqNullSafe(F.col(f"_right_{c}"))
    return left.join(renamed, same).drop(*(f"_right_{c}" for c in on))


def with_neighbor(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], cols: dict[str, str],
                  direction: str = "lag") -> DataFrame:
    """Add the previous (``lag``) or next (``lead``) available row's values:
    ``cols`` maps new column -> source column."""
    w = Window.partitionBy(*by).orderBy(*order)
    fn = F.lag if direction == "lag" else F.lead
    return df.select("*", *[fn(src, 1).over(w).alias(new) for new, src in cols.items()])


def moving_mean(value: str, by: Sequence[str], order: Sequence[Column | str], rows: int,
                scale: int = 2, digits: int = 2) -> Column:
    """Mean of the non-null values of this row and ``rows - 1`` preceding
    rows (fewer at the start), exact and rounded half away from zero."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(-(rows - 1), 0)
    return mean_round(F.sum(value).over(w), F.count(value).over(w), scale=scale, digits=digits)


def running_sum(value: str, by: Sequence[str], order: Sequence[Column | str]) -> Column:
    """Sum of ``value`` over all rows up to and including this one."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(value).over(w)


def partition_total(value: str, by: Sequence[str]) -> Column:
    """Sum of ``value`` over the whole partition ``by``."""
    return F.sum(value).over(Window.partitionBy(*by))
