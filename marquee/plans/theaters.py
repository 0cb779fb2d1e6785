"""Theater operations reports over ``fact_theater_operations``.

Cities are cleaned on the theater dimension (once per theater, before the
broadcast), so the regular expression never runs per fact row.  Daily,
monthly and yearly aggregates are taken with map-side partial aggregation;
windows then run over at most one row per city or theater and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import (
    clean_name,
    count_text,
    growth_pct,
    mean_round,
    money_sum,
    money_text,
    pct,
    round_div,
    unscaled,
)
from marquee.operators.windows import moving_mean, rank_in_group, running_sum, top_n_per_group, with_neighbor
from marquee.sources.releases import publish_report
from marquee.sources.storage import materialize
from marquee.sources.warehouse import Warehouse


def _ops(wh: Warehouse, *fact_cols: str, with_null_city: bool = True, day=("full_date", "year"),
         extra: tuple = (), presum: bool = False, counted: tuple[str, ...] = ()) -> DataFrame:
    """Operations joined to theater (``city`` cleaned) and day; ``presum`` and
    ``counted`` as in :meth:`Warehouse.presummed`."""
    if not with_null_city:
        # Filter the dimension, so the null-city theaters never meet the facts.
        theater = wh.table("dim_theater").filter(F.col("location_city").isNotNull())
        theater = theater.select("theater_key", clean_name("location_city").alias("city"), *extra)
        f = wh.table("fact_theater_operations").select("theater_key", "time_key", *fact_cols)
        f = f.join(wh.days(*day), "time_key")
        if presum:
            f = wh.presummed(f, "dim_theater", fact_cols, counted)
        return f.join(wh.sized("dim_theater", theater), "theater_key")
    return wh.theater_facts(*fact_cols, theater=(clean_name("location_city").alias("city"), *extra), day=day,
                            presum=presum, counted=counted)


def _capacity_aggs(presummed: bool = False) -> list:
    """Sum and non-null count of capacity use (of pre-summed rows when
    ``presummed``)."""
    n = F.sum("capacity_pct_n") if presummed else F.count("capacity_pct")
    return [F.sum("capacity_pct").alias("cap_sum"), n.alias("cap_n")]


def _capacity_mean() -> "F.Column":
    return mean_round("cap_sum", "cap_n", scale=2).cast("double")


def city_month_moving_averages(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Monthly attendance and revenue per city with ``months``-month moving
    averages over the city's available months, and mean capacity use."""
    wh = Warehouse(spark, root)
    f = _ops(wh, "attendance", "revenue_est", "capacity_pct", with_null_city=False,
             day=(F.trunc("full_date", "MM").alias("month_start"),), presum=True, counted=("capacity_pct",))
    g = f.groupBy("month_start", "city").agg(
        F.sum("attendance").alias("attendance"), money_sum("revenue_est").alias("revenue"), *_capacity_aggs(True)
    )
    order = ["month_start"]
    return g.select(
        F.date_format("month_start", "yyyy-MM").alias("month"),
        "city",
        count_text("attendance").alias("monthly_attendance"),
        count_text(moving_mean("attendance", ["city"], order, months, scale=0), 2).alias("three_month_attendance_ma"),
        money_text("revenue").alias("monthly_revenue"),
        money_text(moving_mean("revenue", ["city"], order, months), 2).alias("three_month_revenue_ma"),
        _capacity_mean().alias("avg_capacity_pct"),
    )


def theater_year_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and attendance per theater name and city with running
    totals that restart each year; all cities of one name run together."""
    wh = Warehouse(spark, root)
    f = _ops(wh, "attendance", "revenue_est", extra=("theater_name",))
    g = f.groupBy("theater_name", "city", "year", "full_date").agg(
        money_sum("revenue_est").alias("revenue"), F.sum("attendance").alias("attendance")
    )
    by, order = ["theater_name", "year"], [F.col("full_date"), F.col("city").asc_nulls_first()]
    g = g.select("*", running_sum("revenue", by, order).alias("running_revenue"),
                 running_sum("attendance", by, order).alias("running_attendance"))
    return g.filter(F.col("running_revenue") > 0).select(
        "theater_name",
        "city",
        "year",
        F.date_format("full_date", "yyyy-MM-dd").alias("week_start_date"),
        money_text("revenue").alias("weekly_revenue"),
        money_text("running_revenue").alias("running_year_revenue"),
        count_text("attendance").alias("weekly_attendance"),
        count_text("running_attendance").alias("running_year_attendance"),
    )


def city_next_period_rise(spark: SparkSession, root: str, limit: int = 75) -> DataFrame:
    """City reporting days whose next reported day brings more attendance;
    the ``limit`` largest rises."""
    wh = Warehouse(spark, root)
    f = _ops(wh, "attendance", "capacity_pct", with_null_city=False, day=("full_date",))
    g = f.groupBy("city", "full_date").agg(F.sum("attendance").alias("attendance"), *_capacity_aggs())
    g = g.select("city", "full_date", "attendance", _capacity_mean().alias("capacity"))
    g = with_neighbor(g, ["city"], ["full_date"], {"next_attendance": "attendance", "next_capacity": "capacity"},
                      direction="lead")
    g = g.filter(F.col("next_attendance").isNotNull() & (F.col("next_attendance") > F.col("attendance")))
    g = g.select("*", growth_pct("next_attendance", "attendance", scale=0).alias("growth"))
    return (
        g.orderBy(F.col("growth").desc_nulls_last(), "city", "full_date")
        .limit(limit)
        .select(
            "city",
            F.date_format("full_date", "yyyy-MM-dd").alias("week_start_date"),
            count_text("attendance").alias("weekly_attendance"),
            F.col("capacity").alias("avg_capacity_pct"),
            count_text("next_attendance").alias("next_period_attendance"),
            F.col("next_capacity").alias("next_period_capacity_pct"),
            F.col("growth").alias("next_period_attendance_growth_pct"),
        )
    )


def theater_year_table(wh: Warehouse) -> DataFrame:
    """One row per (theater_name as stored, cleaned city or null, year):
    revenue and attendance sums and rounded mean capacity."""
    f = _ops(wh, "attendance", "revenue_est", "capacity_pct", extra=("theater_name",), day=("year",),
             presum=True, counted=("capacity_pct",))
    g = f.groupBy("theater_name", "city", "year").agg(
        money_sum("revenue_est").alias("annual_theater_revenue"),
        F.sum("attendance").alias("annual_attendance"),
        *_capacity_aggs(True),
    )
    return g.select("theater_name", "city", "year", "annual_theater_revenue", "annual_attendance",
                    _capacity_mean().alias("avg_capacity_pct"))


def theater_year_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The theater-year operations table read by the benchmark reports, written
    for reuse."""
    return publish_report(spark, root, "theater_year_metrics", lambda: theater_year_table(Warehouse(spark, root)))


def _benchmarks(ty: DataFrame) -> "Row":
    """Sums and counts of the non-null theater-year measures: one small
    aggregate, fetched as scalars so the filters below compare against
    literals instead of joining a one-row table onto every theater-year."""
    return ty.agg(
        F.count(F.lit(1)).alias("theater_years"),
        F.sum("annual_theater_revenue").cast("decimal(38,2)").alias("rev_sum"),
        F.count("annual_theater_revenue").alias("rev_n"),
        F.sum("annual_attendance").cast("decimal(38,0)").alias("att_sum"),
        F.count("annual_attendance").alias("att_n"),
    ).first()


def _at_or_above_means(b: "Row") -> "F.Column":
    # x >= sum / n  <=>  x * n >= sum  (n > 0): exact, no division.  With no
    # non-null values the sum is null and nothing passes.
    return (
        (F.col("annual_theater_revenue") * F.lit(b["rev_n"]) >= F.lit(b["rev_sum"]))
        & (F.col("annual_attendance") * F.lit(b["att_n"]) >= F.lit(b["att_sum"]))
    )


def _invalid() -> "F.Column":
    return (
        F.col("annual_theater_revenue").isNull()
        | F.col("annual_attendance").isNull()
        | F.col("avg_capacity_pct").isNull()
        | (F.col("annual_theater_revenue") <= 0)
        | (F.col("annual_attendance") <= 0)
    )


def theater_year_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Overall mean theater-year revenue and attendance, and how many
    theater-years reach both."""
    return benchmarks_of(materialize(theater_year_table(Warehouse(spark, root))))


def benchmarks_of(ty: DataFrame) -> DataFrame:
    """The benchmarks of a written theater-year table."""
    b = _benchmarks(ty)
    return ty.agg(F.count(F.when(_at_or_above_means(b), 1)).alias("above_both")).select(
        F.lit(b["theater_years"]).cast("long").alias("theater_years"),
        round_div(unscaled(F.lit(b["rev_sum"]).cast("decimal(38,2)"), 2), F.lit(b["rev_n"]) * F.lit(100), 6)
        .cast("double").alias("avg_revenue"),
        round_div(unscaled(F.lit(b["att_sum"]).cast("decimal(38,0)"), 0), F.lit(b["att_n"]), 6)
        .cast("double").alias("avg_attendance"),
        "above_both",
    )


def theater_invalid_records(spark: SparkSession, root: str) -> DataFrame:
    """Theater-years failing a validity rule, one flag per rule (a rule on a
    null value is false)."""
    return invalid_of(theater_year_table(Warehouse(spark, root)))


def invalid_of(ty: DataFrame) -> DataFrame:
    """Rows of a theater-year table that fail a rule."""
    rev, att = F.col("annual_theater_revenue"), F.col("annual_attendance")
    flags = ty.select(
        "theater_name",
        "city",
        "year",
        rev.isNull().alias("null_revenue"),
        att.isNull().alias("null_attendance"),
        F.col("avg_capacity_pct").isNull().alias("null_capacity"),
        F.coalesce(rev <= 0, F.lit(False)).alias("nonpositive_revenue"),
        F.coalesce(att <= 0, F.lit(False)).alias("nonpositive_attendance"),
    )
    rules = ["null_revenue", "null_attendance", "null_capacity", "nonpositive_revenue", "nonpositive_attendance"]
    any_rule = F.col(rules[0])
    for r in rules[1:]:
        any_rule = any_rule | F.col(r)
    return flags.filter(any_rule)


def balanced_theaters(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Theater-years at or above the overall mean in both revenue and
    attendance, invalid records removed, top ``n`` per year.

    The theater-year table is materialised once; the benchmark and the
    candidate sets read it.
    """
    return balanced_of(materialize(theater_year_table(Warehouse(spark, root))), n)


def balanced_of(ty: DataFrame, n: int = 20) -> DataFrame:
    """The balanced theaters of a written theater-year table.

    Because (theater_name, city, year) is unique in it, "(above revenue mean
    INTERSECT above attendance mean) EXCEPT invalid" is the single filter
    below, with no extra shuffles.
    """
    b = _benchmarks(ty)
    kept = ty.filter(_at_or_above_means(b) & ~_invalid())
    kept = kept.filter(F.col("city").isNotNull())
    ranked = top_n_per_group(
        kept, ["year"],
        [F.col("annual_theater_revenue").desc_nulls_first(), F.col("annual_attendance").desc_nulls_first()],
        n, rank_col="balanced_performance_rank", method="rank",
    )
    return ranked.select(
        "theater_name",
        "city",
        "year",
        money_text("annual_theater_revenue").alias("annual_theater_revenue"),
        count_text("annual_attendance").alias("annual_attendance"),
        "avg_capacity_pct",
        "balanced_performance_rank",
    )


def theater_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year revenue and attendance change of every theater against
    its previous year present; first years included with null growth."""
    wh = Warehouse(spark, root)
    f = wh.theater_facts("revenue_est", "attendance", theater=(), day=("year",), presum=True)
    g = f.groupBy("theater_key", "year").agg(
        money_sum("revenue_est").alias("revenue"), F.sum("attendance").alias("attendance")
    )
    g = with_neighbor(g, ["theater_key"], ["year"], {"prior_revenue": "revenue", "prior_attendance": "attendance"})
    return g.select(
        "theater_key", "year", "revenue", "attendance", "prior_revenue", "prior_attendance",
        growth_pct("revenue", "prior_revenue").alias("revenue_growth_pct"),
        growth_pct("attendance", "prior_attendance", scale=0).alias("attendance_growth_pct"),
    )


def _theater_days(wh: Warehouse) -> DataFrame:
    f = wh.theater_facts("attendance", theater=(), day=("full_date", "year"), presum=True)
    return f.groupBy("theater_key", "year", "full_date").agg(F.sum("attendance").alias("attendance"))


def theater_active_days(spark: SparkSession, root: str) -> DataFrame:
    """Days each theater reported, had an audience, or was closed, per year,
    and its mean attendance over active days."""
    d = _theater_days(Warehouse(spark, root))
    active = F.col("attendance") > 0
    g = d.groupBy("theater_key", "year").agg(
        F.count(F.lit(1)).alias("reporting_days"),
        F.count(F.when(active, 1)).alias("active_days"),
        F.count(F.when(F.col("attendance") == 0, 1)).alias("closed_days"),
        F.sum(F.when(active, F.col("attendance"))).alias("active_sum"),
    )
    return g.select("theater_key", "year", "reporting_days", "active_days", "closed_days",
                    mean_round("active_sum", "active_days", scale=0).alias("mean_daily_attendance"))


def _city_days(wh: Warehouse) -> DataFrame:
    f = _ops(wh, "attendance", with_null_city=False, day=("full_date", "year"))
    return f.groupBy("city", "year", "full_date").agg(F.sum("attendance").alias("attendance"))


def city_peak_day_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Busiest reporting day of each city per year (earliest on ties) and
    the number of days reported.  One aggregation: the peak is a max over
    (attendance, -day), so no window or second shuffle."""
    d = _city_days(Warehouse(spark, root))
    g = d.groupBy("city", "year").agg(
        F.max(F.when(F.col("attendance").isNotNull(),
                     F.struct("attendance", (-F.datediff("full_date", F.lit("1970-01-01"))).alias("neg_day")))
              ).alias("peak"),
        F.count(F.lit(1)).alias("days"),
    )
    g = g.filter(F.col("peak").isNotNull())
    return g.select("city", "year", F.date_add(F.lit("1970-01-01").cast("date"), -F.col("peak.neg_day"))
                    .alias("peak_date"), F.col("peak.attendance").alias("peak_attendance"), "days")


def weekday_attendance_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily attendance per city by ISO day of week (1 = Monday)."""
    d = _city_days(Warehouse(spark, root)).filter(F.col("attendance").isNotNull())
    weekday = ((F.dayofweek("full_date") + 5) % 7 + 1).alias("weekday")
    g = d.groupBy("city", weekday).agg(F.count(F.lit(1)).alias("days"), F.sum("attendance").alias("total"))
    return g.select("city", "weekday", "days", mean_round("total", "days", scale=0).alias("mean_attendance"))


def theater_chain_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue, attendance, theaters and cities per chain name, case
    and padding variants merged."""
    wh = Warehouse(spark, root)
    f = wh.theater_facts("revenue_est", "attendance",
                         theater=(clean_name("theater_name").alias("chain"), clean_name("location_city").alias("city")),
                         day=("year",))
    return f.groupBy("chain", "year").agg(
        F.countDistinct("theater_key").alias("theaters"),
        F.countDistinct("city").alias("cities"),
        money_sum("revenue_est").alias("revenue"),
        F.sum("attendance").alias("attendance"),
    )


def theater_top_days(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` best-attended days of every theater per year, ties kept."""
    d = _theater_days(Warehouse(spark, root)).filter(F.col("attendance").isNotNull())
    d = top_n_per_group(d, ["theater_key", "year"], [F.col("attendance").desc()], n, rank_col="day_rank")
    return d.select("theater_key", "year", "full_date", "attendance", "day_rank")


def monthly_city_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each city's share of all theater revenue per month (null city
    included as its own group)."""
    wh = Warehouse(spark, root)
    f = _ops(wh, "revenue_est", day=("full_date",))
    g = f.groupBy(F.trunc("full_date", "MM").alias("month_start"), "city").agg(
        money_sum("revenue_est").alias("revenue")
    )
    totals = g.groupBy("month_start").agg(F.sum("revenue").alias("month_total"))
    g = g.join(F.broadcast(totals), "month_start")
    return g.select("month_start", "city", "revenue", pct("revenue", "month_total").alias("share_pct"))


def theater_capacity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per theater and year: mean seat use and how often readings are
    missing, above 100 percent, or zero."""
    wh = Warehouse(spark, root)
    f = wh.table("fact_theater_operations").select("theater_key", "time_key", "capacity_pct").join(wh.days("year"), "time_key")
    c = F.col("capacity_pct")
    g = f.groupBy("theater_key", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        *_capacity_aggs(),
        F.count(F.when(c.isNull(), 1)).alias("missing_rows"),
        F.count(F.when(c > 100, 1)).alias("over_rows"),
        F.count(F.when(c == 0, 1)).alias("zero_rows"),
    ).join(wh.dim("dim_theater", "theater_key"), "theater_key")
    return g.select("theater_key", "year", "rows",
                    mean_round("cap_sum", "cap_n", scale=2).cast("decimal(7,2)").alias("mean_capacity_pct"),
                    "missing_rows", "over_rows", "zero_rows")


def theater_city_rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Each theater's revenue rank in its city per year and the places it
    moved since the prior calendar year."""
    wh = Warehouse(spark, root)
    f = _ops(wh, "revenue_est", with_null_city=False, day=("year",), presum=True)
    g = f.groupBy("theater_key", "city", "year").agg(money_sum("revenue_est").alias("revenue"))
    g = rank_in_group(g, ["city", "year"], "revenue", "revenue_rank", "rank", large=not wh.is_small("dim_theater"))
    w = Window.partitionBy("theater_key").orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("revenue_rank").over(w))
    g = g.select("*", prior.alias("prior_rank"))
    return g.select("theater_key", "city", "year", "revenue", "revenue_rank", "prior_rank",
                    (F.col("prior_rank") - F.col("revenue_rank")).alias("rank_change"))


def theater_anomaly_days(spark: SparkSession, root: str, factor: float = 4) -> DataFrame:
    """Theater days whose attendance is further than ``factor`` spreads from the
    theater's usual attendance on that day of the week.

    Usual is the median day, and the spread the median distance from it.  Spark
    finds exact medians by counting equal values.  Reports are summed to days
    first, so a group has one row for each such weekday of the calendar at most,
    however many reports a theater sends.
    """
    days = _theater_days(Warehouse(spark, root)).filter(F.col("attendance").isNotNull())
    same = Window.partitionBy("theater_key", F.dayofweek("full_date"))
    days = days.withColumn("usual", F.median("attendance").over(same))
    away = F.abs(F.col("attendance") - F.col("usual"))
    days = days.withColumn("away", away).withColumn("spread", F.median("away").over(same))
    return days.filter((F.col("spread") > 0) & (F.col("away") > factor * F.col("spread"))).select(
        "theater_key", "full_date", "attendance", "usual", "spread")


def premiere_venue_lift(spark: SparkSession, root: str, weeks: int = 2) -> DataFrame:
    """Mean attendance of a movie's premiere venue within ``weeks`` of its
    release against the venue's other reports.

    Reports are summed to running totals per venue and day.  A release needs two
    of them, the one before its weeks and the one at their end, so neither
    reports nor days are joined to movies.  Releases of one venue on one day
    share a row, which bounds a venue's rows by the calendar.
    """
    wh = Warehouse(spark, root)
    venue = F.nullif(F.lower(F.trim("theater_name")), F.lit("")).alias("venue")
    f = wh.theater_facts("attendance", theater=(venue,), day=("full_date",), presum=True, counted=("attendance",))
    daily = f.groupBy("venue", "full_date").agg(F.sum("attendance").alias("total"), F.sum("attendance_n").alias("n"))
    daily = daily.filter(F.col("venue").isNotNull() & (F.col("n") > 0))

    shown = wh.movie_facts(movie=None, market=(), day=("full_date",), presum=True)
    first = shown.groupBy("movie_key").agg(F.min("full_date").alias("release_date"))
    movies = materialize(first.join(wh.dim("dim_movie", "movie_key", venue), "movie_key").filter(F.col("venue").isNotNull()))
    releases = movies.select("venue", "release_date").distinct()
    ends = F.array(F.date_sub("release_date", 7 * weeks + 1), F.date_add("release_date", 7 * weeks))
    ends = releases.select("venue", "release_date", F.posexplode(ends).alias("end", "full_date"))

    # Days come before the ends of releases on the same day (null first).
    w = Window.partitionBy("venue")
    so_far = w.orderBy("full_date", F.col("end").asc_nulls_first(), "release_date").rowsBetween(Window.unboundedPreceding, 0)
    lined = daily.unionByName(ends, allowMissingColumns=True).select(
        "venue", "release_date", "end",
        *(F.coalesce(F.sum(c).over(by), F.lit(0)).alias(name) for c, by, name in
          (("total", so_far, "sum"), ("n", so_far, "count"), ("total", w, "all_sum"), ("n", w, "all_count"))))
    sign = F.when(F.col("end") == 1, 1).otherwise(-1)
    near = lined.filter(F.col("end").isNotNull() & (F.col("all_count") > 0)).groupBy("venue", "release_date").agg(
        F.sum(sign * F.col("sum")).alias("near_sum"), F.sum(sign * F.col("count")).alias("near_reports"),
        F.first("all_sum").alias("all_sum"), F.first("all_count").alias("all_count"))
    near = near.select("*", (F.col("all_sum") - F.col("near_sum")).alias("other_sum"),
                       (F.col("all_count") - F.col("near_reports")).alias("others"))
    a, n, b, m = (unscaled(c, 0) for c in ("near_sum", "near_reports", "other_sum", "others"))
    return movies.join(near, ["venue", "release_date"]).select(
        "movie_key", "venue", "release_date", "near_reports",
        mean_round("near_sum", "near_reports", scale=0).cast("double").alias("near_attendance"),
        mean_round("other_sum", "others", scale=0).cast("double").alias("usual_attendance"),
        F.when((F.col("near_reports") > 0) & (F.col("others") > 0), round_div(a * m - b * n, b * n, 2, mult=100))
        .cast("double").alias("lift_pct"))


def _showings(wh: Warehouse) -> DataFrame:
    """Each showing in its last version; nulls are lowest in the order of structs."""
    version = F.struct("loaded_at", "admissions", "theater_key", "movie_key", "time_key")
    return wh.table("fact_screenings").groupBy("screening_key").agg(F.max(version).alias("last")).select("last.*")


def theater_movie_screen_share(spark: SparkSession, root: str) -> DataFrame:
    """Each movie's share of a theater's showings and admissions per year.

    A showing reported several times counts once, in its last version, before
    any join.  The latest version is a maximum, which Spark combines in each task
    before the shuffle.
    """
    wh = Warehouse(spark, root)
    g = _showings(wh).join(wh.days("year"), "time_key").groupBy("theater_key", "year", "movie_key").agg(
        F.count("*").alias("showings"), F.sum("admissions").alias("admissions"))
    g = g.join(wh.dim("dim_theater", "theater_key"), "theater_key").join(wh.dim("dim_movie", "movie_key"), "movie_key")
    whole = Window.partitionBy("theater_key", "year")
    return g.select(
        "theater_key", "year", "movie_key", "showings", "admissions",
        pct("showings", F.sum("showings").over(whole), scale=0).alias("screen_share_pct"),
        pct("admissions", F.sum("admissions").over(whole), scale=0).alias("admission_share_pct"))


def theater_underreported_days(spark: SparkSession, root: str) -> DataFrame:
    """Theater days on which more people were counted at the doors than the
    theater reported, or none were reported."""
    wh = Warehouse(spark, root)
    day = ["theater_key", "full_date"]
    doors = _showings(wh).join(wh.days("full_date"), "time_key").groupBy(*day).agg(F.sum("admissions").alias("door_admissions"))
    doors = doors.filter("door_admissions > 0").join(wh.dim("dim_theater", "theater_key"), "theater_key")
    ops = wh.table("fact_theater_operations").select("theater_key", "time_key", "attendance").join(wh.days("full_date"), "time_key")
    reported = ops.groupBy(*day).agg(F.sum("attendance").alias("reported_attendance"))
    missing = F.col("door_admissions") - F.coalesce("reported_attendance", F.lit(0))
    return doors.join(reported, day, "left").filter(
        F.col("reported_attendance").isNull() | (F.col("reported_attendance") < F.col("door_admissions"))).select(
        *day, "door_admissions", "reported_attendance", missing.alias("missing"))


def theater_overbooking_days(spark: SparkSession, root: str) -> DataFrame:
    """Days per theater and month with readings above 100 percent, and whether
    more people came than the theater has seats or the sensor was wrong."""
    wh = Warehouse(spark, root)
    f = wh.table("fact_theater_operations").filter("capacity_pct > 100").select("theater_key", "time_key", "capacity_pct", "attendance")
    # The highest and lowest attendance of a day tell whether any was above or within the seats.
    days = f.join(wh.days("full_date"), "time_key").groupBy("theater_key", "full_date").agg(
        F.max("capacity_pct").alias("capacity"), F.max("attendance").alias("most"), F.min("attendance").alias("least"))
    days = days.join(wh.dim("dim_theater", "theater_key"), "theater_key").join(
        wh.dim("dim_theater_seating", "theater_key", "daily_seats"), "theater_key", "left")
    over, within = (F.coalesce(x, F.lit(False)) for x in (F.col("most") > F.col("daily_seats"), F.col("least") <= F.col("daily_seats")))
    return days.groupBy("theater_key", F.trunc("full_date", "MM").alias("month_start")).agg(
        F.count("*").alias("over_days"), F.count_if(over).alias("overbooked_days"),
        F.count_if(~over & within).alias("sensor_fault_days"), F.count_if(~over & ~within).alias("unclear_days"),
        F.max("capacity").alias("max_capacity_pct"))


def city_seat_use(spark: SparkSession, root: str) -> DataFrame:
    """Seats offered and sold and revenue per seat of each city and year, large
    venues weighing more.  A theater's reports are summed before its seats are
    looked up."""
    wh = Warehouse(spark, root)
    f = wh.table("fact_theater_operations").filter("capacity_pct is not null and revenue_est is not null")
    f = f.select("theater_key", "time_key", "capacity_pct", "revenue_est").join(wh.days("year"), "time_key")
    g = f.groupBy("theater_key", "year").agg(F.count("*").alias("reports"), F.sum("capacity_pct").alias("capacity"),
                                             F.sum("revenue_est").alias("revenue"))
    city = wh.table("dim_theater").filter(F.col("location_city").isNotNull()).select(
        "theater_key", clean_name("location_city").alias("city"))
    seats = wh.table("dim_theater_seating").filter("daily_seats > 0").select("theater_key", "daily_seats")
    g = g.join(wh.sized("dim_theater", city), "theater_key").join(wh.sized("dim_theater_seating", seats), "theater_key")
    # Percent with two decimals times seats: 10,000 of these are one seat.
    sold = unscaled("capacity", 2) * F.col("daily_seats")
    g = g.groupBy("city", "year").agg(
        F.count("*").alias("theaters"), F.sum(F.col("reports") * F.col("daily_seats")).alias("seats_offered"),
        F.sum(sold).cast("decimal(38,0)").alias("sold"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    offered = unscaled("seats_offered", 0)
    return g.select(
        "city", "year", "theaters", "seats_offered", round_div(F.col("sold"), F.lit(10_000), 2).alias("seats_sold"),
        round_div(F.col("sold"), offered * 100, 2).cast("double").alias("seat_use_pct"),
        round_div(unscaled("revenue", 2), offered * 100, 2).cast("double").alias("revenue_per_seat"))
