"""Area demand: market box office and theater operations combined per area.

A market name and a cleaned theater city are the same area only when they
are spelled identically; market names are used as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import clean_name, count_text, money_sum, money_text
from marquee.operators.windows import top_n_per_group
from marquee.sources.releases import publish_report
from marquee.sources.storage import materialize
from marquee.sources.warehouse import Warehouse

MOVIE_SOURCE = "movie_market_revenue"
THEATER_SOURCE = "theater_operation_revenue"


def area_source_table(wh: Warehouse) -> DataFrame:
    """One row per (source_type, area_name, year) with revenue and audience
    sums; the two sources are aggregated separately and stacked."""
    movies = (
        wh.movie_facts("box_office_rev", "tickets_sold", movie=None, market=("market_name",), day=("year",))
        .groupBy(F.col("market_name").alias("area_name"), "year")
        .agg(money_sum("box_office_rev").alias("revenue_amount"), F.sum("tickets_sold").alias("audience_count"))
        .select(F.lit(MOVIE_SOURCE).alias("source_type"), "area_name", "year", "revenue_amount", "audience_count")
    )
    theater = wh.table("dim_theater").filter(F.col("location_city").isNotNull())
    theater = wh.sized("dim_theater", theater.select("theater_key", clean_name("location_city").alias("area_name")))
    ops = wh.table("fact_theater_operations").select("theater_key", "time_key", "revenue_est", "attendance")
    ops = wh.presummed(ops.join(wh.days("year"), "time_key"), "dim_theater", ("revenue_est", "attendance"))
    ops = (
        ops.join(theater, "theater_key")
        .groupBy("area_name", "year")
        .agg(money_sum("revenue_est").alias("revenue_amount"), F.sum("attendance").alias("audience_count"))
        .select(F.lit(THEATER_SOURCE).alias("source_type"), "area_name", "year", "revenue_amount", "audience_count")
    )
    return movies.unionByName(ops)


def area_source_signal(spark: SparkSession, root: str) -> DataFrame:
    """The per-source area-year table that the area reports combine, written
    for reuse."""
    return publish_report(spark, root, "area_source_signal", lambda: area_source_table(Warehouse(spark, root)))


def _combined(src: DataFrame) -> DataFrame:
    return src.groupBy("area_name", "year").agg(
        F.countDistinct("source_type").alias("number_of_sources"),
        F.sum("revenue_amount").cast("decimal(38,2)").alias("combined_revenue"),
        F.sum("audience_count").alias("combined_audience"),
        F.sum(F.when(F.col("source_type") == MOVIE_SOURCE, F.col("revenue_amount"))).cast("decimal(38,2)")
        .alias("market_revenue"),
        F.sum(F.when(F.col("source_type") == THEATER_SOURCE, F.col("revenue_amount"))).cast("decimal(38,2)")
        .alias("theater_revenue"),
    )


def area_demand_signal(spark: SparkSession, root: str, n: int = 10, min_sources: int = 1) -> DataFrame:
    """The ``n`` areas with the highest combined revenue each year (rank with
    gaps, null revenue first), from the materialised per-source table."""
    return demand_of(materialize(area_source_table(Warehouse(spark, root))), n, min_sources)


def demand_of(src: DataFrame, n: int = 10, min_sources: int = 1) -> DataFrame:
    """The area demand signal of a written per-source table."""
    g = _combined(src).filter(F.col("number_of_sources") >= min_sources)
    g = top_n_per_group(g, ["year"], [F.col("combined_revenue").desc_nulls_first()], n,
                        rank_col="area_revenue_rank", method="rank")
    return g.select(
        "area_name",
        "year",
        "number_of_sources",
        money_text("combined_revenue").alias("combined_revenue"),
        count_text("combined_audience").alias("combined_audience"),
        "area_revenue_rank",
    )


def confirmed_area_demand(spark: SparkSession, root: str) -> DataFrame:
    """Area-years seen by both sources, ranked by combined revenue."""
    src = area_source_table(Warehouse(spark, root))
    g = _combined(src).filter(F.col("number_of_sources") == 2)
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("combined_revenue").desc_nulls_first()))
    return g.select("area_name", "year", "market_revenue", "theater_revenue", "combined_revenue",
                    "combined_audience", rank.alias("area_revenue_rank"))


def market_city_name_match(spark: SparkSession, root: str) -> DataFrame:
    """Which market names meet a cleaned theater city exactly, and which only
    after ignoring case and padding, with the number of such theaters."""
    wh = Warehouse(spark, root)
    cities = (
        wh.table("dim_theater").filter(F.col("location_city").isNotNull())
        .select(clean_name("location_city").alias("city"))
        .groupBy("city").agg(F.count(F.lit(1)).alias("theaters"))
    )
    exact = cities.select(F.col("city").alias("market_name"), F.lit(True).alias("exact_match"))
    loose = cities.groupBy(F.lower("city").alias("loose")).agg(F.sum("theaters").alias("city_theaters"))
    m = wh.table("dim_market").select("market_key", "market_name")
    return (
        m.join(exact, "market_name", "left")
        .join(loose, F.lower(F.trim(m["market_name"])) == loose["loose"], "left")
        .select(
            "market_key",
            "market_name",
            F.coalesce("exact_match", F.lit(False)).alias("exact_match"),
            F.col("loose").isNotNull().alias("loose_match"),
            F.coalesce("city_theaters", F.lit(0)).cast("long").alias("city_theaters"),
        )
    )
