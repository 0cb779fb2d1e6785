"""How markets differ: seasons, prices, regions and what drives their growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import blank_to, clean_name, mean_round, money_sum, round_div, unscaled
from marquee.sources.releases import publish_report
from marquee.sources.warehouse import Warehouse


def market_seasonality_index(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue of a market in percent of its mean month that year."""
    wh = Warehouse(spark, root)
    f = wh.movie_facts("box_office_rev", movie=None, market=(), day=("year", "month"))
    g = f.groupBy("market_key", "year", "month").agg(money_sum("box_office_rev").alias("revenue"))
    w = Window.partitionBy("market_key", "year")  # twelve months at most
    g = g.select("*", F.sum("revenue").over(w).cast("decimal(38,2)").alias("total"), F.count("revenue").over(w).alias("n"))
    index = round_div(unscaled("revenue", 2) * F.col("n"), unscaled("total", 2), 2, mult=100)
    return g.select("market_key", "year", "month", "revenue", mean_round("total", "n").alias("month_mean"),
                    F.when(F.col("total") > 0, index).cast("double").alias("seasonality_index"))


def market_price_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Price elasticity of each market: the slope of a line through its months,
    of the logarithm of tickets on that of the mean price."""
    wh = Warehouse(spark, root)
    f = wh.movie_facts("box_office_rev", "tickets_sold", movie=None, market=(), day=("year", "month"))
    f = f.filter(F.col("box_office_rev").isNotNull() & F.col("tickets_sold").isNotNull())
    g = f.groupBy("market_key", "year", "month").agg(F.sum("box_office_rev").alias("revenue"), F.sum("tickets_sold").alias("tickets"))
    g = g.filter((F.col("revenue") > 0) & (F.col("tickets") > 0))
    # From cents, so that equal prices are equal numbers.
    g = g.select("market_key", "tickets", (unscaled("revenue", 2).cast("double") / F.col("tickets")).alias("price"))
    slope = F.regr_slope(F.log("tickets"), F.log("price"))
    return g.groupBy("market_key").agg(
        F.count("*").alias("months"),
        F.when((F.count("*") >= 3) & (F.max("price") > F.min("price")), slope).alias("elasticity"))


def region_demand_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and tickets per inhabitant of each region and year."""
    wh = Warehouse(spark, root)
    region = clean_name(blank_to("region_name", "Unknown")).alias("region")
    markets = wh.table("dim_market_profile").filter("population > 0").select("market_key", "population", region)
    markets = markets.join(wh.dim("dim_market", "market_key"), "market_key")
    regions = markets.groupBy("region").agg(F.count("*").alias("markets"), F.sum("population").alias("population"))
    f = wh.movie_facts("box_office_rev", "tickets_sold", movie=None, market=None, day=("year",))
    g = f.join(F.broadcast(markets.drop("population")), "market_key").groupBy("region", "year").agg(
        money_sum("box_office_rev").alias("revenue"), F.sum("tickets_sold").alias("tickets"))
    people = unscaled("population", 0)
    return g.join(F.broadcast(regions), "region").select(
        "region", "year", "markets", "population", "revenue", "tickets",
        round_div(unscaled("revenue", 2), people * 100, 4).cast("double").alias("revenue_per_capita"),
        round_div(unscaled("tickets", 0), people, 4, mult=1000).cast("double").alias("tickets_per_1000"))


def box_office_cube(spark: SparkSession, root: str) -> DataFrame:
    """Box office by every mix of year, region, content type and rating with all
    subtotals, written for dashboards.  Attributes that a row sums over are null."""
    return publish_report(spark, root, "box_office_cube", lambda: cube_rows(Warehouse(spark, root)))


def _marked(rows: DataFrame, key: str, first: str, second: str) -> DataFrame:
    """Distinct rows of a key and two attributes with ``<first>_marks``: whether a row
    is the one that counts for its key when both attributes, the first, the second
    or none of them are told apart."""
    def counts(*kept: str) -> F.Column:
        return (F.row_number().over(Window.partitionBy(key, *kept).orderBy(first, second)) == 1).cast("long")

    marks = F.array(F.lit(1).cast("long"), counts(first), counts(second), counts())
    return rows.select(key, first, second).distinct().withColumn(f"{first}_marks", marks)


def cube_rows(wh: Warehouse) -> DataFrame:
    """The cube.  Its sixteen sums start from one row per mix of attributes and market.

    A movie counts once in each sum that it is part of: of its rows, one is marked
    for each way to keep or drop attributes, so that movies can be added up too."""
    f = wh.movie_facts("box_office_rev", "tickets_sold", movie=None, market=(), day=("year",), presum=True)
    movies = wh.dim("dim_movie", "movie_key", clean_name(blank_to("content_type", "Unknown")).alias("content_type"),
                    F.upper(blank_to("content_rating", "Unrated")).alias("rating"))
    regions = wh.dim("dim_market_profile", "market_key", clean_name(blank_to("region_name", "Unknown")).alias("region"))
    f = f.join(regions, "market_key", "left").fillna("Unknown", "region")
    mix = ["year", "region", "content_type", "rating"]
    sums = f.groupBy("year", "region", "movie_key", "market_key").agg(
        F.sum("box_office_rev").alias("revenue"), F.sum("tickets_sold").alias("tickets"))
    sums = sums.join(movies, "movie_key").groupBy(*mix, "market_key").agg(
        money_sum("revenue").alias("revenue"), F.sum("tickets").alias("tickets"))
    seen = _marked(f, "movie_key", "year", "region").join(_marked(movies, "movie_key", "content_type", "rating"), "movie_key")
    seen = seen.groupBy(*mix).agg(*(F.sum(F.col("year_marks")[i // 4] * F.col("content_type_marks")[i % 4]).alias(f"movies_{i}")
                                    for i in range(16)))
    movies_of = F.array(*(F.sum(f"movies_{i}") for i in range(16)))
    return sums.unionByName(seen, allowMissingColumns=True).cube(*mix).agg(
        money_sum("revenue").alias("revenue"), F.sum("tickets").alias("tickets"),
        movies_of[F.grouping_id().cast("int")].alias("movies"), F.countDistinct("market_key").alias("markets"))


def market_growth_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each market's change in revenue since its last year with sales, split into
    what more or fewer tickets, other prices of the same content types, and
    another mix of types contributed."""
    wh = Warehouse(spark, root)
    kind = F.lower(blank_to("content_type", "")).alias("kind")
    f = wh.movie_facts("box_office_rev", "tickets_sold", movie=(kind,), market=(), day=("year",))
    f = f.filter(F.col("box_office_rev").isNotNull() & F.col("tickets_sold").isNotNull())
    g = f.groupBy("market_key", "year", "kind").agg(F.sum("box_office_rev").alias("r"), F.sum("tickets_sold").alias("t"))
    w = Window.partitionBy("market_key").orderBy("year")
    years = g.groupBy("market_key", "year").agg(money_sum("r").alias("R"), F.sum("t").alias("T"))
    years = years.select("*", *(F.lag(c).over(w).alias(f"{c}0") for c in ("year", "R", "T"))).filter("year0 is not null")
    before = g.select("market_key", F.col("year").alias("year0"), "kind", F.col("r").alias("r0"), F.col("t").alias("t0"))
    both = g.join(years.select("market_key", "year", "year0"), ["market_key", "year"]).join(before, ["market_key", "year0", "kind"])
    dearer = F.col("r").cast("double") - F.col("t") * F.col("r0").cast("double") / F.col("t0")
    prices = both.filter((F.col("t") > 0) & (F.col("t0") > 0)).groupBy("market_key", "year").agg(F.sum(dearer).alias("price"))
    change = F.col("R") - F.col("R0")
    out = years.join(prices, ["market_key", "year"], "left").select(
        "market_key", "year", change.cast("decimal(38,2)").alias("revenue_change"),
        F.when(F.col("T0") > 0, (F.col("T") - F.col("T0")) * F.col("R0").cast("double") / F.col("T0")).alias("audience"),
        F.when(F.col("T0") > 0, F.coalesce("price", F.lit(0.0))).alias("price"))
    rest = F.col("revenue_change").cast("double") - F.col("audience") - F.col("price")

    def cents(x: F.Column) -> F.Column:
        return F.round(x * (1 + 1e-12), 2)  # half a cent stays half a cent in spite of binary fractions

    return out.select("market_key", "year", "revenue_change", cents(F.col("audience")).alias("audience_effect"),
                      cents(F.col("price")).alias("price_effect"), cents(rest).alias("mix_effect"))
