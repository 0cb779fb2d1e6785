"""Box-office reports over ``fact_movie_performance``.

Every report inner-joins the facts to the dimensions it needs (orphan keys
drop out, repeated rows count), aggregates once with map-side partial
aggregation, and runs its windows on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import (
    blank_to,
    clean_name,
    count_text,
    growth_pct,
    money_sum,
    money_text,
    pct,
    round_div,
    unscaled,
    word_cap,
)
from marquee.operators.windows import moving_mean, partition_total, running_sum, top_n_per_group, with_neighbor
from marquee.sources.releases import publish_report
from marquee.sources.storage import materialize
from marquee.sources.warehouse import Warehouse


def top_movies_by_market_year(spark: SparkSession, root: str, n: int = 5, limit: int = 100) -> DataFrame:
    """Top ``n`` movies by revenue in each market and year as a formatted report
    (first ``limit`` rows), written in place of its last version."""
    return publish_report(spark, root, "top_movies_by_market_year", lambda: top_movies(Warehouse(spark, root), n, limit))


def top_movies(wh: Warehouse, n: int, limit: int) -> DataFrame:
    """The rows of the top movies report.

    Movies are grouped by cleaned title and rating, so repeated titles merge.
    """
    # Titles and ratings are cleaned on the dimension, once per movie.
    movie = (clean_name("movie_title").alias("movie_title"),
             blank_to("content_rating", "Unrated").alias("content_rating"))
    f = wh.movie_facts("box_office_rev", "tickets_sold", movie=movie, market=("market_name",), day=("year",),
                       presum=True)
    g = (
        f.groupBy(F.col("year").alias("release_year"), "market_name", "movie_title", "content_rating")
        .agg(money_sum("box_office_rev").alias("revenue"), F.sum("tickets_sold").alias("tickets"))
        .filter((F.col("revenue") > 0) & (F.col("tickets") > 0))
    )
    g = top_n_per_group(g, ["release_year", "market_name"], [F.col("revenue").desc_nulls_first()], n,
                        rank_col="revenue_rank_in_market_year")
    price = round_div(unscaled("revenue", 2), unscaled("tickets", 2), 2)
    return (
        g.orderBy(F.col("release_year").desc(), "market_name", "revenue_rank_in_market_year",
                  "movie_title", "content_rating")
        .limit(limit)
        .select(
            "release_year",
            "market_name",
            "movie_title",
            "content_rating",
            money_text("revenue").alias("total_box_office_revenue"),
            count_text("tickets").alias("total_tickets_sold"),
            money_text(price, 2).alias("estimated_avg_ticket_price"),
            "revenue_rank_in_market_year",
        )
    )


def market_year_totals(wh: Warehouse) -> DataFrame:
    """Revenue and tickets per (market_name, year); markets sharing a name
    merge."""
    f = wh.movie_facts("box_office_rev", "tickets_sold", movie=None, market=("market_name",), day=("year",))
    return f.groupBy("market_name", "year").agg(
        money_sum("box_office_rev").alias("revenue"), F.sum("tickets_sold").alias("tickets")
    )


def market_revenue_growth(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Year-over-year growth per market against its previous available year;
    the ``limit`` newest, fastest-growing market-years."""
    g = market_year_totals(Warehouse(spark, root))
    g = with_neighbor(g, ["market_name"], ["year"], {"prior_revenue": "revenue", "prior_tickets": "tickets"})
    g = g.filter(F.col("prior_revenue").isNotNull()).select(
        "*",
        growth_pct("revenue", "prior_revenue").alias("revenue_growth_pct"),
        growth_pct("tickets", "prior_tickets", scale=0).alias("ticket_growth_pct"),
    )
    return (
        g.orderBy(F.col("year").desc(), F.col("revenue_growth_pct").desc_nulls_last(), "market_name")
        .limit(limit)
        .select(
            "market_name",
            "year",
            money_text("revenue").alias("annual_revenue"),
            money_text("prior_revenue").alias("prior_year_revenue"),
            "revenue_growth_pct",
            count_text("tickets").alias("annual_tickets"),
            "ticket_growth_pct",
        )
    )


def market_cumulative_share(spark: SparkSession, root: str) -> DataFrame:
    """Each market's share of its year and the running share when markets
    are taken from largest to smallest (ties by name)."""
    g = market_year_totals(Warehouse(spark, root))
    order = [F.col("revenue").desc_nulls_first(), F.col("market_name")]
    g = g.select(
        "year",
        "market_name",
        "revenue",
        partition_total("revenue", ["year"]).alias("year_total"),
        running_sum("revenue", ["year"], order).alias("running_revenue"),
    )
    return g.select(
        "year",
        "market_name",
        money_text("revenue").alias("market_revenue"),
        pct("revenue", "year_total").alias("market_share_pct"),
        money_text("running_revenue").alias("running_revenue_by_rank"),
        pct("running_revenue", "year_total").alias("running_market_share_pct"),
    )


def _year_totals(df: DataFrame, by: list[str], value: str, name: str) -> DataFrame:
    """Join each row to the total of ``value`` over its ``by`` group.

    The totals are a separate aggregate (one row per group; for years, at
    most one per calendar year of ``dim_time``) joined back by broadcast.  A
    window partitioned by the year alone would put every row of a year into
    one task.
    """
    totals = df.groupBy(*by).agg(F.sum(value).alias(name))
    return df.join(F.broadcast(totals), by)


def movie_revenue_concentration(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Share of the ``top`` largest movies and the Herfindahl-Hirschman
    index of movie revenues in each market-year (movies with revenue > 0)."""
    wh = Warehouse(spark, root)
    f = wh.movie_facts("box_office_rev", movie=(), market=(), day=("year",), presum=True)
    per_movie = (
        f.groupBy("market_key", "year", "movie_key").agg(money_sum("box_office_rev").alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    # Totals aggregate map-side; only the top movies of each market-year are
    # ranked (the rank filter is applied per partition before the shuffle),
    # so a market-year with millions of movies never sorts in one task.
    totals = per_movie.groupBy("market_key", "year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum(F.col("revenue").cast("double") * F.col("revenue").cast("double")).alias("sq"),
    )
    leaders = (
        top_n_per_group(per_movie, ["market_key", "year"], [F.col("revenue").desc()], top, method="row_number")
        .groupBy("market_key", "year").agg(F.sum("revenue").alias("top_revenue"))
    )
    g = totals.join(leaders, ["market_key", "year"])
    total = F.col("total_revenue").cast("double")
    return g.select(
        "market_key", "year", "movies", "total_revenue",
        (F.col("top_revenue").cast("double") / total * 100).alias("top5_share_pct"),
        (F.col("sq") / (total * total) * 10000).alias("hhi"),
    )


def movie_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each movie's run: first and last day, active days, markets, revenue
    and tickets."""
    wh = Warehouse(spark, root)
    f = wh.movie_facts("box_office_rev", "tickets_sold", movie=(clean_name("movie_title").alias("title"),),
                       market=(), day=("full_date",), presum=True)
    return f.groupBy("movie_key", "title").agg(
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.countDistinct("full_date").alias("active_days"),
        F.countDistinct("market_key").alias("markets"),
        money_sum("box_office_rev").alias("revenue"),
        F.sum("tickets_sold").alias("tickets"),
    )


def movie_running_gross(spark: SparkSession, root: str) -> DataFrame:
    """Daily box office of every movie with its cumulative gross to date."""
    wh = Warehouse(spark, root)
    f = wh.movie_facts("box_office_rev", "tickets_sold", movie=(), market=(), day=("full_date",), presum=True)
    d = f.groupBy("movie_key", "full_date").agg(
        money_sum("box_office_rev").alias("daily_revenue"), F.sum("tickets_sold").alias("daily_tickets")
    )
    return d.select(
        "movie_key", "full_date", "daily_revenue", "daily_tickets",
        running_sum("daily_revenue", ["movie_key"], ["full_date"]).cast("decimal(38,2)").alias("running_revenue"),
        running_sum("daily_tickets", ["movie_key"], ["full_date"]).alias("running_tickets"),
    )


def market_month_revenue_trend(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Monthly box office per market with moving averages over the market's
    last ``months`` months present."""
    wh = Warehouse(spark, root)
    f = wh.movie_facts("box_office_rev", "tickets_sold", movie=None, market=(), day=("full_date",))
    g = f.groupBy("market_key", F.trunc("full_date", "MM").alias("month_start")).agg(
        money_sum("box_office_rev").alias("revenue"), F.sum("tickets_sold").alias("tickets")
    )
    return g.select(
        "market_key", "month_start", "revenue", "tickets",
        moving_mean("revenue", ["market_key"], ["month_start"], months).alias("revenue_ma3"),
        moving_mean("tickets", ["market_key"], ["month_start"], months, scale=0).alias("tickets_ma3"),
    )


def content_type_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Box-office share of each content type per year, ranked."""
    wh = Warehouse(spark, root)
    ctype = word_cap(blank_to("content_type", "Unknown")).alias("content_type")
    f = wh.movie_facts("box_office_rev", movie=(ctype,), market=(), day=("year",), presum=True)
    g = f.groupBy("year", "content_type").agg(money_sum("box_office_rev").alias("revenue"))
    g = _year_totals(g, ["year"], "revenue", "year_total")
    rank = F.dense_rank().over(Window.partitionBy("year").orderBy(F.col("revenue").desc_nulls_first()))
    return g.select("year", "content_type", "revenue", pct("revenue", "year_total").alias("share_pct"),
                    rank.alias("type_rank"))


def rating_mix_by_market_year(spark: SparkSession, root: str) -> DataFrame:
    """Ticket share of each content rating per market and year."""
    wh = Warehouse(spark, root)
    rating = F.upper(blank_to("content_rating", "UNRATED")).alias("rating")
    f = wh.movie_facts("tickets_sold", movie=(rating,), market=(), day=("year",), presum=True)
    g = f.groupBy("market_key", "year", "rating").agg(F.sum("tickets_sold").alias("tickets"))
    total = F.sum("tickets").over(Window.partitionBy("market_key", "year"))
    return g.select("market_key", "year", "rating", "tickets",
                    pct(F.col("tickets"), total, scale=0).alias("share_pct"))


def movie_market_reach(spark: SparkSession, root: str) -> DataFrame:
    """Markets each movie played per year and the share of its revenue from
    its biggest market."""
    wh = Warehouse(spark, root)
    f = wh.movie_facts("box_office_rev", movie=(), market=(), day=("year",), presum=True)
    per_market = f.groupBy("movie_key", "year", "market_key").agg(money_sum("box_office_rev").alias("revenue"))
    g = per_market.groupBy("movie_key", "year").agg(
        F.count(F.lit(1)).alias("markets"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.max("revenue").alias("top"),
    )
    share = F.when(F.col("revenue") > 0, pct("top", "revenue"))
    return g.select("movie_key", "year", "markets", "revenue", share.alias("top_market_share_pct"))


def market_year_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Average ticket price per market and year and its change against the
    market's previous year present."""
    wh = Warehouse(spark, root)
    f = wh.movie_facts("box_office_rev", "tickets_sold", movie=None, market=(), day=("year",))
    f = f.filter(F.col("box_office_rev").isNotNull() & F.col("tickets_sold").isNotNull())
    g = f.groupBy("market_key", "year").agg(
        money_sum("box_office_rev").alias("revenue"), F.sum("tickets_sold").alias("tickets")
    )
    price = F.when(F.col("tickets") > 0, round_div(unscaled("revenue", 2), unscaled("tickets", 2), 2))
    g = g.select("*", price.alias("avg_price"))
    g = with_neighbor(g, ["market_key"], ["year"], {"prior_price": "avg_price"})
    return g.select("market_key", "year", "revenue", "tickets", "avg_price", "prior_price",
                    growth_pct("avg_price", "prior_price").alias("price_change_pct"))


def market_share_shift(spark: SparkSession, root: str) -> DataFrame:
    """Each market's share of a year's box office and its change in points
    from the previous calendar year (exact, rounded to 4 places)."""
    g = market_year_totals(Warehouse(spark, root)).drop("tickets")
    g = _year_totals(g, ["year"], "revenue", "year_total")
    prior = g.select(
        "market_name", (F.col("year") + 1).alias("year"),
        F.col("revenue").alias("prior_revenue"), F.col("year_total").alias("prior_total"),
    )
    g = g.join(prior, ["market_name", "year"], "left")
    r1, t1 = unscaled("revenue", 2), unscaled("year_total", 2)
    r0, t0 = unscaled("prior_revenue", 2), unscaled("prior_total", 2)
    share = round_div(r1, t1, 4, mult=100)
    prior_share = round_div(r0, t0, 4, mult=100)
    # Exact while the products have room for the digits of the result.
    room = t1.cast("double") * t0.cast("double") < 1e31
    exact = F.when(room, round_div(r1 * t0 - r0 * t1, t1 * t0, 4, mult=100).cast("double"))
    near = F.round((r1.cast("double") / t1.cast("double") - r0.cast("double") / t0.cast("double")) * 100, 4)
    change = F.when(share.isNotNull() & prior_share.isNotNull(), F.coalesce(exact, near))
    return g.select("market_name", "year", "revenue", share.cast("double").alias("share_pct"),
                    prior_share.cast("double").alias("prior_share_pct"),
                    change.cast("double").alias("share_change_pts"))


def daily_box_office_totals(spark: SparkSession, root: str) -> DataFrame:
    """Nationwide box office per day: revenue, tickets, movies and markets
    playing, and fact rows."""
    wh = Warehouse(spark, root)
    f = wh.movie_facts("box_office_rev", "tickets_sold", movie=(), market=(), day=("full_date",))
    return f.groupBy("full_date").agg(
        money_sum("box_office_rev").alias("revenue"),
        F.sum("tickets_sold").alias("tickets"),
        F.countDistinct("movie_key").alias("movies"),
        F.countDistinct("market_key").alias("markets"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_distinct_movies_by_market_year(spark: SparkSession, root: str, log2_size: int = 14) -> DataFrame:
    """Estimate of distinct movies per market and year from sketches of bounded
    size, with exact row counts.  Small groups are counted nearly exactly; large
    ones have a standard error of about 0.7 percent."""
    wh = Warehouse(spark, root)
    f = wh.movie_facts(movie=(), market=(), day=("year",))
    return f.groupBy("market_key", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("movie_key", log2_size)).cast("double").alias("distinct_movies_est"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_ticket_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of per-row ticket price per
    market and year (Greenwald-Khanna summaries, rank error 1/accuracy)."""
    wh = Warehouse(spark, root)
    f = wh.movie_facts("box_office_rev", "tickets_sold", movie=None, market=(), day=("year",))
    f = f.filter(F.col("box_office_rev").isNotNull() & (F.col("tickets_sold") > 0))
    price = (F.col("box_office_rev").cast("double") / F.col("tickets_sold").cast("double")).alias("price")
    g = f.select("market_key", "year", price).groupBy("market_key", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select("market_key", "year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_hitter_movies(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Movies carrying at least ``share`` of a year's performance rows.

    Row counts per (year, movie) are combined on the map side, so a hot movie
    costs one partial count per task; the yearly totals (one row per year)
    join back by broadcast.  Counts are exact, well inside any sketch's
    error bound.
    """
    wh = Warehouse(spark, root)
    f = wh.movie_facts(movie=None, market=None, day=("year",))
    per_movie = f.groupBy("year", "movie_key").agg(F.count(F.lit(1)).alias("rows"))
    g = _year_totals(per_movie, ["year"], "rows", "year_rows")
    return g.filter(F.col("rows") >= F.col("year_rows") * share).select(
        "year", "movie_key", F.col("rows").cast("double").alias("est_rows")
    )


def market_year_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows and revenue of each market-year that had arrived by the end of each
    month, from its own December to the month of its last row.

    The facts are summed once by month of arrival; months without arrivals are
    filled in and running totals taken on that small table.
    """
    wh = Warehouse(spark, root)
    december = F.make_date(F.col("year"), F.lit(12), F.lit(1))
    f = wh.movie_facts("box_office_rev", "loaded_at", movie=None, market=(), day=("year",))
    by_month = f.groupBy("market_key", "year", F.greatest(F.trunc("loaded_at", "MM"), december).alias("month")).agg(
        F.count("*").alias("rows"), F.sum("box_office_rev").alias("arrived"))
    months = by_month.groupBy("market_key", "year").agg(F.max("month").alias("last")).select(
        "market_key", "year", F.explode(F.sequence(december, F.col("last"), F.expr("interval 1 month"))).alias("month"))
    w = Window.partitionBy("market_key", "year")
    so_far = w.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    g = months.join(by_month, ["market_key", "year", "month"], "left").select(
        "market_key", "year", F.last_day("month").alias("as_of"),
        F.coalesce(F.sum("rows").over(so_far), F.lit(0)).alias("fact_rows"),
        F.sum("arrived").over(so_far).cast("decimal(38,2)").alias("revenue"),
        F.sum("arrived").over(w).cast("decimal(38,2)").alias("total"))
    return g.select("market_key", "year", "as_of", "fact_rows", "revenue", pct("revenue", "total").alias("complete_pct"))


def movie_run_decay(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each movie and market by week since the movie's first day
    anywhere, with the change from the calendar week before and the share of the
    market's opening week."""
    wh = Warehouse(spark, root)
    f = wh.movie_facts("box_office_rev", "tickets_sold", movie=(), market=(), day=("full_date",), presum=True)
    daily = materialize(f.groupBy("movie_key", "market_key", "full_date").agg(
        F.sum("box_office_rev").alias("revenue"), F.sum("tickets_sold").alias("tickets")))
    first = daily.groupBy("movie_key").agg(F.min("full_date").alias("first_day"))
    week = (F.floor(F.datediff("full_date", "first_day") / 7) + 1).cast("int")
    g = daily.join(wh.sized("dim_movie", first), "movie_key").groupBy("movie_key", "market_key", week.alias("week")).agg(
        money_sum("revenue").alias("revenue"), F.sum("tickets").alias("tickets"))
    run = Window.partitionBy("movie_key", "market_key").orderBy("week")
    g = g.select("*", F.first("revenue").over(run.rangeBetween(-1, -1)).alias("previous"),
                 F.first("revenue").over(run).alias("opening"))
    return g.select("movie_key", "market_key", "week", "revenue", "tickets",
                    F.when(F.col("previous") > 0, growth_pct("revenue", "previous")).alias("change_pct"),
                    F.when(F.col("opening") > 0, pct("revenue", "opening")).alias("opening_pct"))
