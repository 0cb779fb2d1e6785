"""Industry reports over ``fact_industry_metrics``: one filing per company
and quarter, revenue and signed profit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import growth_pct, money_sum, money_text, pct, quarter_text
from marquee.operators.windows import moving_mean, rank_in_group, top_n_per_group, with_neighbor
from marquee.sources.releases import publish_report
from marquee.sources.warehouse import Warehouse


def sector_company_ranks(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top ``n`` companies by revenue per sector and year, with profit,
    margin and the margin rank among all companies of the sector-year.

    The margin rank needs every company; the revenue rank only sends on those
    that can still be among the first ``n``.
    """
    wh = Warehouse(spark, root)
    f = wh.industry_facts("annual_revenue", "annual_profit", company=("company_name", "sector"), day=("year",))
    g = f.groupBy("sector", "company_name", "year").agg(
        money_sum("annual_revenue").alias("revenue"), money_sum("annual_profit").alias("profit")
    )
    g = g.select("*", pct("profit", "revenue").alias("profit_margin_pct"))
    g = rank_in_group(g, ["sector", "year"], "profit_margin_pct", "margin_rank_in_sector",
                      large=not wh.is_small("dim_company"))
    g = top_n_per_group(g, ["sector", "year"], [F.col("revenue").desc_nulls_first()], n, rank_col="revenue_rank_in_sector")
    return g.select(
        "sector",
        "company_name",
        "year",
        money_text("revenue").alias("annual_revenue"),
        money_text("profit").alias("annual_profit"),
        "profit_margin_pct",
        "revenue_rank_in_sector",
        "margin_rank_in_sector",
    )


def company_quarter_moving_averages(spark: SparkSession, root: str, quarters: int = 4) -> DataFrame:
    """Quarterly revenue and profit per company name and sector with
    ``quarters``-row moving averages (missing quarters skipped)."""
    wh = Warehouse(spark, root)
    f = wh.industry_facts("annual_revenue", "annual_profit", company=("company_name", "sector"), day=("full_date",))
    g = f.groupBy("company_name", "sector", F.trunc("full_date", "quarter").alias("quarter_start")).agg(
        money_sum("annual_revenue").alias("revenue"), money_sum("annual_profit").alias("profit")
    )
    by, order = ["company_name"], [F.col("quarter_start"), F.col("sector").asc_nulls_first()]
    return g.select(
        "company_name",
        "sector",
        quarter_text("quarter_start").alias("quarter"),
        money_text("revenue").alias("quarter_revenue"),
        money_text(moving_mean("revenue", by, order, quarters), 2).alias("four_quarter_revenue_ma"),
        money_text("profit").alias("quarter_profit"),
        money_text(moving_mean("profit", by, order, quarters), 2).alias("four_quarter_profit_ma"),
    )


def sector_year_growth(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, profit, margin and revenue growth per sector and year;
    sectors compared without case or padding."""
    wh = Warehouse(spark, root)
    f = wh.industry_facts("annual_revenue", "annual_profit",
                          company=(F.lower(F.trim("sector")).alias("sector"),), day=("year",))
    g = f.groupBy("sector", "year").agg(
        F.countDistinct("company_key").alias("companies"),
        money_sum("annual_revenue").alias("revenue"),
        money_sum("annual_profit").alias("profit"),
    )
    g = with_neighbor(g, ["sector"], ["year"], {"prior_revenue": "revenue"})
    return g.select(
        "sector", "year", "companies", "revenue", "profit",
        pct("profit", "revenue").alias("margin_pct"),
        growth_pct("revenue", "prior_revenue").alias("revenue_growth_pct"),
    )


def company_margin_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly margin per company, change in points from its previous year
    present, and dense margin rank within sector and year (nulls last)."""
    wh = Warehouse(spark, root)
    f = wh.industry_facts("annual_revenue", "annual_profit", company=("sector",), day=("year",))
    g = f.groupBy("company_key", "sector", "year").agg(
        money_sum("annual_revenue").alias("revenue"), money_sum("annual_profit").alias("profit")
    )
    g = g.select("*", pct("profit", "revenue").alias("margin_pct"))
    g = with_neighbor(g, ["company_key"], ["year"], {"prior_margin": "margin_pct"})
    g = rank_in_group(g, ["sector", "year"], "margin_pct", "margin_rank", large=not wh.is_small("dim_company"))
    change = (F.col("margin_pct").cast("decimal(20,2)") - F.col("prior_margin").cast("decimal(20,2)")).cast("double")
    return g.select("company_key", "sector", "year", "revenue", "profit", "margin_pct",
                    change.alias("margin_change"), "margin_rank")


def _quarter_index(year: F.Column, quarter: F.Column) -> F.Column:
    """Consecutive integer per calendar quarter (year*4 + quarter-1)."""
    return year * 4 + quarter - 1


def _index_text(idx: F.Column) -> F.Column:
    return F.concat(F.floor(idx / 4).cast("int").cast("string"), F.lit("-Q"), (idx % 4 + 1).cast("string"))


def company_loss_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive calendar quarters with a loss per company
    (gaps-and-islands on the quarter index; a missing quarter breaks a run)."""
    wh = Warehouse(spark, root)
    f = wh.industry_facts("annual_profit", company=(), day=("year", "quarter"))
    q = f.groupBy("company_key", _quarter_index(F.col("year"), F.col("quarter")).alias("qi")).agg(
        F.sum("annual_profit").alias("profit")
    )
    loss = q.filter(F.col("profit") < 0)
    # Within a run of consecutive loss quarters, qi - row_number is constant.
    w = Window.partitionBy("company_key").orderBy("qi")
    runs = loss.select("company_key", "qi", (F.col("qi") - F.row_number().over(w)).alias("run"))
    runs = runs.groupBy("company_key", "run").agg(F.count(F.lit(1)).alias("length"), F.min("qi").alias("start"))
    best = runs.groupBy("company_key").agg(
        F.sum("length").alias("loss_quarters"),
        # Longest run first, then the earliest start: max of (length, -start).
        F.max(F.struct(F.col("length"), (-F.col("start")).alias("neg_start"))).alias("best"),
    )
    return best.select(
        "company_key",
        "loss_quarters",
        F.col("best.length").alias("longest_streak"),
        _index_text(-F.col("best.neg_start")).alias("streak_start"),
    )


def company_quarter_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Quarters filed, quarters missing inside the filing span, and the
    longest run of missing quarters, per company."""
    wh = Warehouse(spark, root)
    f = wh.industry_facts(company=(), day=("year", "quarter"))
    q = f.select("company_key", _quarter_index(F.col("year"), F.col("quarter")).alias("qi")).distinct()
    w = Window.partitionBy("company_key").orderBy("qi")
    gaps = q.select("company_key", "qi", (F.col("qi") - F.lag("qi").over(w) - 1).alias("gap"))
    g = gaps.groupBy("company_key").agg(
        F.min("qi").alias("first"),
        F.max("qi").alias("last"),
        F.count(F.lit(1)).alias("quarters_filed"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"),
    )
    return g.select(
        "company_key",
        _index_text(F.col("first")).alias("first_quarter"),
        _index_text(F.col("last")).alias("last_quarter"),
        "quarters_filed",
        (F.col("last") - F.col("first") + 1 - F.col("quarters_filed")).cast("long").alias("quarters_missing"),
        F.col("longest_gap").cast("long").alias("longest_gap"),
    )


def industry_filing_current_version(spark: SparkSession, root: str) -> DataFrame:
    """The current version of each company filing, written in place of the last
    such table."""
    return publish_report(spark, root, "industry_filing_current_version", lambda: current_filings(Warehouse(spark, root)))


def current_filings(wh: Warehouse) -> DataFrame:
    """Current version of each (company, filing day): the last-arrived row,
    ties broken by greater revenue then profit (nulls lowest), with the
    number of versions and of distinct versions.  One aggregation, no window:
    ``max_by`` keeps only the winning row per group on the map side."""
    f = wh.table("fact_industry_metrics")
    order = F.struct(
        "loaded_at",
        F.col("annual_revenue").isNotNull(), F.col("annual_revenue"),
        F.col("annual_profit").isNotNull(), F.col("annual_profit"),
    )
    g = f.groupBy("company_key", "time_key").agg(
        F.max_by(F.struct("annual_revenue", "annual_profit", "loaded_at"), order).alias("cur"),
        F.count(F.lit(1)).alias("versions"),
    )
    distinct = (
        f.select("company_key", "time_key", "annual_revenue", "annual_profit", "loaded_at").distinct()
        .groupBy("company_key", "time_key").agg(F.count(F.lit(1)).alias("distinct_versions"))
    )
    return g.join(distinct, ["company_key", "time_key"]).select(
        "company_key", "time_key", "cur.annual_revenue", "cur.annual_profit", "cur.loaded_at",
        "versions", "distinct_versions",
    )


def company_restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    """Reported profit of each company and quarter in the first and in the
    current version of its filings."""
    wh = Warehouse(spark, root)
    f = wh.table("fact_industry_metrics")
    filing = ["company_key", "time_key"]
    # Of rows that arrived together, the greatest counts; nulls are lowest.
    arrived = f.groupBy(*filing, "loaded_at").agg(F.max(F.struct("annual_revenue", "annual_profit")).alias("v"))
    g = arrived.groupBy(*filing).agg(F.min_by("v", "loaded_at").getField("annual_profit").alias("first"),
                                     F.max_by("v", "loaded_at").getField("annual_profit").alias("current"))
    g = g.join(wh.days("year", "quarter"), "time_key").join(wh.dim("dim_company", "company_key"), "company_key")
    g = g.groupBy("company_key", "year", "quarter").agg(
        F.count("*").alias("filings"), F.count_if(~F.col("first").eqNullSafe(F.col("current"))).alias("restated_filings"),
        money_sum("first").alias("first_profit"), money_sum("current").alias("current_profit"))
    g = g.withColumn("profit_change", (F.col("current_profit") - F.col("first_profit")).cast("decimal(38,2)"))
    return g.select("*", pct("profit_change", F.abs("first_profit")).alias("change_pct"))
