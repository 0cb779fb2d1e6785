"""Structured Streaming jobs over the movie and theater facts.

Each job joins the fact stream to static dimensions, keeps its aggregate
state in the query's checkpoint (in shared storage), and processes whatever
files are present with an ``availableNow`` trigger; the same call resumes
from the checkpoint after a stop.  No watermark is set: late rows, however
late, update their old group.

Small aggregates are emitted in complete mode and written through
:class:`VersionedTable`, so each result version is the whole, current table.
The leaderboard keeps a sum for every movie, so it emits changed sums only and
replaces years of a :class:`YearlyTable`.  A replayed batch is never counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from marquee.functions.columns import clean_name, money_sum
from marquee.operators.windows import top_n_per_group
from marquee.sources.storage import materialize, new_path
from marquee.sources.warehouse import Warehouse
from marquee.streaming.sources import VersionedTable, YearlyTable, read_stream, run_to_end


def _paths(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    out = out or new_path(spark, name)
    return out, checkpoint or f"{out}/_checkpoint"


def _run_complete(agg: DataFrame, table: VersionedTable, checkpoint: str) -> DataFrame:
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    q = (agg.writeStream.outputMode("complete").foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    return table.read()


def stream_market_year_totals(spark: SparkSession, root: str, out: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Market-year box-office totals kept current while performance rows
    stream in; returns the current totals table."""
    wh = Warehouse(spark, root)
    out, checkpoint = _paths(spark, "stream-market-year", out, checkpoint)
    facts = read_stream(spark, root, "fact_movie_performance", max_files_per_trigger)
    joined = facts.join(wh.days("year"), "time_key").join(wh.dim("dim_market", "market_key", "market_name"),
                                                           "market_key")
    agg = joined.groupBy("market_name", "year").agg(
        money_sum("box_office_rev").alias("revenue"),
        F.sum("tickets_sold").alias("tickets"),
        F.count(F.lit(1)).alias("rows"),
    )
    return _run_complete(agg, VersionedTable(spark, out), checkpoint)


def stream_city_month_operations(spark: SparkSession, root: str, out: str | None = None,
                                 checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """City-month attendance and revenue kept current while theater
    operation rows stream in (theaters without a city left out)."""
    wh = Warehouse(spark, root)
    out, checkpoint = _paths(spark, "stream-city-month", out, checkpoint)
    theater = wh.table("dim_theater").filter(F.col("location_city").isNotNull())
    theater = wh.sized("dim_theater", theater.select("theater_key", clean_name("location_city").alias("city")))
    ops = read_stream(spark, root, "fact_theater_operations", max_files_per_trigger)
    joined = ops.join(wh.days("full_date"), "time_key").join(theater, "theater_key")
    agg = joined.groupBy("city", F.trunc("full_date", "MM").alias("month_start")).agg(
        F.sum("attendance").alias("attendance"),
        money_sum("revenue_est").alias("revenue"),
        F.count(F.lit(1)).alias("rows"),
    )
    return _run_complete(agg, VersionedTable(spark, out), checkpoint)


def stream_top_movies_by_market_year(spark: SparkSession, root: str, n: int = 5, out: str | None = None,
                                     checkpoint: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Live leaderboard of the ``n`` top-grossing movies per market and
    year.  Per-movie sums are streaming state.  Each batch emits those that
    changed, and only the years they fall in are written and ranked anew."""
    wh = Warehouse(spark, root)
    out, checkpoint = _paths(spark, "stream-top-movies", out, checkpoint)
    facts = read_stream(spark, root, "fact_movie_performance", max_files_per_trigger)
    joined = (facts.join(wh.days("year"), "time_key").join(wh.dim("dim_market", "market_key"), "market_key")
              .join(wh.dim("dim_movie", "movie_key"), "movie_key"))
    agg = joined.groupBy("year", "market_key", "movie_key").agg(money_sum("box_office_rev").alias("revenue"))

    totals = YearlyTable(spark, f"{out}/totals", agg.schema)
    board = YearlyTable(spark, f"{out}/board", StructType([*agg.schema, StructField("revenue_rank", IntegerType())]))

    def sink(changed: DataFrame, batch_id: int) -> None:
        changed = materialize(changed)
        years = [r["year"] for r in changed.select("year").distinct().collect()]
        others = totals.read(years).join(changed, ["year", "market_key", "movie_key"], "left_anti")
        totals.write(others.unionByName(changed), years, batch_id)
        ranked = top_n_per_group(totals.read(years).where("revenue > 0"), ["year", "market_key"], [F.desc("revenue")], n,
                                 rank_col="revenue_rank")
        board.write(ranked, years, batch_id)

    run_to_end(agg.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    return board.read()


STATUSES = ("orphan_movie", "orphan_market", "orphan_time", "null_measure", "valid")


def stream_fact_quarantine(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate performance rows as they stream in.  Each row gets the first
    failing check (or ``valid``) and lands exactly once in the file sink under
    ``destination=clean`` or ``destination=quarantine`` (the sink's commit
    log makes that exact across restarts).  Returns rows per status."""
    wh = Warehouse(spark, root)
    out, checkpoint = _paths(spark, "stream-quarantine", out, checkpoint)
    facts = read_stream(spark, root, "fact_movie_performance", max_files_per_trigger)
    marked = facts
    for key, dim in (("movie_key", "dim_movie"), ("market_key", "dim_market"), ("time_key", "dim_time")):
        marked = marked.join(wh.dim(dim, key).select(key, F.lit(True).alias(f"_has_{key}")), key, "left")
    status = (
        F.when(F.col("_has_movie_key").isNull(), "orphan_movie")
        .when(F.col("_has_market_key").isNull(), "orphan_market")
        .when(F.col("_has_time_key").isNull(), "orphan_time")
        .when(F.col("box_office_rev").isNull() | F.col("tickets_sold").isNull(), "null_measure")
        .otherwise("valid")
    )
    rows = marked.select(*wh.table("fact_movie_performance").columns, status.alias("status"))
    rows = rows.withColumn("destination", F.when(F.col("status") == "valid", "clean").otherwise("quarantine"))
    q = (rows.writeStream.format("parquet").partitionBy("destination").option("path", f"{out}/rows")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    landed = spark.read.parquet(f"{out}/rows")
    return landed.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
