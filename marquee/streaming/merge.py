"""Incremental merge of arriving fact rows into a keyed summary.

Rows arrive in ``loaded_at`` order and are merged in batches of arrival time.
Facts are stored in arrival order, so each batch's filter prunes Parquet row
groups by their min/max statistics.

A batch ends before the newest arrival time seen, because more rows with that
time may still come.  It is aggregated per key and merged into the settled
summary (sums add, counts add, latest arrival wins), which is committed under
the time where the batch ends.  The next run continues from that time,
whatever its batch size.  The rows not settled yet, those of the newest
arrival time and those without one, are added to each published summary and
read again by the next run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import money_sum
from marquee.sources.storage import new_path
from marquee.sources.warehouse import Warehouse
from marquee.streaming.sources import VersionedTable

KEY = ["market_key", "year"]
EPOCH, TICK = dt.datetime(1970, 1, 1), dt.timedelta(microseconds=1)


def _ntz(t: dt.datetime) -> F.Column:
    """Literal timestamp without time zone (parsed from text, never shifted)."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def _merge(summary: DataFrame | None, batch: DataFrame) -> DataFrame:
    if summary is None:
        return batch
    both = summary.alias("s").join(batch.alias("b"), KEY, "full")

    def add(c: str) -> F.Column:
        s, b = F.col(f"s.{c}"), F.col(f"b.{c}")
        return F.when(s.isNull(), b).when(b.isNull(), s).otherwise(s + b)

    return both.select(
        *KEY,
        add("revenue").cast("decimal(38,2)").alias("revenue"),
        add("tickets").alias("tickets"),
        (F.coalesce("s.fact_rows", F.lit(0)) + F.coalesce("b.fact_rows", F.lit(0))).alias("fact_rows"),
        F.greatest("s.last_loaded_at", "b.last_loaded_at").alias("last_loaded_at"),
    )


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(
        money_sum("box_office_rev").alias("revenue"),
        F.sum("tickets_sold").alias("tickets"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def market_year_summary_upsert(spark: SparkSession, root: str, batch_days: int = 90, out: str | None = None) -> DataFrame:
    """Merge ``fact_movie_performance`` into the (market_key, year) summary
    in arrival batches of ``batch_days`` days; returns the final summary.
    Calling it again with the same ``out`` merges what has arrived since."""
    wh = Warehouse(spark, root)
    out = out or new_path(spark, "market-year-upsert")
    published, settled = VersionedTable(spark, out), VersionedTable(spark, f"{out}/settled")
    facts = wh.movie_facts("box_office_rev", "tickets_sold", "loaded_at", movie=None, market=(), day=("year",))
    arrival = F.col("loaded_at")
    first, newest = wh.table("fact_movie_performance").agg(F.min("loaded_at"), F.max("loaded_at")).first()
    done = settled.last_batch()
    start = first if done is None else EPOCH + done * TICK
    summary = None if done is None else settled.read()
    while newest is not None and start < newest:
        end = min(start + dt.timedelta(days=batch_days), newest)
        batch = _totals(facts.filter((arrival >= _ntz(start)) & (arrival < _ntz(end))))
        settled.write(_merge(summary, batch), (end - EPOCH) // TICK)
        summary, start = settled.read(), end
    unsettled = arrival.isNull() if newest is None else arrival.isNull() | (arrival >= _ntz(start))
    last = published.last_batch()
    published.write(_merge(summary, _totals(facts.filter(unsettled))), 0 if last is None else last + 1)
    return published.read()
