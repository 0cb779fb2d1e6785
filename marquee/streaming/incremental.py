"""Stored facts and yearly tables kept up to date from newly arrived rows.

Each run takes in the fact rows that have arrived since the run before, adds them
to the stored facts under the year of their day, and makes the yearly tables anew
for just the years that got rows.  It ends by adding one row to the list of runs,
with the time up to which rows were taken in and the folders that now make up
every table.  Until then readers and later runs see the state of the run before,
so a run that stops part-way has no effect and its rows are taken in again.

More rows may still come with the newest arrival time.  Rows of that time, and
those without one, are stored apart; the next run reads them again and replaces
them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.areas import area_source_table
from marquee.plans.theaters import theater_year_table
from marquee.sources.storage import append_rows, new_path, read_if_written
from marquee.sources.warehouse import FACTS, SCHEMAS, Warehouse

RUN = ("run int, taken_until timestamp_ntz, "
       "parts array<struct<table_name string, year int, folder string, row_count long, open boolean>>")

# Yearly tables: how they are made, and the facts whose new rows change them.
YEARLY: dict[str, tuple[Callable[[Warehouse], DataFrame], list[str]]] = {
    "theater_year_metrics": (theater_year_table, ["fact_theater_operations"]),
    "area_source_signal": (area_source_table, ["fact_movie_performance", "fact_theater_operations"]),
}


class Part(NamedTuple):
    """Rows of one year of a table; facts without a known day have no year."""
    table: str
    year: int | None
    folder: str
    rows: int
    open: bool


class IncrementalWarehouse:
    """The stored tables at ``store`` and the warehouse whose facts feed them."""

    def __init__(self, spark: SparkSession, root: str, store: str):
        self.spark, self.store, self.source = spark, store.rstrip("/"), Warehouse(spark, root)
        runs = read_if_written(spark, f"{self.store}/runs")
        last = runs.orderBy(F.desc("run")).first() if runs else None
        self.run = last["run"] if last else 0
        self.taken_until: dt.datetime | None = last["taken_until"] if last else None
        self.parts = [Part(*p) for p in last["parts"]] if last else []
        times = [self.source.table(n).agg(F.min("loaded_at"), F.max("loaded_at")).first() for n in FACTS]
        self.first, self.newest = (pick((t for t in column if t), default=None) for pick, column in zip((min, max), zip(*times)))

    def take_in(self, until: dt.datetime | None = None):
        """One run over the rows that arrived before ``until`` (all, if None)."""
        newest = self.newest
        end = until if until and newest and until <= newest else newest
        parts = [p for p in self.parts if not p.open]
        new: list[Part] = []
        for name in FACTS:
            new += self._store(name, self._arrived(name, self.taken_until, end), False)
            if end == newest:
                last = F.col("loaded_at").isNull() | (F.col("loaded_at") >= F.lit(newest))
                new += self._store(name, self.source.table(name).filter(last), True)
        changed = {p.table: set() for p in new} | {name: set() for name in FACTS}
        for p in [*new, *(p for p in self.parts if p.open)]:
            changed[p.table].add(p.year)
        facts = parts + new
        for name, (make, inputs) in YEARLY.items():
            years = set().union(*(changed[f] for f in inputs)) - {None}
            if years:
                parts = [p for p in parts if p.table != name or p.year not in years]
                stored = self.source.with_tables({f: self._read(f, facts, years) for f in inputs})
                new += self._write(name, make(stored), False)
        self.run, self.taken_until, self.parts = self.run + 1, end, parts + new
        append_rows(self.spark, [(self.run, end, self.parts)], RUN, f"{self.store}/runs")

    def table(self, name: str, years: set[int] | None = None) -> DataFrame:
        """The stored rows of a fact or yearly table, of all years or some."""
        return self._read(name, self.parts, years or {p.year for p in self.parts} - {None})

    def quarantine(self, name: str) -> DataFrame:
        """Rows of a fact whose day isn't known."""
        return self._read(name, self.parts, {None})

    def row_counts(self) -> DataFrame:
        """``(table_name, year, row_count)`` of all tables, without quarantined rows."""
        rows = [(p.table, p.year, p.rows) for p in self.parts if p.year is not None]
        df = self.spark.createDataFrame(rows, "table_name string, year int, row_count long")
        return df.groupBy("table_name", "year").agg(F.sum("row_count").alias("row_count"))

    def _arrived(self, name: str, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
        at: Column = F.col("loaded_at")
        return self.source.table(name).filter((at < F.lit(end)) if start is None else (at >= F.lit(start)) & (at < F.lit(end)))

    def _store(self, name: str, rows: DataFrame, still_open: bool) -> list[Part]:
        return self._write(name, rows.join(self.source.days("year"), "time_key", "left"), still_open)

    def _write(self, name: str, rows: DataFrame, still_open: bool) -> list[Part]:
        """Write rows with a ``year`` to a folder for each year."""
        folder = f"{self.store}/{name}/run-{self.run + 1:06d}-{uuid.uuid4().hex[:8]}"
        rows.withColumn("of_year", F.col("year")).write.partitionBy("of_year").parquet(folder)
        written = read_if_written(self.spark, folder)
        counts = written.groupBy("of_year").count().collect() if written else []
        return [Part(name, r["of_year"], f"{folder}/of_year={'__HIVE_DEFAULT_PARTITION__' if r['of_year'] is None else r['of_year']}",
                     r["count"], still_open) for r in counts]

    def _read(self, name: str, parts: list[Part], years: set[int | None]) -> DataFrame:
        folders = [p.folder for p in parts if p.table == name and p.year in years]
        if name in SCHEMAS:
            return self.spark.read.schema(SCHEMAS[name]).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.parquet(*folders)


def warehouse_incremental_run(spark: SparkSession, root: str, store: str | None = None,
                              splits: Sequence[dt.datetime] | None = None) -> DataFrame:
    """Take in all facts by successive runs and return the rows of each stored
    table and year.

    Runs end at the times in ``splits``, by default at the end of each calendar
    year of arrival.  Called again with the same ``store``, it takes in what has
    arrived since.
    """
    kept = IncrementalWarehouse(spark, root, store or new_path(spark, "incremental-warehouse"))
    if splits is None:
        splits = [dt.datetime(y + 1, 1, 1) for y in range(kept.first.year, kept.newest.year)] if kept.first else []
    for end in sorted(splits):
        if kept.taken_until is None or end > kept.taken_until:
            kept.take_in(end)
    kept.take_in()
    return kept.row_counts()
