"""Tables that are replaced together.

A run writes each table to a folder of its own and then releases all of them at
once, by adding one row to the list of releases.  Readers look up the newest
release and take all tables from it, so they never see a half-written table or
tables of different runs.  A run that stops part-way is never released; started
again on the same inputs, it goes on with the tables that are still missing.

::

    <store>/releases         one row for each finished run: its tables and their folders
    <store>/steps            one row for each finished table of a run
    <store>/<run>/<table>-*  the tables

The folders of earlier releases stay, since readers may still use them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.storage import append_rows, publish, read_if_written, shared_dir

STEP = "run string, name string, folder string, row_count long"
RELEASE = "run string, inputs string, released_at timestamp, tables array<struct<name string, folder string, row_count long>>"


def default_store(spark: SparkSession, root: str, name: str) -> str:
    """Where this session keeps ``name`` for the warehouse at ``root``."""
    return f"{shared_dir(spark)}/published/{uuid.uuid5(uuid.NAMESPACE_URL, root.rstrip('/')).hex}/{name}"


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """A name for the present state of the files at ``paths``, from their
    sizes and times of change.  Contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(
        F.count("h").alias("n"), F.bit_xor("h").alias("h")).first()
    return f"{found['n']}-{(found['h'] or 0) % 2**64:016x}"


class Release:
    """The tables of one finished run."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, tuple[str, int]]):
        self._spark, self._tables = spark, dict(tables)

    def table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self._tables[name][0])

    def row_counts(self) -> dict[str, int]:
        return {name: rows for name, (_, rows) in self._tables.items()}


def current_release(spark: SparkSession, store: str) -> Release | None:
    """The newest release in ``store``; None before the first."""
    releases = read_if_written(spark, f"{store}/releases")
    row = releases.agg(F.max_by("tables", F.struct("released_at", "run")).alias("tables")).first() if releases else None
    return Release(spark, {t["name"]: (t["folder"], t["row_count"]) for t in row["tables"]}) if row and row["tables"] else None


class Run:
    """One run over the files at ``inputs``; see the module's description."""

    def __init__(self, spark: SparkSession, store: str, inputs: list[str]):
        self.spark, self.store = spark, store.rstrip("/")
        self.inputs = input_version(spark, inputs)
        releases = read_if_written(spark, f"{self.store}/releases")
        earlier = releases.where(F.col("inputs") == self.inputs).count() if releases else 0
        self.name = f"{self.inputs}-{earlier}"
        steps = read_if_written(spark, f"{self.store}/steps")
        done = steps.where(F.col("run") == self.name).collect() if steps else []
        self.tables: dict[str, tuple[str, int]] = {r["name"]: (r["folder"], r["row_count"]) for r in done}

    def table(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The written table ``name``, made first unless this run has it."""
        if name not in self.tables:
            folder = f"{self.store}/{self.name}/{name}-{uuid.uuid4().hex[:8]}"
            rows = publish(make(), folder).count()
            append_rows(self.spark, [(self.name, name, folder, rows)], STEP, f"{self.store}/steps")
            self.tables[name] = folder, rows
        return self.spark.read.parquet(self.tables[name][0])

    def release(self) -> Release:
        """Put this run's tables in place of the released ones."""
        _release(self.spark, self.store, self.name, self.inputs, self.tables)
        return Release(self.spark, self.tables)


def publish_report(spark: SparkSession, root: str, name: str, make: Callable[[], DataFrame], store: str | None = None) -> DataFrame:
    """Write one report on the warehouse at ``root`` in place of its last
    version, and return it as written."""
    store = store or default_store(spark, root, name)
    folder = f"{store}/{name}-{uuid.uuid4().hex[:8]}"
    written = publish(make(), folder)
    _release(spark, store, uuid.uuid4().hex, "", {name: (folder, written.count())})
    return written


def _release(spark: SparkSession, store: str, run: str, inputs: str, tables: Mapping[str, tuple[str, int]]):
    rows = [(name, *rest) for name, rest in tables.items()]
    append_rows(spark, [(run, inputs, dt.datetime.now(dt.timezone.utc), rows)], RELEASE, f"{store}/releases")
