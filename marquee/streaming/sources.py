"""Streaming reads of warehouse facts and exactly-once versioned outputs."""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marquee.sources.storage import append_rows, read_if_written
from marquee.sources.warehouse import SCHEMAS, table_path


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` with its declared schema,
    oldest files first (files arrive in ``loaded_at`` order).

    A table stored as a folder is watched as that folder; a table stored as
    one file is watched through its parent folder with a name filter.
    """
    path = table_path(root, name)
    files = spark.read.parquet(path).inputFiles()
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith(f"{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


class VersionedTable:
    """A table replaced as a whole by each micro-batch, exactly once.

    Batch ``n`` writes its rows to a fresh folder, then records the folder in
    a commit marker ``_commits/<n>``.  A batch replayed after a failure finds
    its marker and writes nothing; a folder without a marker (a write cut
    short) is never read.  Readers take the highest committed batch.  No
    file is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commits(self) -> DataFrame | None:
        return read_if_written(self.spark, f"{self.path}/_commits")

    def last_batch(self) -> int | None:
        c = self.commits()
        return None if c is None else c.agg(F.max("batch_id")).first()[0]

    def committed(self, batch_id: int) -> bool:
        c = self.commits()
        return c is not None and c.filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.committed(batch_id):
            return
        folder = f"{self.path}/v{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder)
        marker = self.spark.createDataFrame([(batch_id, folder)], "batch_id long, folder string")
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/_commits/batch={batch_id}")

    def read(self) -> DataFrame:
        c = self.commits()
        if c is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        latest = c.orderBy(F.col("batch_id").desc()).limit(1).collect()[0]["folder"]
        return self.spark.read.parquet(latest)


class YearlyTable:
    """A table of which each micro-batch replaces only the years it touched.

    The new rows of those years are written to a fresh folder, and one commit
    row per year then names it, all in one file.  A replayed batch that was
    committed writes nothing.  Readers take each year from its latest commit.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, years: list[int], batch_id: int) -> None:
        commits = read_if_written(self.spark, f"{self.path}/_commits")
        if not years or commits is not None and commits.where(F.col("batch_id") == batch_id).limit(1).count():
            return
        folder = f"{self.path}/v{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").partitionBy("year").parquet(folder)
        append_rows(self.spark, [(batch_id, year, folder) for year in years], "batch_id long, year int, folder string",
                    f"{self.path}/_commits")

    def read(self, years: list[int] | None = None) -> DataFrame:
        """The current rows, of some years only if these are given."""
        commits = read_if_written(self.spark, f"{self.path}/_commits")
        held = defaultdict(list)
        if commits is not None:
            latest = commits.groupBy("year").agg(F.max_by("folder", "batch_id").alias("folder"))
            for year, folder in (latest if years is None else latest.where(F.col("year").isin(years))).collect():
                held[folder].append(year)
        out = self.spark.createDataFrame([], self.schema)
        for folder, own in sorted(held.items()):
            out = out.unionByName(self.spark.read.schema(self.schema).parquet(folder).where(F.col("year").isin(own)))
        return out


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
