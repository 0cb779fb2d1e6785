"""Shared storage for materialised intermediates and written outputs.

On a cluster, intermediate tables must live in storage every executor can
reach and that outlives any one executor: the folder the session names in
``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).  Only a
local-mode session without that setting gets a fresh private temp folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


#: Paths named inside the innermost :func:`temporary_tables`.
_named: ContextVar[list[str] | None] = ContextVar("named", default=None)
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one up for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (e.g. on HDFS or object storage)")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if _named.get() is not None:
        _named.get().append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Tables at paths that :func:`new_path` names inside the block are deleted at
    its end, and each query's shuffle files as soon as it has run.  What is needed
    later has to be written to a path named before."""
    paths: list[str] = []
    token, before = _named.set(paths), spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
        _named.reset(token)
        for path in paths:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into reliable checkpoint storage and cut its
    lineage, so every later reader scans the stored rows and a lost executor
    costs no recomputation of the upstream joins."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and
    return the written table.  Nothing is overwritten or deleted: a rerun
    writes to a new path (see :func:`new_path`)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(spark: SparkSession, rows: list[tuple], kind: str, path: str):
    """Add a few rows to the table at ``path`` as one file, which appears as a
    whole: readers see all of the rows or none."""
    spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
