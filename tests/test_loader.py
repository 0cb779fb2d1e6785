"""Typed loading: declared schema, refusal of missing or mistyped columns."""

import datetime as dt
import tempfile

import pytest

from marquee.plans.quality import star_schema_load
from marquee.sources.warehouse import SchemaMismatch, Warehouse, read_table, table_path
from tests.builders import write_warehouse


def test_load_summary_counts_repeats_and_null_keys(spark):
    facts = [
        (1, 20160101, 10, None, 5, dt.datetime(2016, 1, 2)),
        (1, 20160101, 10, None, 5, dt.datetime(2016, 1, 2)),
        (None, 20160101, 10, None, None, dt.datetime(2016, 1, 2)),
    ]
    root = write_warehouse(spark, {"fact_movie_performance": facts})
    out = tempfile.mkdtemp(prefix="marquee-load-") + "/run"
    rows = {r["table_name"]: r for r in star_schema_load(spark, root, out=out).collect()}
    f = rows["fact_movie_performance"]
    assert (f["row_count"], f["distinct_row_count"], f["key_null_rows"]) == (3, 2, 1)
    assert rows["dim_movie"]["row_count"] == 0
    assert spark.read.parquet(f"{out}/fact_movie_performance").count() == 3


def test_mistyped_column_fails(spark):
    root = tempfile.mkdtemp(prefix="marquee-bad-")
    # A market table whose key is stored as text: must be refused, not coerced.
    spark.createDataFrame([("101", "X")], "market_key string, market_name string").write.parquet(
        table_path(root, "dim_market"))
    with pytest.raises(SchemaMismatch, match="market_key"):
        read_table(spark, root, "dim_market")


def test_missing_column_fails(spark):
    root = tempfile.mkdtemp(prefix="marquee-bad-")
    spark.createDataFrame([(101,)], "market_key long").write.parquet(table_path(root, "dim_market"))
    with pytest.raises(SchemaMismatch, match="missing column market_name"):
        Warehouse(spark, root).table("dim_market")


def test_lossless_widening_is_accepted(spark):
    root = tempfile.mkdtemp(prefix="marquee-wide-")
    spark.createDataFrame([(101, "X")], "market_key int, market_name string").write.parquet(
        table_path(root, "dim_market"))
    df = read_table(spark, root, "dim_market")
    assert dict(df.dtypes)["market_key"] == "bigint"
