import datetime as dt
import random

import pytest

from marquee.plans import reference_sql
from marquee.sources.storage import new_path
from marquee.sources.warehouse import SCHEMAS, table_path
from marquee.streaming import incremental
from marquee.streaming.incremental import IncrementalWarehouse, warehouse_incremental_run
from tests.builders import money, write_warehouse
from tests.compare import assert_same_rows, duckdb_rows

NAMES = ["theater_year_metrics", "area_source_signal"]


def facts(seed):
    """Rows in order of arrival, some late, some without a known day."""
    rng = random.Random(seed)
    movies, theaters = [], []
    for i in range(120):
        at = dt.datetime(2018, 1, 1) + dt.timedelta(days=10 * i)
        day = (at - dt.timedelta(days=rng.choice([1, 2, 400]))).strftime("%Y%m%d")
        day = rng.choice([int(day)] * 9 + [-1])
        movies.append((rng.randint(1, 5), day, rng.choice([1, 2, 0]), money(rng.randint(-5, 90)), rng.choice([None, 3, 8]), at))
        theaters.append((rng.randint(1, 4), day, money(rng.randint(1, 50)), rng.randint(0, 70), money(50), at))
    return movies, theaters


def warehouse(spark, movies, theaters):
    return write_warehouse(spark, {
        "dim_market": [(1, "Town"), (2, "City")],
        "dim_theater": [(k, None, f"House {k % 2}", None, None, "town") for k in (1, 2, 3)],
        "fact_movie_performance": movies, "fact_theater_operations": theaters})


def state(spark, root, store):
    kept = IncrementalWarehouse(spark, root, store)
    for name in NAMES:
        df = kept.table(name)
        assert_same_rows(df.collect(), df.columns, duckdb_rows(root, reference_sql(name)))
    assert kept.quarantine("fact_movie_performance").where("time_key <> -1").count() == 0
    return (sorted(map(tuple, kept.row_counts().collect())), kept.quarantine("fact_movie_performance").count(),
            sorted(map(str, kept.table("fact_theater_operations").collect())))


def test_any_split_and_any_stop_give_the_same_tables(spark, monkeypatch):
    movies, theaters = facts(3)
    root = warehouse(spark, movies, theaters)
    once, split = new_path(spark, "once"), new_path(spark, "split")
    warehouse_incremental_run(spark, root, once, splits=[])
    want = state(spark, root, once)
    assert want[1] == sum(r[1] == -1 for r in movies) and len(want[2]) == sum(r[1] != -1 for r in theaters)
    make, calls = incremental.YEARLY["area_source_signal"], []

    def stopping(wh):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return make[0](wh)

    monkeypatch.setitem(incremental.YEARLY, "area_source_signal", (stopping, make[1]))
    splits = [theaters[50][-1], dt.datetime(2020, 3, 3)]
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse_incremental_run(spark, root, split, splits)
    warehouse_incremental_run(spark, root, split, splits)
    assert state(spark, root, split) == want


def test_later_rows_change_only_their_years(spark):
    movies, theaters = facts(4)
    root, store = warehouse(spark, movies, theaters), new_path(spark, "later")
    warehouse_incremental_run(spark, root, store, splits=[])
    before = {(p.table, p.year): p.folder for p in IncrementalWarehouse(spark, root, store).parts if p.table in NAMES}
    newest = theaters[-1][-1]
    more = [(1, 20180505, money(7), 5, money(50), newest), (2, 20180506, money(8), 5, money(50), newest + dt.timedelta(days=3))]
    (spark.createDataFrame(more, SCHEMAS["fact_theater_operations"]).coalesce(1)
     .write.mode("append").parquet(table_path(root, "fact_theater_operations")))
    warehouse_incremental_run(spark, root, store, splits=[])
    state(spark, root, store)
    after = {(p.table, p.year): p.folder for p in IncrementalWarehouse(spark, root, store).parts if p.table in NAMES}
    last = theaters[-1][1] // 10000 if theaters[-1][1] > 0 else 2018
    same = {key for key in before if before[key] == after[key]}
    assert {year for _, year in set(before) - same} <= {2018, last, movies[-1][1] // 10000}
    assert same


def test_no_facts(spark):
    assert warehouse_incremental_run(spark, write_warehouse(spark, {})).count() == 0
