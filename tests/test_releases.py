import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.plans import areas, batch, reference_sql, theaters
from marquee.plans.catalog import WAREHOUSE_REPORTS
from marquee.plans.publishing import SHARED_REPORTS, report_tables_publish
from marquee.sources.releases import Run, current_release
from marquee.sources.storage import new_path
from marquee.sources.warehouse import SCHEMAS, table_path
from tests.builders import money, write_warehouse
from tests.compare import assert_same_rows, duckdb_rows


def small_warehouse(spark):
    at = dt.datetime(2020, 1, 3)
    return write_warehouse(spark, {
        "dim_market": [(1, "Town")],
        "dim_theater": [(5, "TS-1", "Palace", None, None, "town")],
        "dim_movie": [(7, "Film", 90, "en", "PG", None, "Drama", None, 2019, None, None)],
        "fact_movie_performance": [(7, 20200102, 1, money(100), 10, at)],
        "fact_theater_operations": [(5, 20200102, money(50), 20, money(80), at)],
    })


def add_operations(spark, root, revenue):
    row = (5, 20210102, money(revenue), 30, money(90), dt.datetime(2021, 1, 3))
    (spark.createDataFrame([row], SCHEMAS["fact_theater_operations"]).coalesce(1)
     .write.mode("append").parquet(table_path(root, "fact_theater_operations")))


def test_published_tables_and_reports_hold_what_their_sql_says(spark, sf001):
    store = new_path(spark, "store")
    rows = {r["name"]: (r["source"], r["row_count"]) for r in report_tables_publish(spark, sf001, store).collect()}
    names = ["theater_year_metrics", "area_source_signal", *SHARED_REPORTS]
    assert list(rows) == names
    release = current_release(spark, store)
    for name in names:
        df = release.table(name)
        sql = duckdb_rows(sf001, reference_sql(name))
        assert_same_rows(df.collect(), df.columns, sql)
        assert rows[name] == (SHARED_REPORTS.get(name, (None,))[0], len(sql[1]))


def test_new_facts_change_nothing_until_the_next_run_replaces_all(spark):
    root, store = small_warehouse(spark), new_path(spark, "store")
    report_tables_publish(spark, root, store)
    before = current_release(spark, store)
    add_operations(spark, root, 70)
    assert [r["year"] for r in current_release(spark, store).table("theater_year_metrics").collect()] == [2020]
    report_tables_publish(spark, root, store)
    after = current_release(spark, store)
    assert sorted(r["year"] for r in after.table("theater_year_metrics").collect()) == [2020, 2021]
    assert after.table("area_source_signal").where("year = 2021").count() == 1
    report_tables_publish(spark, root, store)
    assert current_release(spark, store).table("theater_year_metrics").count() == 2
    assert before.table("theater_year_metrics").count() == 1  # readers of the old tables go on


def test_a_stopped_run_leaves_the_old_tables_and_is_resumed(spark, monkeypatch):
    root, store = small_warehouse(spark), new_path(spark, "store")
    report_tables_publish(spark, root, store)
    add_operations(spark, root, 70)
    made = []
    theater_years, area_years = theaters.theater_year_table, areas.area_source_table

    def stop(wh):
        raise RuntimeError("stopped")

    monkeypatch.setattr(theaters, "theater_year_table", lambda wh: made.append(1) or theater_years(wh))
    monkeypatch.setattr(areas, "area_source_table", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        report_tables_publish(spark, root, store)
    assert current_release(spark, store).table("theater_year_metrics").count() == 1
    monkeypatch.setattr(areas, "area_source_table", area_years)
    report_tables_publish(spark, root, store)
    assert current_release(spark, store).table("theater_year_metrics").count() == 2
    assert len(made) == 1


def test_readers_take_all_tables_of_one_run(spark):
    root, store = small_warehouse(spark), new_path(spark, "store")
    assert current_release(spark, store) is None
    for n in (1, 2):
        run = Run(spark, store, [table_path(root, "dim_market")])
        for name in ("a", "b"):
            run.table(name, lambda: spark.range(n).select(F.lit(n).alias("run")))
        held = current_release(spark, store)
        assert held is None if n == 1 else held.row_counts() == {"a": 1, "b": 1}
        run.release()
    assert current_release(spark, store).row_counts() == {"a": 2, "b": 2}


def test_batch_writes_every_report_once_even_after_a_stop(spark, monkeypatch):
    root, store, made = small_warehouse(spark), new_path(spark, "store"), []
    some = {"market_cumulative_share", "balanced_theaters", "theater_year_running_totals"}

    def counted(name, report):
        def run(spark, root):
            made.append(name)
            if made == ["theater_year_running_totals", "market_cumulative_share"]:
                raise RuntimeError("stopped")
            return report(spark, root)
        return run

    reports = {name: counted(name, report) for name, report in WAREHOUSE_REPORTS.items() if name in some}
    monkeypatch.setattr(batch, "WAREHOUSE_REPORTS", reports)
    with pytest.raises(RuntimeError, match="stopped"):
        batch.report_batch_run(spark, root, store)
    assert current_release(spark, store) is None
    first = {r["report_name"]: r["row_count"] for r in batch.report_batch_run(spark, root, store).collect()}
    assert set(first) == some and made.count("theater_year_running_totals") == 1
    assert current_release(spark, store).row_counts() == first
    add_operations(spark, root, 70)
    second = {r["report_name"]: r["row_count"] for r in batch.report_batch_run(spark, root, store).collect()}
    assert second == {**first, "theater_year_running_totals": 2, "balanced_theaters": second["balanced_theaters"]}
    assert current_release(spark, store).row_counts() == second


def test_batch_covers_all_reports(spark):
    counts = batch.report_batch_run(spark, small_warehouse(spark)).collect()
    assert [r["report_name"] for r in counts] == list(WAREHOUSE_REPORTS)
