"""Jobs that publish tables and reports for others to read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import areas, theaters
from marquee.sources.releases import Run, default_store
from marquee.sources.warehouse import Warehouse, table_path

SHARED_INPUTS = ["fact_movie_performance", "dim_market", "fact_theater_operations", "dim_theater", "dim_time"]

# Report -> the shared table that it is made from, and how.
SHARED_REPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "balanced_theaters": ("theater_year_metrics", theaters.balanced_of),
    "theater_year_benchmarks": ("theater_year_metrics", theaters.benchmarks_of),
    "theater_invalid_records": ("theater_year_metrics", theaters.invalid_of),
    "area_demand_signal": ("area_source_signal", areas.demand_of),
}


def report_tables_publish(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish the theater-year and area-year tables and the four reports made
    from them, all at once; one row for each with its row count.

    The reports read the written tables, not the facts, so they agree with each
    other even when facts arrive meanwhile.  Until this run is finished, readers
    of ``store`` (:func:`marquee.sources.releases.current_release`) see the
    tables and reports of the run before.
    """
    run = Run(spark, store or default_store(spark, root, "report-tables"), [table_path(root, t) for t in SHARED_INPUTS])
    wh = Warehouse(spark, root)
    shared = {
        "theater_year_metrics": run.table("theater_year_metrics", lambda: theaters.theater_year_table(wh)),
        "area_source_signal": run.table("area_source_signal", lambda: areas.area_source_table(wh)),
    }
    for name, (source, make) in SHARED_REPORTS.items():
        run.table(name, lambda: make(shared[source]))
    counts = run.release().row_counts()
    rows = [(name, SHARED_REPORTS.get(name, (None,))[0], counts[name]) for name in [*shared, *SHARED_REPORTS]]
    return spark.createDataFrame(rows, "name string, source string, row_count long")
