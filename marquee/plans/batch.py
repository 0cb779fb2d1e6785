"""All warehouse reports as one batch that can be resumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.catalog import WAREHOUSE_REPORTS
from marquee.sources.releases import Run, default_store
from marquee.sources.warehouse import TABLES, table_path


def report_batch_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write each warehouse report and return ``(report_name, row_count)``.

    The reports take the place of those of the last run all at once, when the
    last of them is written.  A run that was stopped goes on with the reports
    that it lacks, unless a table has changed since; then all are made anew.
    """
    run = Run(spark, store or default_store(spark, root, "warehouse-reports"), [table_path(root, t) for t in TABLES])
    for name, report in WAREHOUSE_REPORTS.items():
        run.table(name, lambda: report(spark, root))
    counts = run.release().row_counts()
    return spark.createDataFrame([(name, counts[name]) for name in WAREHOUSE_REPORTS], "report_name string, row_count long")
