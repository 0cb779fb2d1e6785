"""Each report with a plain-SQL statement is checked against DuckDB running
that statement over the same Parquet tables."""

import pytest

from marquee.plans import reference_sql, sql_names
from marquee.plans.catalog import REPORTS
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", sql_names())
def test_matches_sql_on_odd_rows(spark, odd, name):
    df = REPORTS[name](spark, odd)
    assert_same_rows(df.collect(), df.columns, duckdb_rows(odd, reference_sql(name)))
