"""Each folder query against its DuckDB statement, at two scales and on the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import diff, duck, duck_columns, duck_rows, is_sorted, spark_rows
from tripmart.plans import folder
from tripmart.plans.folder_sql import named_sql

QUERIES = sorted(named_sql())


def check(spark, path, name):
    """Same columns, types and rows, in the same order where the statement sorts them."""
    fn = getattr(folder, {"raw_to_daily_metrics": "daily_metrics_from_raw"}.get(name, name))
    result, con, sql = fn(spark, path), duck(path), named_sql()[name]
    assert result.dtypes == duck_columns(con, sql)
    problem = diff(duck_rows(con, sql), spark_rows(result), in_order=is_sorted(sql))
    assert problem is None, problem


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, small_folder, name):
    check(spark, small_folder, name)


@pytest.mark.parametrize("name", QUERIES)
def test_odd_tables_match_sql(spark, odd_folder, name):
    check(spark, odd_folder, name)
