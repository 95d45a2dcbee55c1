"""Every job that has reference SQL returns the same rows as that SQL."""

import pytest

from compare import diff, duckdb_rows, spark_rows
from quire.plans import jobs, reference_sql

NAMES = sorted(reference_sql.all_sql())


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_tables, name):
    df = getattr(jobs, name)(spark, small_tables)
    cols, expected = duckdb_rows(reference_sql.all_sql()[name], small_tables)
    got = spark_rows(df)
    assert cols == df.columns
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_tables, name):
    df = getattr(jobs, name)(spark, odd_tables)
    _, expected = duckdb_rows(reference_sql.all_sql()[name], odd_tables)
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
