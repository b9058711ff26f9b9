"""Every job with a DuckDB statement of its result returns the same rows as the statement,
on the smallest tables and on the tables with nulls, repeated rows and repeated keys."""

import pytest

from sluice.plans import actions, actions_sql
from sluice.plans.catalog import REPORTS
from sluice.plans.sql_statements import all_sql
from sluice.testing.compare import compare_rows, duckdb_rows, spark_rows

JOBS = {name: REPORTS[name] for name in all_sql()}


def test_every_statement_names_a_report():
    assert set(all_sql()) <= set(REPORTS)


def _check(spark, root, name):
    cols, got = spark_rows(JOBS[name](spark, root))
    want_cols, want = duckdb_rows(all_sql()[name], root)
    assert cols == want_cols
    diff = compare_rows(got, want)
    assert diff is None, diff


@pytest.mark.parametrize("name", sorted(JOBS))
def test_small_tables(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_tables(spark, odd, name):
    _check(spark, odd, name)


@pytest.mark.parametrize("name", sorted(actions_sql.CLOCKED_SQL))
def test_clocked_jobs_at_a_fixed_clock(spark, odd, name):
    clock = 1715040000  # 2024-05-07 00:00:00 UTC, the clock the statements print
    cols, got = spark_rows(getattr(actions, name)(spark, odd, clock_epoch_s=clock))
    want_cols, want = duckdb_rows(actions_sql.CLOCKED_SQL[name], odd)
    assert cols == want_cols
    assert compare_rows(got, want) is None
