"""Every report in the catalog runs in full on the tables with nulls, repeated rows and
repeated keys."""

import pytest

from sluice.plans.catalog import REPORTS


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_runs_on_odd_tables(spark, odd, name):
    df = REPORTS[name](spark, odd)
    df.write.format("noop").mode("overwrite").save()
    assert df.columns and len(set(df.columns)) == len(df.columns)
