"""A stored fact changes in one step, wherever a refresh is stopped."""

from __future__ import annotations

import pytest

from loanmart.operators import incremental
from loanmart.operators.activity import FACT_COLUMNS, monthly_activity
from loanmart.plans.inputs import Inputs
from loanmart.sources import versions
from tests.fixture import write_fixture


def rows(df):
    return sorted(map(str, df.select(*FACT_COLUMNS).collect()))


@pytest.mark.parametrize("reached", ["nothing", "one month", "all months"])
def test_readers_see_the_old_fact_until_a_refresh_is_complete(spark, tmp_path, monkeypatch, reached):
    loans = Inputs(spark, write_fixture(spark, str(tmp_path / "feed"))).loans
    changed = loans.withColumn("mortgage_amount", loans.mortgage_amount + 1)
    path = str(tmp_path / "fact")
    incremental.refresh_fact(spark, loans, path)
    before = rows(incremental.read_fact(spark, path))
    write = versions.replace_partitions

    def stopped(df, folder, *columns):
        if folder.endswith("/data") and reached == "one month":
            write(df.where("recording_month = DATE'2024-01-01'"), folder, *columns)
        if folder.endswith("/data") and reached == "all months":
            return write(df, folder, *columns)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(versions, "replace_partitions", stopped)
        with pytest.raises(KeyboardInterrupt):
            incremental.refresh_fact(spark, changed, path)
    assert rows(incremental.read_fact(spark, path)) == before
    incremental.refresh_fact(spark, changed, path)
    assert rows(incremental.read_fact(spark, path)) == rows(monthly_activity(changed)) != before


def test_months_that_leave_and_return(spark, tmp_path):
    loans = Inputs(spark, write_fixture(spark, str(tmp_path / "feed"))).loans
    path = str(tmp_path / "fact")
    for some in (loans, loans.where("recording_month > DATE'2024-01-01'"), loans.where("false"), loans):
        incremental.refresh_fact(spark, some, path)
        assert rows(incremental.read_fact(spark, path)) == rows(monthly_activity(some))
    versions.name_versioned(spark, path, "recording_month", FACT_COLUMNS, "fact_by_name")
    try:
        assert rows(spark.table("fact_by_name")) == rows(monthly_activity(loans))
        incremental.refresh_fact(spark, loans.where("recording_month > DATE'2024-01-01'"), path)
        assert rows(spark.table("fact_by_name")) == rows(incremental.read_fact(spark, path))
    finally:
        spark.sql("DROP VIEW fact_by_name")
