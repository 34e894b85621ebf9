"""Property: for any first-load cutoff, a whole-month refresh equals a full build."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanmart.operators import incremental
from loanmart.operators.activity import FACT_COLUMNS, monthly_activity
from loanmart.plans import jobs
from loanmart.plans.inputs import Inputs
from tests.fixture import write_fixture


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("refresh-fixture")))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(cutoff=st.dates(min_value=dt.date(2023, 12, 25), max_value=dt.date(2024, 2, 10)))
def test_refresh_after_any_cutoff_equals_full_build(spark, folder, tmp_path_factory, cutoff):
    loans = Inputs(spark, folder).loans
    path = str(tmp_path_factory.mktemp("fact") / "table")
    incremental.full_build_fact(spark, loans.where(loans.recording_date <= cutoff), path)
    incremental.refresh_fact(spark, loans, path)
    full = sorted(tuple(r) for r in jobs.monthly_activity_full_build(spark, folder).collect())
    assert sorted(tuple(r) for r in incremental.read_fact(spark, path).collect()) == full
    incremental.refresh_fact(spark, loans, path)
    assert sorted(tuple(r) for r in incremental.read_fact(spark, path).collect()) == full


def test_refresh_makes_a_stopped_run_and_changed_old_loans_good(spark, data_root, tmp_path):
    loans = Inputs(spark, os.path.join(data_root, "sf0.001")).loans.cache()
    path = f"{tmp_path}/fact"

    def wanted(rows):
        return sorted(map(str, monthly_activity(rows).select(*FACT_COLUMNS).collect()))

    def stored():
        return sorted(map(str, incremental.read_fact(spark, path).collect()))

    # A run that was stopped after it had written the latest months only.
    monthly_activity(loans.where("recording_month >= '2020-01-01'")).write.partitionBy("recording_month").parquet(path)
    incremental.refresh_fact(spark, loans, path)
    assert stored() == wanted(loans)
    # Old loans are added, corrected and withdrawn before the next run.
    old = loans.where("recording_month < '2015-01-01'")
    changed = loans.where("recording_month <> '2010-03-01'").withColumn(
        "mortgage_amount", F.when(F.col("recording_month") == "2011-05-01", F.col("mortgage_amount") + 1).otherwise(F.col("mortgage_amount"))
    ).unionByName(old.limit(1).withColumn("mortgage_id", F.lit("late")))
    incremental.refresh_fact(spark, changed, path)
    assert stored() == wanted(changed)


def test_refresh_sees_a_value_that_moves_to_a_neighbouring_null_column(spark):
    columns = "recording_month date, is_heloc boolean, is_interest_only boolean"
    month = dt.date(2020, 1, 1)
    before, after = (spark.createDataFrame([(month, *flags)], columns) for flags in ((True, None), (None, True)))
    assert incremental.month_digests(before) != incremental.month_digests(after)
