"""Quality checks, profiles and incremental selection against DuckDB statements."""

from __future__ import annotations

import pytest

from loanmart.operators import activity, incremental, profiling, quality
from loanmart.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import duck, sample_dir

CASES = [
    (jobs.null_key_violations, quality.NULL_KEY_VIOLATIONS_SQL),
    (jobs.duplicate_key_violations, quality.DUPLICATE_KEY_VIOLATIONS_SQL),
    (jobs.relationship_violations, quality.RELATIONSHIP_VIOLATIONS_SQL),
    (jobs.range_violations, quality.RANGE_VIOLATIONS_SQL),
    (jobs.length_violations, quality.LENGTH_VIOLATIONS_SQL),
    (jobs.duplicate_property_links, quality.DUPLICATE_PROPERTY_LINKS_SQL),
    (jobs.quality_report, quality.QUALITY_REPORT_SQL),
    (jobs.raw_duplicate_summary, profiling.RAW_DUPLICATE_SUMMARY_SQL),
    (jobs.repeated_mortgage_ids, profiling.REPEATED_MORTGAGE_IDS_SQL),
    (jobs.incremental_new_rows, incremental.INCREMENTAL_NEW_ROWS_SQL),
]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, sample, job, sql):
    folder = sample_dir(data_root, sample)
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).fetchall())


def test_quality_report_has_38_checks(spark, data_root):
    report = jobs.quality_report(spark, sample_dir(data_root, "sf0.001"))
    assert report.count() == 38 == len(quality.check_catalog())


def test_month_refresh_equals_full_build(spark, data_root):
    folder = sample_dir(data_root, "sf0.01")
    refreshed = jobs.monthly_activity_month_refresh(spark, folder)
    assert_same_rows(refreshed, duck(folder).execute(activity.MONTHLY_ACTIVITY_SQL).fetchall())
