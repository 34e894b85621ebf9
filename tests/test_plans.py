"""Physical-plan properties that keep the jobs safe at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from loanmart.operators import staging
from loanmart.plans import jobs
from loanmart.plans.inputs import Inputs
from loanmart.streaming.sources import raw_stream_schema
from tests.conftest import sample_dir

# Jobs whose plans are checked; jobs that write tables or iterate are covered
# by their own tests.
PLANNED = [
    "stage_mortgages", "stage_signers", "enrich_mortgages", "mortgage_borrowers",
    "mortgage_property_links", "signer_represented_entities", "incremental_new_rows",
    "null_key_violations", "duplicate_key_violations", "relationship_violations", "range_violations",
    "length_violations", "duplicate_property_links", "raw_duplicate_summary", "repeated_mortgage_ids",
    "report_market_trend", "report_geography", "report_loan_types", "activity_rollup_state_county",
    "loan_type_pivot", "activity_calendar_fill", "lender_activity_monthly", "top_lenders_by_state",
    "lender_market_share", "lender_concentration_index", "lender_first_appearance", "lender_name_mismatch",
    "approx_heavy_lenders", "flag_prevalence_by_year", "borrower_address_resolution", "state_yoy_growth", "state_rolling_12m_volume",
    "median_amount_by_county_year", "loan_term_distribution", "maturity_schedule", "satisfaction_by_vintage",
    "blanket_loan_summary", "borrower_registry_state_mismatch", "amount_outliers_by_county",
    "recording_lag_by_state", "property_loan_history", "refinance_intervals", "open_liens_per_property",
    "property_link_coverage", "property_density_grid", "multi_loan_borrowers", "signers_per_mortgage",
    "notary_activity", "top_represented_entities", "person_signer_matches", "company_directory",
    "approx_distinct_borrowers_by_month", "approx_amount_quantiles_by_state", "audit_sample_by_state",
    "monthly_volume_forecast", "mortgage_amount_anomaly",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", [*PLANNED, "fact", "rejects"])
def test_no_cartesian_products_or_row_udfs(spark, data_root, name):
    folder = sample_dir(data_root, "sf0.001")
    plan = plan_text(getattr(jobs, name)(spark, folder) if name in PLANNED else getattr(Inputs(spark, folder), name))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, f"{name} plans a {operator}"


def test_fact_has_no_expand_and_prunes_the_scan(spark, data_root):
    plan = plan_text(Inputs(spark, sample_dir(data_root, "sf0.001")).fact)
    assert "Expand" not in plan
    mortgage_scan = next(block for block in plan.split("\n\n") if "mortgages.parquet" in block)
    assert "PushedFilters: [IsNotNull(id)" in mortgage_scan
    assert "document_id" not in mortgage_scan and "borrower_names" not in mortgage_scan


def test_fact_keeps_no_median_per_mortgage(spark, data_root):
    plan = plan_text(Inputs(spark, sample_dir(data_root, "sf0.001")).fact)
    medians = [block for block in plan.split("\n\n") if "percentile(" in block and "Keys" in block]
    assert medians and not any("mortgage_id" in line for block in medians for line in block.split("\n") if line.startswith("Keys"))


@pytest.mark.parametrize("name", ["notary_activity", "lender_first_appearance", "top_represented_entities"])
def test_distinct_counts_do_not_multiply_rows(spark, data_root, name):
    assert "Expand" not in plan_text(getattr(jobs, name)(spark, sample_dir(data_root, "sf0.001")))


def test_mortgage_parsing_is_not_compiled_into_one_long_method(spark):
    row = {"id": "m", "recording_date": "2024-01-01", "lender_id": "l", "is_heloc": "t", "borrower_names": ["A B"]}
    schema = raw_stream_schema("mortgages")
    staged = staging.stage_mortgages(spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    # A star marks the steps that Spark compiles together.
    parsing = [line for line in plan.splitlines() if "Project" in line and "is_heloc" in line]
    assert parsing and not any("*(" in line for line in parsing)
    assert staged.first().borrower_names_array == ["A B"]
