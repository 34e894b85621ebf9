"""Staging, enrichment, dimensions and the fact against their DuckDB statements,
on the sf0.01 sample and on the odd sample (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from loanmart.operators import activity, dimensions, enrichment, staging
from loanmart.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import duck, sample_dir

CASES = [
    (jobs.stage_mortgages, staging.STAGED_MORTGAGES_SQL),
    (jobs.stage_addresses, staging.STAGED_ADDRESSES_SQL),
    (jobs.stage_lenders, staging.STAGED_LENDERS_SQL),
    (jobs.stage_persons, staging.STAGED_PERSONS_SQL),
    (jobs.stage_signers, staging.STAGED_SIGNERS_SQL),
    (jobs.staging_rejects, staging.STAGING_REJECTS_SQL),
    (jobs.enrich_mortgages, enrichment.ENRICHED_MORTGAGES_SQL),
    (jobs.mortgage_borrowers, enrichment.MORTGAGE_BORROWERS_SQL),
    (jobs.mortgage_property_links, enrichment.PROPERTY_LINKS_SQL),
    (jobs.signer_represented_entities, enrichment.REPRESENTED_ENTITIES_SQL),
    (jobs.lender_dimension, dimensions.LENDER_DIMENSION_SQL),
    (jobs.property_dimension, dimensions.PROPERTY_DIMENSION_SQL),
    (jobs.monthly_activity_full_build, activity.MONTHLY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, sample, job, sql):
    folder = sample_dir(data_root, sample)
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).fetchall())
