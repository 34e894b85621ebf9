"""Sketches and samples checked against exact answers computed with DuckDB."""

from __future__ import annotations

import math

from loanmart.operators.activity import LOANS_SQL_CTE
from loanmart.operators.enrichment import ENRICHED_SQL_CTE
from loanmart.operators.staging import STAGED_TABLES_SQL
from loanmart.plans import jobs
from tests.conftest import duck, sample_dir

LOANS = STAGED_TABLES_SQL + ENRICHED_SQL_CTE + LOANS_SQL_CTE


def test_approx_distinct_borrowers(spark, data_root):
    folder = sample_dir(data_root, "sf0.1")
    exact = dict(
        duck(folder).execute(
            STAGED_TABLES_SQL
            + ", b AS (SELECT date_trunc('month', recording_date)::DATE AS m, unnest(borrower_names_array) AS n "
            "FROM stage_mortgages) SELECT m, count(DISTINCT upper(regexp_replace(regexp_replace(n, '^\\s+|\\s+$', '', 'g'), "
            "'\\s+', ' ', 'g'))) FROM b WHERE n IS NOT NULL AND trim(n) <> '' GROUP BY m"
        ).fetchall()
    )
    got = {r.recording_month: r.approx_borrowers for r in jobs.approx_distinct_borrowers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = sorted(abs(got[m] - exact[m]) / exact[m] for m in exact)
    assert errors[-1] <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_approx_quantiles_rank_error(spark, data_root):
    folder = sample_dir(data_root, "sf0.1")
    amounts = {}
    for state, amount in duck(folder).execute(LOANS + " SELECT borrower_state_code, mortgage_amount::DOUBLE FROM loans").fetchall():
        amounts.setdefault(state, []).append(amount)
    for r in jobs.approx_amount_quantiles_by_state(spark, folder).collect():
        values = amounts[r.state_code]
        assert r.num_rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            below = sum(x < v for x in values) / len(values)
            at_or_below = sum(x <= v for x in values) / len(values)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_heavy_lenders_bounds(spark, data_root):
    folder = sample_dir(data_root, "sf0.1")
    counts = dict(duck(folder).execute(LOANS + " SELECT lender_id, count(*) FROM loans WHERE lender_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.lender_id: r.est_share for r in jobs.approx_heavy_lenders(spark, folder).collect()}
    for lender, n in counts.items():
        share = n / total
        if share >= 0.012:
            assert lender in got
        if share < 0.008:
            assert lender not in got
        if lender in got:
            assert abs(got[lender] - share) <= 0.002


def test_audit_sample_is_reproducible_and_sized(spark, data_root):
    folder = sample_dir(data_root, "sf0.1")
    first = sorted(tuple(r) for r in jobs.audit_sample_by_state(spark, folder).collect())
    assert first == sorted(tuple(r) for r in jobs.audit_sample_by_state(spark, folder).collect())
    pairs = duck(folder).execute(LOANS + " SELECT DISTINCT mortgage_id, borrower_state_code FROM loans").fetchall()
    assert set(first) <= set(pairs)
    per_state = {}
    for _, s in pairs:
        per_state[s] = per_state.get(s, 0) + 1
    chosen = {}
    for _, s in first:
        chosen[s] = chosen.get(s, 0) + 1
    for s, n in per_state.items():
        p = 0.01
        assert abs(chosen.get(s, 0) - p * n) <= 3 * math.sqrt(n * p * (1 - p)) + 1
