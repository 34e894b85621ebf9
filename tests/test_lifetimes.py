"""Payoffs, liens open at once and payoff curves against DuckDB and hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from loanmart.operators import lifetimes
from loanmart.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import duck, sample_dir

CASES = [(jobs.property_peak_liens, lifetimes.PROPERTY_PEAK_LIENS_SQL), (jobs.loan_payoff_curves, lifetimes.LOAN_PAYOFF_CURVES_SQL)]
LOANS = "mortgage_id string, recording_date date, maturity_date date, satisfaction_id string, property_address_ids_array array<string>"


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, sample, job, sql):
    folder = sample_dir(data_root, sample)
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).fetchall())


def day(text):
    return text and dt.date.fromisoformat(text)


def test_hand_worked_loans(spark):
    rows = [
        ("a", "2020-01-10", "2020-03-01", None, ["p", "p", "", None]), ("a", "2020-01-05", None, None, ["p"]),
        ("b", "2020-02-01", None, "s1", ["p", "q"]), ("c", "2020-03-01", None, None, ["p"]),
        ("d", "2020-02-01", None, "unknown", ["p"]), ("e", "2020-02-01", "2020-02-01", None, ["r"]), ("f", "2020-02-01", None, None, None),
    ]
    mortgages = spark.createDataFrame([(m, day(a), day(b), s, p) for m, a, b, s, p in rows], LOANS)
    paid = [("s1", "04/15/2020"), ("s1", "2020-04-10"), ("s1", "n/a"), (None, "2020-01-01")]
    satisfactions = spark.createDataFrame(paid, "id string, recording_date string")
    peaks = {r.property_address_id: tuple(r)[1:] for r in lifetimes.property_peak_liens(mortgages, satisfactions).collect()}
    # On March 1 one loan matures and another begins, so two stay open until the payoff.
    assert peaks == {"p": (2, day("2020-02-01"), day("2020-04-10")), "q": (1, day("2020-02-01"), day("2020-04-10"))}
    curves = lifetimes.loan_payoff_curves(mortgages, satisfactions, as_of="2020-12-31").collect()
    # a, b, c, e and f are at risk after two months; b is paid off then.
    assert [tuple(r) for r in curves] == [(2020, 2, 5, 1, 0.8)]
    assert lifetimes.loan_payoff_curves(mortgages.limit(0), satisfactions, as_of="2020-12-31").count() == 0
