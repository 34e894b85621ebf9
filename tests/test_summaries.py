"""Rolling figures from merged monthly sketches against exact ones."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from loanmart.operators import summaries
from loanmart.plans import jobs
from loanmart.plans.inputs import Inputs
from loanmart.sources.versions import latest_version
from tests.conftest import sample_dir


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_errors_against_exact_figures(spark, data_root, sample):
    folder = sample_dir(data_root, sample)
    i = Inputs(spark, folder)
    names = defaultdict(set)
    for r in i.borrowers.collect():
        name = " ".join(r.borrower_name.split())
        if name:
            names[r.mortgage_id].add(name.casefold())
    amounts, people = defaultdict(list), defaultdict(set)
    for r in i.loans.select("mortgage_id", "borrower_state_code", "recording_month", "mortgage_amount").collect():
        key = r.borrower_state_code, r.recording_month.year * 12 + r.recording_month.month
        amounts[key].append(float(r.mortgage_amount))
        people[key] |= names[r.mortgage_id]

    found = jobs.rolling_borrowers_and_amounts(spark, folder).collect()
    assert len(found) == len(amounts)
    close = 0
    for r in found:
        last = r.recording_month.year * 12 + r.recording_month.month
        window = [(r.state_code, month) for month in range(last - 11, last + 1) if (r.state_code, month) in amounts]
        values, borrowers = [x for key in window for x in amounts[key]], len(set().union(*(people[key] for key in window)))
        assert r.num_rows == len(values)
        assert abs(r.approx_borrowers - borrowers) <= 0.1 * borrowers
        close += abs(r.approx_borrowers - borrowers) <= 0.05 * borrowers
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            assert value in values
            assert sum(x < value for x in values) <= (q + 0.02) * len(values) and sum(x <= value for x in values) >= (q - 0.02) * len(values)
    assert close >= 0.99 * len(found)


def test_only_changed_months_are_replaced(spark, tmp_path):
    schema = "recording_month date, state_code string, amount double, name string"
    january, february, march = (dt.date(2024, month, 1) for month in (1, 2, 3))
    rows = [(january, "TX", 1.0, None), (january, "TX", None, "a"), (february, "TX", 5.0, None), (march, "FL", 7.0, None)]
    path = str(tmp_path / "summaries")
    summaries.refresh_summaries(spark, spark.createDataFrame(rows, schema), path)
    before = latest_version(spark, path)
    changed = [*rows[:3], (february, "TX", None, "a"), (february, "TX", None, "b")]
    summaries.refresh_summaries(spark, spark.createDataFrame(changed, schema), path)
    after = latest_version(spark, path)
    assert after.sides["2024-01-01"] == before.sides["2024-01-01"] and after.sides["2024-02-01"] != before.sides["2024-02-01"]
    found = summaries.rolling_borrowers_and_amounts(summaries.read_summaries(spark, path)).collect()
    assert sorted(map(tuple, found)) == [("TX", january, 1, 1.0, 1.0, 1.0), ("TX", february, 2, 2.0, 1.0, 5.0)]
    summaries.refresh_summaries(spark, spark.createDataFrame([], schema), path)
    assert summaries.rolling_borrowers_and_amounts(summaries.read_summaries(spark, path)).count() == 0
