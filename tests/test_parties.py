"""Recurring groups against a count of every pair and triple."""

from __future__ import annotations

import pytest

from loanmart.operators import parties
from loanmart.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import duck, sample_dir


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, sample):
    folder = sample_dir(data_root, sample)
    assert_same_rows(jobs.recurring_party_groups(spark, folder), duck(folder).execute(parties.RECURRING_PARTY_GROUPS_SQL).fetchall())


def test_hand_worked_groups(spark):
    always, often = ["A", "B", "C"], ["A", "B", "D"]
    loans = {f"m{k}": always if k < 2 else often if k < 4 else ["A", "C"] for k in range(6)}
    rows = [(loan, party) for loan, named in loans.items() for party in named]
    found = parties.recurring_party_groups(spark.createDataFrame(rows, "mortgage_id string, party string"), least=2).collect()
    assert sorted((r.party_1, r.party_2, r.party_3 or "", r.num_mortgages) for r in found) == [
        ("A", "B", "", 4), ("A", "B", "C", 2), ("A", "B", "D", 2), ("A", "C", "", 4), ("A", "D", "", 2), ("B", "C", "", 2), ("B", "D", "", 2),
    ]
