"""Competitive strength of lenders against the linear equations that define it."""

from __future__ import annotations

import numpy as np
import pytest

from loanmart.operators.strength import lender_competitive_strength
from loanmart.plans import jobs

FLOWS = "from_lender_id string, to_lender_id string, num_loans long"


def solved(flows):
    """{lender: (score, won, lost)} from numpy's solution of the equations."""
    flows = [f for f in flows if f[0] is not None and f[1] is not None]
    names = sorted({n for a, b, _ in flows for n in (a, b)})
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    won = np.zeros((n, n))
    for loser, winner, loans in flows:
        if loser != winner:
            won[at[loser], at[winner]] += loans
    lost = won.sum(axis=1)
    passes = np.array([row / total if total else np.full(n, 1 / n) for row, total in zip(won, lost)])
    scores = np.linalg.solve(np.eye(n) - 0.85 * passes.T, np.full(n, 0.15 / n))
    return {name: (pytest.approx(scores[i], rel=1e-9), won[:, i].sum(), lost[i]) for name, i in at.items()}


def found(df):
    return {r.lender_id: (r.score, r.num_won, r.num_lost) for r in df.collect()}


def test_scores_solve_the_equations(spark):
    flows = [("a", "b", 5), ("b", "a", 1), ("a", "c", 2), ("c", "d", 9), ("e", "e", 4), ("f", "a", 1), ("b", "b", 7), (None, "a", 3), ("a", None, 3)]
    result = found(lender_competitive_strength(spark.createDataFrame(flows, FLOWS)))
    assert result == solved(flows) and sum(r[0] for r in result.values()) == pytest.approx(1)
    doubled = found(lender_competitive_strength(spark.createDataFrame([(a, b, 2 * n) for a, b, n in flows], FLOWS)))
    assert {k: v[0] for k, v in doubled.items()} == pytest.approx({k: v[0] for k, v in result.items()})


def test_two_lenders_that_only_trade_with_each_other(spark):
    flows = [("a", "b", 1), ("b", "a", 1)]
    assert found(lender_competitive_strength(spark.createDataFrame(flows, FLOWS))) == solved(flows)


def test_no_flows(spark):
    assert lender_competitive_strength(spark.createDataFrame([], FLOWS)).count() == 0


def test_strength_of_recorded_lenders(spark, data_root):
    flows = [(r.from_lender_id, r.to_lender_id, r.num_loans) for r in jobs.lender_succession_flows(spark, f"{data_root}/sf0.001").collect()]
    assert found(jobs.lender_competitive_strength(spark, f"{data_root}/sf0.001")) == solved(flows)
