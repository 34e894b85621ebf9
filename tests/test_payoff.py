"""Payoff scores on loans that the model has not seen."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from loanmart.operators import payoff
from loanmart.plans.inputs import DEFAULT_AS_OF, Inputs
from tests.conftest import sample_dir


def test_held_out_loans_are_ranked_and_calibrated(spark, data_root):
    rows = payoff.payoff_rows(Inputs(spark, sample_dir(data_root, "sf0.01")).mortgages, DEFAULT_AS_OF)
    held_out = F.pmod(F.xxhash64("mortgage_id", F.lit(11)), F.lit(5)) == 0
    model = payoff.fit_payoff_model(rows.where(~held_out))
    scored = payoff.payoff_scores(model, rows.where(held_out)).join(rows.select("mortgage_id", "label"), "mortgage_id").cache()
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored) >= 0.65
    score, share = scored.agg(F.avg("score"), F.avg("label")).first()
    assert abs(score - share) <= 0.05


def test_every_open_loan_has_a_score(spark, data_root):
    loans = Inputs(spark, sample_dir(data_root, "odd")).mortgages
    paid = {r[0] for r in loans.where("satisfaction_id IS NOT NULL").select("mortgage_id").collect()}
    scores = {r.mortgage_id: r.score for r in payoff.payoff_likelihood(loans, DEFAULT_AS_OF).collect()}
    assert scores.keys() == {r[0] for r in loans.select("mortgage_id").collect()} - paid
    assert all(0 <= score <= 1 for score in scores.values())


def test_no_loans(spark, data_root):
    assert payoff.payoff_likelihood(Inputs(spark, sample_dir(data_root, "odd")).mortgages.limit(0), DEFAULT_AS_OF).count() == 0


def test_scores_come_from_stored_rows(spark, data_root):
    loans = Inputs(spark, sample_dir(data_root, "odd")).mortgages
    read = payoff.payoff_likelihood(loans, DEFAULT_AS_OF).inputFiles()
    assert read and all("payoff-rows" in path for path in read)
