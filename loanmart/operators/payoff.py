"""How likely an open loan is to be paid off, learned from all loans with Spark ML.

The older a loan, the likelier somebody has paid it off, but not in proportion.
Age therefore enters as one indicator per year besides its logarithm; amount,
term and the loan's flags refine the estimate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.sources.schemas import MORTGAGE_FLAGS
from loanmart.sources.tables import overwrite_table, work_dir

#: Loans of this age in years and older share an indicator.
OLDEST = 40


def payoff_rows(mortgages: DataFrame, as_of: str) -> DataFrame:
    """One row per staged mortgage id: whether it was paid off, and what is known of it otherwise.

    Dates after ``as_of`` count as age zero, missing or negative amounts and terms as zero.
    """
    loans = mortgages.groupBy("mortgage_id").agg(
        F.max(F.col("satisfaction_id").isNotNull()).cast("double").alias("label"),
        F.min("recording_date").alias("_recorded"),
        F.max("mortgage_amount").cast("double").alias("_amount"),
        F.max("loan_term_months").cast("double").alias("_term"),
        *[F.max(F.coalesce(flag, F.lit(False))).cast("double").alias(flag) for flag in MORTGAGE_FLAGS.values()],
    )
    days = F.greatest(F.datediff(F.lit(as_of).cast("date"), "_recorded"), F.lit(0))

    def size(c: str) -> F.Column:
        return F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0)))

    return loans.select(
        "mortgage_id", "label",
        F.least(F.floor(days / 365), F.lit(OLDEST)).cast("double").alias("years"),
        F.log1p(days.cast("double")).alias("log_days"),
        size("_amount").alias("log_amount"),
        size("_term").alias("log_term"),
        *MORTGAGE_FLAGS.values(),
    )


def fit_payoff_model(rows: DataFrame) -> PipelineModel | None:
    """The fitted model, or None if there is no loan to learn from."""
    if rows.isEmpty():
        return None
    inputs = ["year_indicators", "log_days", "log_amount", "log_term", *MORTGAGE_FLAGS.values()]
    return Pipeline(stages=[
        OneHotEncoder(inputCols=["years"], outputCols=["year_indicators"], handleInvalid="keep"),
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001),
    ]).fit(rows)


def payoff_scores(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """(mortgage_id, score): the estimated probability that a loan like this one has been paid off; null without a model."""
    if model is None:
        return rows.select("mortgage_id", F.lit(None).cast("double").alias("score"))
    return model.transform(rows).select("mortgage_id", vector_to_array("probability")[1].alias("score"))


def payoff_likelihood(mortgages: DataFrame, as_of: str) -> DataFrame:
    """The score of every loan that isn't paid off, from a model of all loans.

    Learning and scoring read the loans several times, so what is known of them is stored once.
    """
    spark = mortgages.sparkSession
    path = work_dir(spark, "payoff-rows")
    overwrite_table(payoff_rows(mortgages, as_of), path)
    rows = spark.read.parquet(path)
    return payoff_scores(fit_payoff_model(rows), rows.where(F.col("label") == 0))
