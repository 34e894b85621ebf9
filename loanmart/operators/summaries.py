"""Borrowers and loan amounts of any period, from stored monthly summaries.

Distinct borrowers and quantiles don't add up over months, but their sketches do.
One summary per state and month is kept: the number of loans, a HyperLogLog sketch of
the borrowers' names and a KLL sketch of the amounts.  Any span of months is
answered by merging summaries, without reading a loan.  New deliveries replace the
summaries of the months that they change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.functions.text import fold_case, squeeze
from loanmart.operators.incremental import PARTITION, month_digests
from loanmart.sources.tables import overwrite_table, work_dir
from loanmart.sources.versions import latest_version, read_versioned, replace_in_one_step

#: Sketch sizes: a typical error of 1.2% for distinct names, and of 0.4% in rank for amounts.
NAME_SKETCH, AMOUNT_SKETCH = 13, 800
SUMMARY = "recording_month date, state_code string, num_rows long, borrowers binary, amounts binary"


def summarized_values(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """(recording_month, state_code, amount, name): a row per loan with its amount, and one per borrower of a loan.

    ``loans`` are enriched loans with an amount and a borrower state, ``borrowers`` the names
    by mortgage id.  Names that differ in case or white space alone are one borrower.
    """
    place = [F.col("recording_month"), F.col("borrower_state_code").alias("state_code")]
    amounts = loans.select(*place, F.col("mortgage_amount").cast("double").alias("amount"), F.lit(None).cast("string").alias("name"))
    named = borrowers.select("mortgage_id", fold_case(squeeze(F.col("borrower_name"))).alias("name")).where(F.col("name") != "").distinct()
    of_loans = loans.select("mortgage_id", *place).distinct().join(named, "mortgage_id")
    return amounts.unionByName(of_loans.select("recording_month", "state_code", F.lit(None).cast("double").alias("amount"), "name"))


def monthly_summaries(values: DataFrame) -> DataFrame:
    return values.groupBy("recording_month", "state_code").agg(
        F.count("amount").alias("num_rows"),
        F.hll_sketch_agg("name", NAME_SKETCH).alias("borrowers"),
        F.kll_sketch_agg_double("amount", AMOUNT_SKETCH).alias("amounts"),
    )


def refresh_summaries(spark: SparkSession, values: DataFrame, path: str) -> None:
    """Bring the summaries stored at ``path`` up to ``values``; only changed months are computed and replaced."""
    kept = work_dir(spark, "summarized-values")
    overwrite_table(values, kept)
    values = spark.read.parquet(kept)
    stored = latest_version(spark, path)
    before = {} if stored is None else stored.notes
    now = month_digests(values)
    changed = {month for month, digest in now.items() if before.get(month) != digest}
    if stored is None or changed or before.keys() - now.keys():
        some = values.where(F.col(PARTITION).isin([dt.date.fromisoformat(month) for month in changed]))
        replace_in_one_step(spark, monthly_summaries(some) if changed else None, path, PARTITION, changed, now)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    stored = read_versioned(spark, path, PARTITION, SUMMARY)
    return spark.createDataFrame([], SUMMARY) if stored is None else stored


def rolling_borrowers_and_amounts(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Per state and month with loans: loans, distinct borrowers, median and 90th percentile of the ``months`` months up to it.

    Each summary is sent to the windows that hold it, so the work grows with states and
    months, not with loans.
    """
    ahead = summaries.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    merged = (
        ahead.groupBy("state_code", F.add_months("recording_month", F.col("_ahead")).alias("recording_month"))
        .agg(
            F.min("_ahead").alias("_since"),
            F.sum("num_rows").alias("num_rows"),
            F.hll_union_agg("borrowers").alias("_borrowers"),
            F.kll_merge_agg_double("amounts").alias("_amounts"),
        )
        .where(F.col("_since") == 0)
    )
    return merged.select(
        "state_code", "recording_month", "num_rows",
        F.coalesce(F.hll_sketch_estimate("_borrowers"), F.lit(0)).cast("double").alias("approx_borrowers"),
        F.kll_sketch_get_quantile_double("_amounts", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("_amounts", F.lit(0.9)).alias("p90"),
    )
