"""Approximate aggregates and reproducible sampling for very large inputs.

These use Spark's mergeable sketches, so each task summarises its rows in a
fixed amount of memory and only the small summaries are shuffled:
HyperLogLog++ for distinct counts, and the Greenwald-Khanna style digest of
``percentile_approx`` for quantiles.  The audit sample hashes each key with
the seed, so the same inputs and seed always choose the same loans,
independently of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.functions.text import non_blank, normalize_name

# HyperLogLog++ relative standard deviation; 0.01 keeps the typical error near 1%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_borrowers_by_month(mortgages: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Borrower rows and the estimated number of distinct normalised names per recording month."""
    names = (
        mortgages.select(F.trunc("recording_date", "month").alias("recording_month"), F.explode("borrower_names_array").alias("name"))
        .where(non_blank(F.col("name")))
    )
    return names.groupBy("recording_month").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct(normalize_name(F.col("name")), rsd).cast("double").alias("approx_borrowers"),
    )


def approx_amount_quantiles_by_state(loans: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and approximate 50th, 90th and 99th percentile amounts per state."""
    q = F.percentile_approx("mortgage_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        loans.groupBy(F.col("borrower_state_code").alias("state_code"))
        .agg(F.count(F.lit(1)).alias("num_rows"), q.alias("_q"))
        .select(
            "state_code",
            "num_rows",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def unit_hash(*cols) -> F.Column:
    """A number in [0, 1) derived from a 64-bit hash of the columns (53 bits kept)."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / float(1 << 53)


def audit_sample_by_state(loans: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Each distinct (mortgage, state) of the loans, kept with probability ``fraction``."""
    pairs = loans.select("mortgage_id", F.col("borrower_state_code").alias("state_code")).distinct()
    return pairs.where(unit_hash(F.col("mortgage_id"), F.col("state_code"), F.lit(seed)) < F.lit(fraction))
