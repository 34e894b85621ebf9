"""Repairing the published monthly fact and reporting how its months were restated.

Late, corrected and withdrawn loans change months that were already published.
``repair_fact`` refreshes them and compares the fact before and after: one row
per month, with a hash of its cells, is all that has to be kept for that.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.operators.activity import FACT_COLUMNS, FACT_SCHEMA
from loanmart.operators.incremental import read_fact, refresh_fact
from loanmart.sources.tables import overwrite_table, work_dir


def month_totals(fact: DataFrame) -> DataFrame:
    """Per month of the fact: loans, amount, and the count and hash of its cells."""
    # Hashing skips NULLs, so which columns are NULL is hashed as well.
    cell = F.xxhash64(*FACT_COLUMNS, *[F.col(c).isNull() for c in FACT_COLUMNS]).cast("decimal(38,0)")
    return fact.groupBy("recording_month").agg(
        F.sum("num_mortgages").alias("num_mortgages"),
        F.sum("total_mortgage_amount").cast("decimal(38,0)").alias("total_amount"),
        F.count(F.lit(1)).alias("cells"),
        F.sum(cell).alias("digest"),
    )


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose cells differ between two ``month_totals``, with the old and new totals."""
    old = before.select("recording_month", *[F.col(c).alias(f"old_{c}") for c in before.columns[1:]])
    new = after.select("recording_month", *[F.col(c).alias(f"new_{c}") for c in after.columns[1:]])
    same = F.col("old_cells").eqNullSafe(F.col("new_cells")) & F.col("old_digest").eqNullSafe(F.col("new_digest"))
    totals = ["old_num_mortgages", "new_num_mortgages", "old_total_amount", "new_total_amount"]
    found = old.join(new, "recording_month", "full").where(~same)
    return found.select("recording_month", *[F.coalesce(F.col(c), F.lit(0).cast(found.schema[c].dataType)).alias(c) for c in totals])


def repair_fact(
    spark: SparkSession, loans: DataFrame, path: str, months: Iterable[str | dt.date] = (), full: bool = False
) -> DataFrame:
    """Bring the fact at ``path`` up to ``loans`` and return the months that this restated.

    The months to rebuild are found by ``refresh_fact``; ``months`` names further
    ones and ``full`` rebuilds all.
    """
    stored = read_fact(spark, path)
    kept = work_dir(spark, "month-totals")
    overwrite_table(month_totals(spark.createDataFrame([], FACT_SCHEMA) if stored is None else stored), kept)
    refresh_fact(spark, loans, path, months, full)
    return restated_months(spark.read.parquet(kept), month_totals(read_fact(spark, path)))
