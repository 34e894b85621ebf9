"""History of a dimension over successive deliveries.

A version is a distinct combination of a dimension's columns.  The history keeps
every version with the dates between which deliveries held it: a new delivery
opens versions that were not open, closes those that it no longer holds, and
leaves closed ones as they are.  A version that returns gets a row of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.sources.tables import overwrite_table

VALIDITY = ("valid_from", "valid_to", "is_current")


def with_delivery(history: DataFrame | None, delivery: DataFrame, day: str | dt.date) -> DataFrame:
    """``history`` brought up to the delivery of ``day``; the same delivery again changes nothing.

    Versions are compared by grouping, where NULL equals NULL, so open and
    delivered versions meet in one shuffle.
    """
    versions = delivery.columns
    when, never = F.lit(str(day)).cast("date"), F.lit(None).cast("date")
    delivered = delivery.withColumn("valid_from", never).withColumn("_held", F.lit(True))
    if history is not None:
        opened = history.where("is_current").select(*versions, "valid_from", F.lit(False).alias("_held"))
        delivered = delivered.unionByName(opened)
    current = (
        delivered.groupBy(*versions)
        .agg(F.max("valid_from").alias("_since"), F.max("_held").alias("_held"))
        .select(
            *versions,
            F.coalesce("_since", when).alias("valid_from"),
            F.when(~F.col("_held"), when).alias("valid_to"),
            F.col("_held").alias("is_current"),
        )
    )
    return current if history is None else current.unionByName(history.where("NOT is_current").select(*versions, *VALIDITY))


def store_delivery(delivery: DataFrame, day: str | dt.date, before: str | None, after: str) -> DataFrame:
    """Write the history stored at ``before`` (None for the first), with one more delivery, to ``after``.

    The earlier history stays whole, so a stopped load is simply repeated.
    """
    spark = delivery.sparkSession
    overwrite_table(with_delivery(spark.read.parquet(before) if before else None, delivery, day), after)
    return spark.read.parquet(after)


def lender_type_at_recording(mortgages: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct loan with the type its lender had when it was recorded, and the type it has now.

    A loan recorded before the lender's first version gets the type of that version.  Where
    several versions are valid, the first type in code-point order counts; unknown lenders
    and days between two versions have none.  All versions of a lender meet its loans as
    one row, so a lender with many loans needs no task of its own.
    """
    day = F.col("recording_date")
    versions = history.where(F.col("lender_id").isNotNull()).groupBy("lender_id").agg(
        F.collect_set(F.struct("valid_from", "valid_to", "lender_type")).alias("_versions"),
        F.min("valid_from").alias("_first"),
        F.min(F.when(F.col("is_current"), F.col("lender_type"))).alias("type_now"),
    )

    def valid(version: Column) -> Column:
        held = (version["valid_from"] <= day) & (version["valid_to"].isNull() | (day < version["valid_to"]))
        return F.when(day < F.col("_first"), version["valid_from"] == F.col("_first")).otherwise(held)

    loans = mortgages.select("mortgage_id", "lender_id", "recording_date").distinct()
    types = F.transform(F.filter("_versions", valid), lambda version: version["lender_type"])
    return loans.join(versions, "lender_id", "left").select(
        "mortgage_id", "lender_id", "recording_date", F.array_min(types).alias("type_at_recording"), "type_now"
    )
