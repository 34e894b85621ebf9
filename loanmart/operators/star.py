"""Loan-level star schema: one row per mortgage and dimensions that hold each id once.

The feed delivers a mortgage again when it is corrected, and repeats lender and
address ids.  Here every id stands for one row, so that sums over the fact
joined with any dimension count each loan once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.operators.staging import STAGED_TABLES_SQL

# What a loan takes from one of its deliveries, in the order that settles ties.
DELIVERED = [
    "recording_date", "mortgage_amount", "loan_term_months", "maturity_date", "is_construction_loan", "is_heloc",
    "is_owner_occupied", "is_variable_rate", "is_second_mortgage", "satisfaction_id", "lender_id", "borrower_address_id",
]


def one_per_id(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL ``key``: of repeated ids the row with the greatest values from left to right."""
    others = [c for c in df.columns if c != key]
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*others)).alias("_row"))
    return picked.select(*[F.col(c) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def loan_fact(mortgages: DataFrame, lenders: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per staged mortgage id, from its latest correction or else its latest delivery.

    References that no staged lender or address carries become NULL.
    """
    corrected = F.coalesce("is_correction", F.lit(False)).alias("_corrected")
    loans = (
        mortgages.groupBy("mortgage_id")
        .agg(F.max(F.struct(corrected, *DELIVERED)).alias("_row"), F.count(F.lit(1)).alias("num_deliveries"))
        .select("mortgage_id", "_row.*", "num_deliveries")
    )
    known_lenders = lenders.select(F.col("lender_id").alias("_lender")).distinct()
    known_addresses = addresses.select(F.col("address_id").alias("_address")).distinct()
    keyed = loans.join(known_lenders, F.col("lender_id") == F.col("_lender"), "left").join(
        known_addresses, F.col("borrower_address_id") == F.col("_address"), "left"
    )
    renamed = {"lender_id": "_lender", "borrower_address_id": "_address"}
    return keyed.select("mortgage_id", *[F.col(renamed.get(c, c)).alias(c) for c in DELIVERED], "num_deliveries")


def loan_properties(property_links: DataFrame) -> DataFrame:
    """Each (mortgage_id, property_id) once, for properties that have an id."""
    linked = property_links.select("mortgage_id", F.col("property_address_id").alias("property_id"))
    return linked.where(F.col("property_id") != "").distinct()


# DuckDB statement of the loan fact (test oracle).
LOAN_FACT_SQL = STAGED_TABLES_SQL + (
    ", ranked AS (SELECT *, count(*) OVER (PARTITION BY mortgage_id) AS deliveries, row_number() OVER (PARTITION BY mortgage_id "
    "ORDER BY coalesce(is_correction, false) DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in DELIVERED) + ") AS place FROM stage_mortgages) "
    "SELECT mortgage_id, " + ", ".join(DELIVERED[:-2]) + ", "
    "CASE WHEN lender_id IN (SELECT lender_id FROM stage_lenders) THEN lender_id END, "
    "CASE WHEN borrower_address_id IN (SELECT address_id FROM stage_addresses) THEN borrower_address_id END, "
    "deliveries::BIGINT FROM ranked WHERE place = 1"
)
