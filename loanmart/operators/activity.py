"""The monthly lending-activity fact.

One cell per month, borrower state and county, lender type and five loan
flags, with counts, totals, averages, an exact median and loan-type measures.

Plan notes:

* The construction, HELOC and owner-occupied flags are grouping keys, so within
  a cell each conditional measure is either the cell's own measure or zero;
  computing it after the aggregation avoids further distinct counts.
* Loans are first counted per cell, mortgage and amount.  The number of mortgages
  is then a count of each one's first row, and the exact median a percentile over
  counted amounts, so no aggregation buffer of a median is kept for a mortgage
  and nothing is expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.operators.enrichment import ENRICHED_SQL_CTE
from loanmart.operators.staging import STAGED_TABLES_SQL

GRAIN = [
    "recording_month", "property_state_code", "property_county", "lender_type",
    "is_construction_loan", "is_heloc", "is_owner_occupied", "is_variable_rate", "is_second_mortgage",
]

MEASURES = [
    "num_mortgages", "total_mortgage_amount", "avg_mortgage_amount", "median_mortgage_amount",
    "avg_loan_term_months", "total_construction_loan_amount", "num_construction_loans",
    "total_heloc_amount", "num_heloc_loans", "total_owner_occupied_amount", "num_owner_occupied_loans",
    "recording_date",
]

FACT_COLUMNS = GRAIN + MEASURES

# Columns of the enriched loans from which the fact is computed.
FACT_INPUTS = [
    "recording_month", "borrower_state_code", "borrower_county", "lender_type", "is_construction_loan", "is_heloc",
    "is_owner_occupied", "is_variable_rate", "is_second_mortgage", "mortgage_id", "mortgage_amount", "loan_term_months",
    "recording_date",
]

FACT_SCHEMA = (
    "recording_month date, property_state_code string, property_county string, lender_type string, "
    "is_construction_loan boolean, is_heloc boolean, is_owner_occupied boolean, is_variable_rate boolean, "
    "is_second_mortgage boolean, num_mortgages bigint, total_mortgage_amount decimal(38,0), "
    "avg_mortgage_amount decimal(38,6), median_mortgage_amount double, avg_loan_term_months decimal(38,6), "
    "total_construction_loan_amount decimal(38,0), num_construction_loans bigint, total_heloc_amount decimal(38,0), "
    "num_heloc_loans bigint, total_owner_occupied_amount decimal(38,0), num_owner_occupied_loans bigint, "
    "recording_date date"
)


def fact_loans(enriched: DataFrame) -> DataFrame:
    """Loans eligible for the fact: recorded, a positive amount, a borrower state."""
    return enriched.where(
        F.col("recording_date").isNotNull()
        & (F.col("mortgage_amount") > 0)
        & F.col("borrower_state_code").isNotNull()
    )


def ratio6(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half up to 6 places; NULL for a zero count."""
    return F.round(F.try_divide(numerator, denominator), 6).cast("decimal(38,6)")


def monthly_activity(loans: DataFrame) -> DataFrame:
    """Aggregate eligible loans (see ``fact_loans``) into fact cells."""
    renamed = {"borrower_state_code": "property_state_code", "borrower_county": "property_county"}
    # Dealt out by mortgage, the loans can be counted and numbered without being moved again.
    dealt = loans.select(*FACT_INPUTS).withColumnsRenamed(renamed).repartition(*GRAIN, "mortgage_id")
    amounts = dealt.groupBy(*GRAIN, "mortgage_id", "mortgage_amount").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("loan_term_months").alias("_term_total"),
        F.count("loan_term_months").alias("_terms"),
        F.max("recording_date").alias("recording_date"),
    )
    place = F.row_number().over(Window.partitionBy(*GRAIN, "mortgage_id").orderBy("mortgage_amount"))
    first = (place == 1) & F.col("mortgage_id").isNotNull()
    grouped = amounts.withColumn("_first", first).groupBy(*GRAIN).agg(
        F.count_if("_first").alias("num_mortgages"),
        F.sum(F.col("mortgage_amount") * F.col("_rows")).alias("total_mortgage_amount"),
        F.sum(F.when(F.col("mortgage_amount").isNotNull(), F.col("_rows"))).alias("_amounts"),
        F.percentile("mortgage_amount", F.lit(0.5), F.col("_rows")).alias("median_mortgage_amount"),
        F.sum("_term_total").alias("_term_total"),
        F.sum("_terms").alias("_terms"),
        F.max("recording_date").alias("recording_date"),
    )
    zero = F.lit(0).cast("decimal(38,0)")

    def when_flag(flag: str, value: Column, otherwise: Column) -> Column:
        return F.when(F.col(flag), value).otherwise(otherwise)

    return grouped.select(
        *GRAIN,
        "num_mortgages",
        F.col("total_mortgage_amount").cast("decimal(38,0)").alias("total_mortgage_amount"),
        ratio6(F.col("total_mortgage_amount"), F.col("_amounts")).alias("avg_mortgage_amount"),
        F.col("median_mortgage_amount").cast("double").alias("median_mortgage_amount"),
        ratio6(F.col("_term_total"), F.col("_terms")).alias("avg_loan_term_months"),
        when_flag("is_construction_loan", F.col("total_mortgage_amount"), zero).cast("decimal(38,0)").alias(
            "total_construction_loan_amount"
        ),
        when_flag("is_construction_loan", F.col("num_mortgages"), F.lit(0)).cast("bigint").alias("num_construction_loans"),
        when_flag("is_heloc", F.col("total_mortgage_amount"), zero).cast("decimal(38,0)").alias("total_heloc_amount"),
        when_flag("is_heloc", F.col("num_mortgages"), F.lit(0)).cast("bigint").alias("num_heloc_loans"),
        when_flag("is_owner_occupied", F.col("total_mortgage_amount"), zero).cast("decimal(38,0)").alias(
            "total_owner_occupied_amount"
        ),
        when_flag("is_owner_occupied", F.col("num_mortgages"), F.lit(0)).cast("bigint").alias("num_owner_occupied_loans"),
        "recording_date",
    )


# DuckDB statement of the fact (test oracle).  LOANS_SQL_CTE and FACT_SQL_CTE
# extend STAGED_TABLES_SQL + ENRICHED_SQL_CTE; medians are taken over DOUBLE
# because DuckDB's decimal median does not interpolate, and means use exact
# integer arithmetic because DuckDB divides decimals in floating point.


def duckdb_mean6(total: str, count: str) -> str:
    """DuckDB text for total / count rounded half away from zero to 6 places."""
    return (
        f"(sign({total}) * ((2 * abs({total})::HUGEINT * 1000000 + {count}) // (2 * {count})))"
        f"::DECIMAL(38,0) * 0.000001::DECIMAL(7,6)"
    )


LOANS_SQL_CTE = (
    ", loans AS (SELECT * FROM enriched WHERE recording_date IS NOT NULL AND mortgage_amount > 0 "
    "AND borrower_state_code IS NOT NULL)"
)
FACT_SQL_CTE = (
    ", fact AS (SELECT recording_month, borrower_state_code AS property_state_code, borrower_county AS property_county, "
    "lender_type, is_construction_loan, is_heloc, is_owner_occupied, is_variable_rate, is_second_mortgage, "
    "count(DISTINCT mortgage_id)::BIGINT AS num_mortgages, sum(mortgage_amount)::DECIMAL(38,0) AS total_mortgage_amount, "
    f"({duckdb_mean6('sum(mortgage_amount)', 'count(mortgage_amount)')})::DECIMAL(38,6) AS avg_mortgage_amount, "
    "median(mortgage_amount::DOUBLE) AS median_mortgage_amount, "
    f"(CASE WHEN count(loan_term_months) > 0 THEN {duckdb_mean6('sum(loan_term_months)', 'count(loan_term_months)')} END)"
    "::DECIMAL(38,6) AS avg_loan_term_months, "
    "sum(CASE WHEN is_construction_loan THEN mortgage_amount ELSE 0 END)::DECIMAL(38,0) AS total_construction_loan_amount, "
    "count(DISTINCT CASE WHEN is_construction_loan THEN mortgage_id END)::BIGINT AS num_construction_loans, "
    "sum(CASE WHEN is_heloc THEN mortgage_amount ELSE 0 END)::DECIMAL(38,0) AS total_heloc_amount, "
    "count(DISTINCT CASE WHEN is_heloc THEN mortgage_id END)::BIGINT AS num_heloc_loans, "
    "sum(CASE WHEN is_owner_occupied THEN mortgage_amount ELSE 0 END)::DECIMAL(38,0) AS total_owner_occupied_amount, "
    "count(DISTINCT CASE WHEN is_owner_occupied THEN mortgage_id END)::BIGINT AS num_owner_occupied_loans, "
    "max(recording_date) AS recording_date FROM loans GROUP BY ALL)"
)
MONTHLY_ACTIVITY_SQL = STAGED_TABLES_SQL + ENRICHED_SQL_CTE + LOANS_SQL_CTE + FACT_SQL_CTE + " SELECT * FROM fact"
