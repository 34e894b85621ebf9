"""Dashboard rollups read from the monthly fact.

The fact is already aggregated, so these jobs only re-aggregate cells:
counts and totals add up across cells, and averages are derived from the
added totals and counts.  (Medians and term averages do not roll up; see
``markets.median_amount_by_county_year`` for medians computed from loans.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.operators.activity import FACT_SQL_CTE, LOANS_SQL_CTE, duckdb_mean6, ratio6
from loanmart.operators.enrichment import ENRICHED_SQL_CTE
from loanmart.operators.staging import STAGED_TABLES_SQL

def _zero():
    return F.lit(0).cast("decimal(38,0)")


def report_market_trend(fact: DataFrame) -> DataFrame:
    """Loans, volume and average loan size per month."""
    return (
        fact.groupBy("recording_month")
        .agg(
            F.sum("num_mortgages").cast("bigint").alias("num_mortgages"),
            F.sum("total_mortgage_amount").cast("decimal(38,0)").alias("total_mortgage_amount"),
        )
        .withColumn("avg_mortgage_amount", ratio6(F.col("total_mortgage_amount"), F.col("num_mortgages")))
    )


def report_geography(fact: DataFrame) -> DataFrame:
    """Loans and volume per state and county over all months."""
    return fact.groupBy("property_state_code", "property_county").agg(
        F.sum("num_mortgages").cast("bigint").alias("num_mortgages"),
        F.sum("total_mortgage_amount").cast("decimal(38,0)").alias("total_mortgage_amount"),
        F.min("recording_month").alias("first_month"),
        F.max("recording_month").alias("last_month"),
    )


def report_loan_types(fact: DataFrame) -> DataFrame:
    """Count, volume and shares of construction, HELOC and owner-occupied loans.

    One aggregation pass over the fact, then ``stack`` turns the three
    loan types into rows.  The types overlap, so shares need not add to 1.
    """
    totals = fact.agg(
        F.sum("num_construction_loans").alias("n_construction"),
        F.sum("total_construction_loan_amount").alias("a_construction"),
        F.sum("num_heloc_loans").alias("n_heloc"),
        F.sum("total_heloc_amount").alias("a_heloc"),
        F.sum("num_owner_occupied_loans").alias("n_owner_occupied"),
        F.sum("total_owner_occupied_amount").alias("a_owner_occupied"),
        F.sum("num_mortgages").alias("n_all"),
        F.sum("total_mortgage_amount").alias("a_all"),
    )
    stacked = totals.selectExpr(
        "stack(3, 'construction', n_construction, a_construction, 'heloc', n_heloc, a_heloc, "
        "'owner_occupied', n_owner_occupied, a_owner_occupied) AS (loan_type, num_loans, total_amount)",
        "n_all",
        "a_all",
    )
    return stacked.select(
        "loan_type",
        F.coalesce(F.col("num_loans"), F.lit(0)).cast("bigint").alias("num_loans"),
        F.coalesce(F.col("total_amount"), _zero()).cast("decimal(38,0)").alias("total_amount"),
        F.try_divide(F.col("num_loans").cast("double"), F.col("n_all").cast("double")).alias("share_of_loans"),
        F.try_divide(F.col("total_amount").cast("double"), F.col("a_all").cast("double")).alias("share_of_amount"),
    )


def activity_rollup_state_county(fact: DataFrame) -> DataFrame:
    """Totals by state, county and month with subtotals and a grand total.

    ``rollup`` produces the four levels in one aggregation; the level is the
    number of rolled-up columns, which tells a subtotal NULL from a NULL value.
    """
    return (
        fact.rollup("property_state_code", "property_county", "recording_month")
        .agg(
            F.bit_count(F.grouping_id()).cast("int").alias("level"),
            F.sum("num_mortgages").cast("bigint").alias("num_mortgages"),
            F.sum("total_mortgage_amount").cast("decimal(38,0)").alias("total_mortgage_amount"),
        )
        .select("level", "property_state_code", "property_county", "recording_month", "num_mortgages", "total_mortgage_amount")
    )


def loan_type_pivot(fact: DataFrame) -> DataFrame:
    """Monthly volume split into loan-type columns; 0 where no cell qualifies."""

    def total(c):
        return F.coalesce(F.sum(c), _zero()).cast("decimal(38,0)")

    def total_when(flag):
        return total(F.when(F.col(flag), F.col("total_mortgage_amount")).otherwise(_zero()))

    return fact.groupBy("recording_month").agg(
        total("total_construction_loan_amount").alias("construction_amount"),
        total("total_heloc_amount").alias("heloc_amount"),
        total("total_owner_occupied_amount").alias("owner_occupied_amount"),
        total_when("is_second_mortgage").alias("second_mortgage_amount"),
        total_when("is_variable_rate").alias("variable_rate_amount"),
        total("total_mortgage_amount").alias("all_amount"),
    )


def activity_calendar_fill(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly series per state with zero rows for calendar months without loans.

    Each state's months from its first to its last fact month are generated
    with ``sequence`` and kept where the calendar has them (an equi-join on
    the month), then joined to the state's monthly totals.  Fact months the
    calendar lacks are kept as they are.
    """
    monthly = fact.groupBy(F.col("property_state_code").alias("state_code"), F.col("recording_month").alias("month")).agg(
        F.sum("num_mortgages").cast("bigint").alias("_num"),
        F.sum("total_mortgage_amount").cast("decimal(38,0)").alias("_total"),
    )
    spans = monthly.groupBy("state_code").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    grid = spans.select("state_code", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    calendar_months = calendar.select(F.col("first_day_of_month").alias("month")).distinct()
    filled = grid.join(calendar_months, "month", "left_semi")
    return filled.join(monthly, ["state_code", "month"], "full_outer").select(
        "state_code",
        "month",
        F.coalesce(F.col("_num"), F.lit(0)).cast("bigint").alias("num_mortgages"),
        F.coalesce(F.col("_total"), _zero()).cast("decimal(38,0)").alias("total_mortgage_amount"),
        F.col("_num").isNull().alias("is_filled"),
    )


# DuckDB statements of the rollups (test oracles), over the fact CTE.
_FACT = STAGED_TABLES_SQL + ENRICHED_SQL_CTE + LOANS_SQL_CTE + FACT_SQL_CTE

MARKET_TREND_SQL = _FACT + (
    " SELECT recording_month, sum(num_mortgages)::BIGINT AS num_mortgages, "
    "sum(total_mortgage_amount)::DECIMAL(38,0) AS total_mortgage_amount, "
    f"({duckdb_mean6('sum(total_mortgage_amount)', 'sum(num_mortgages)')})::DECIMAL(38,6) AS avg_mortgage_amount "
    "FROM fact GROUP BY recording_month"
)
GEOGRAPHY_SQL = _FACT + (
    " SELECT property_state_code, property_county, sum(num_mortgages)::BIGINT AS num_mortgages, "
    "sum(total_mortgage_amount)::DECIMAL(38,0) AS total_mortgage_amount, min(recording_month) AS first_month, "
    "max(recording_month) AS last_month FROM fact GROUP BY ALL"
)
LOAN_TYPES_SQL = _FACT + (
    ", t AS (SELECT sum(num_mortgages) AS n, sum(total_mortgage_amount) AS a, "
    "sum(num_construction_loans) AS nc, sum(total_construction_loan_amount) AS ac, sum(num_heloc_loans) AS nh, "
    "sum(total_heloc_amount) AS ah, sum(num_owner_occupied_loans) AS no, sum(total_owner_occupied_amount) AS ao FROM fact) "
    "SELECT 'construction' AS loan_type, nc::BIGINT, ac::DECIMAL(38,0), nc::DOUBLE / n::DOUBLE, ac::DOUBLE / a::DOUBLE FROM t "
    "UNION ALL SELECT 'heloc', nh::BIGINT, ah::DECIMAL(38,0), nh::DOUBLE / n::DOUBLE, ah::DOUBLE / a::DOUBLE FROM t "
    "UNION ALL SELECT 'owner_occupied', no::BIGINT, ao::DECIMAL(38,0), no::DOUBLE / n::DOUBLE, ao::DOUBLE / a::DOUBLE FROM t"
)
ROLLUP_SQL = _FACT + (
    " SELECT (grouping(property_state_code) + grouping(property_county) + grouping(recording_month))::INTEGER AS level, "
    "property_state_code, property_county, recording_month, sum(num_mortgages)::BIGINT AS num_mortgages, "
    "sum(total_mortgage_amount)::DECIMAL(38,0) AS total_mortgage_amount FROM fact "
    "GROUP BY ROLLUP (property_state_code, property_county, recording_month)"
)
LOAN_TYPE_PIVOT_SQL = _FACT + (
    " SELECT recording_month, sum(total_construction_loan_amount)::DECIMAL(38,0), sum(total_heloc_amount)::DECIMAL(38,0), "
    "sum(total_owner_occupied_amount)::DECIMAL(38,0), "
    "sum(CASE WHEN is_second_mortgage THEN total_mortgage_amount ELSE 0 END)::DECIMAL(38,0), "
    "sum(CASE WHEN is_variable_rate THEN total_mortgage_amount ELSE 0 END)::DECIMAL(38,0), "
    "sum(total_mortgage_amount)::DECIMAL(38,0) FROM fact GROUP BY recording_month"
)
CALENDAR_FILL_SQL = _FACT + (
    ", monthly AS (SELECT property_state_code AS state_code, recording_month AS month, sum(num_mortgages) AS n, "
    "sum(total_mortgage_amount) AS a FROM fact GROUP BY ALL), "
    "cal AS (SELECT DISTINCT date_trunc('month', d)::DATE AS month FROM "
    "(SELECT unnest(generate_series(DATE '2000-01-01', DATE '2000-01-01' + INTERVAL (365 * 30 - 1) DAY, INTERVAL 1 DAY))::DATE AS d) "
    "WHERE d <= DATE '2026-12-31'), "
    "spans AS (SELECT state_code, min(month) AS f, max(month) AS l FROM monthly GROUP BY state_code), "
    "grid AS (SELECT s.state_code, c.month FROM spans s JOIN cal c ON c.month BETWEEN s.f AND s.l) "
    "SELECT coalesce(g.state_code, m.state_code) AS state_code, coalesce(g.month, m.month) AS month, "
    "coalesce(m.n, 0)::BIGINT AS num_mortgages, coalesce(m.a, 0)::DECIMAL(38,0) AS total_mortgage_amount, "
    "m.n IS NULL AS is_filled FROM grid g FULL OUTER JOIN monthly m ON g.state_code = m.state_code AND g.month = m.month"
)
