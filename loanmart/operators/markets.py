"""State, county and vintage analytics over the fact's eligible loans.

Where a measure needs both a distinct-id count and a per-id property (was
any copy satisfied, is the loan a flagged blanket loan), the loans are first
aggregated per mortgage id and then per group.  This two-step aggregation
replaces several ``count_distinct`` calls, which Spark would evaluate with an
``Expand`` that multiplies every input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.operators.activity import LOANS_SQL_CTE
from loanmart.operators.enrichment import ENRICHED_SQL_CTE
from loanmart.operators.quantiles import exact_quantiles
from loanmart.operators.staging import STAGED_TABLES_SQL
from loanmart.sources.schemas import MORTGAGE_FLAGS

def _state() -> Column:
    return F.col("borrower_state_code").alias("state_code")


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def state_yoy_growth(loans: DataFrame) -> DataFrame:
    """Volume and count per state and year with the previous calendar year's volume."""
    yearly = loans.groupBy(_state(), F.year("recording_date").cast("int").alias("year")).agg(
        F.count_distinct("mortgage_id").alias("num_mortgages"),
        F.sum("mortgage_amount").cast("decimal(38,0)").alias("total_amount"),
    )
    prior = yearly.select(
        F.col("state_code").alias("_state"), (F.col("year") + 1).alias("_year"), F.col("total_amount").alias("prior_total_amount")
    )
    joined = yearly.join(prior, (yearly["state_code"] == prior["_state"]) & (yearly["year"] == prior["_year"]), "left")
    growth = F.try_divide(
        (F.col("total_amount") - F.col("prior_total_amount")).cast("double"), F.col("prior_total_amount").cast("double")
    )
    return joined.select("state_code", "year", "num_mortgages", "total_amount", "prior_total_amount", growth.alias("amount_growth"))


def state_rolling_12m_volume(loans: DataFrame) -> DataFrame:
    """Trailing twelve-month volume and row count per state for every month with loans.

    The window ranges over a month index, so months without loans count as 0.
    Each window partition holds one row per month of one state.
    """
    monthly = loans.groupBy(_state(), "recording_month").agg(
        F.sum("mortgage_amount").alias("month_amount"), F.count(F.lit(1)).alias("_rows")
    )
    trailing = Window.partitionBy("state_code").orderBy(_month_index(F.col("recording_month"))).rangeBetween(-11, 0)
    return monthly.select(
        "state_code",
        "recording_month",
        F.col("month_amount").cast("decimal(38,0)"),
        F.sum("month_amount").over(trailing).cast("decimal(38,0)").alias("rolling_12m_amount"),
        F.sum("_rows").over(trailing).cast("bigint").alias("rolling_12m_rows"),
    )


def median_amount_by_county_year(loans: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of loan amounts per state, county and year.

    The median interpolates between the two middle values; the 90th
    percentile is discrete (the smallest amount with at least 90% of rows at
    or below).  ``quantiles.exact_quantiles`` spreads a large county over
    many tasks instead of holding its amounts in one.
    """
    rows = loans.select(
        _state(), F.col("borrower_county").alias("county"), F.year("recording_date").cast("int").alias("year"),
        "mortgage_amount",
    )
    return exact_quantiles(
        rows, ["state_code", "county", "year"], "mortgage_amount", median="median_amount",
        discrete={"p90_amount": 0.9}, count="num_rows",
    ).select("state_code", "county", "year", "num_rows", "median_amount", "p90_amount")


def loan_term_distribution(loans: DataFrame) -> DataFrame:
    """Distinct loans per lender type and term, with the share of the type's loans."""
    per_term = loans.groupBy("lender_type", "loan_term_months").agg(F.count_distinct("mortgage_id").alias("num_mortgages"))
    per_type = loans.groupBy(F.col("lender_type").alias("_type")).agg(F.count_distinct("mortgage_id").alias("_type_loans"))
    joined = per_term.join(per_type, per_term["lender_type"].eqNullSafe(per_type["_type"]), "left")
    return joined.select(
        "lender_type", "loan_term_months", "num_mortgages",
        (F.col("num_mortgages").cast("double") / F.col("_type_loans").cast("double")).alias("share"),
    )


def maturity_schedule(loans: DataFrame) -> DataFrame:
    """Unsatisfied loans and their volume by maturity year and state."""
    return (
        loans.where(F.col("satisfaction_id").isNull() & F.col("maturity_date").isNotNull())
        .groupBy(_state(), F.year("maturity_date").cast("int").alias("maturity_year"))
        .agg(
            F.count_distinct("mortgage_id").alias("num_mortgages"),
            F.sum("mortgage_amount").cast("decimal(38,0)").alias("total_amount"),
        )
    )


def satisfaction_by_vintage(loans: DataFrame) -> DataFrame:
    """Share of loans later paid off, by recording year and lender type."""
    per_loan = loans.groupBy(F.year("recording_date").cast("int").alias("vintage_year"), "lender_type", "mortgage_id").agg(
        F.bool_or(F.col("satisfaction_id").isNotNull()).alias("_satisfied")
    )
    return (
        per_loan.groupBy("vintage_year", "lender_type")
        .agg(F.count(F.lit(1)).alias("num_mortgages"), F.count_if("_satisfied").alias("num_satisfied"))
        .withColumn("satisfied_share", F.col("num_satisfied").cast("double") / F.col("num_mortgages").cast("double"))
    )


def blanket_loan_summary(loans: DataFrame) -> DataFrame:
    """Loans secured by two or more properties: count, volume and property counts per year."""
    per_loan = (
        loans.where(F.col("num_properties_in_loan") >= 2)
        .groupBy(F.year("recording_date").cast("int").alias("year"), "mortgage_id")
        .agg(
            F.sum("mortgage_amount").alias("_amount"),
            F.sum("num_properties_in_loan").alias("_props"),
            F.count(F.lit(1)).alias("_rows"),
            F.max("num_properties_in_loan").alias("_max_props"),
            F.bool_or(F.col("is_blanket_loan")).alias("_blanket"),
        )
    )
    return per_loan.groupBy("year").agg(
        F.count(F.lit(1)).alias("num_mortgages"),
        F.sum("_amount").cast("decimal(38,0)").alias("total_amount"),
        (F.sum("_props").cast("double") / F.sum("_rows").cast("double")).alias("avg_properties"),
        F.max("_max_props").cast("int").alias("max_properties"),
        F.count_if(F.coalesce(F.col("_blanket"), F.lit(False))).alias("flagged_blanket"),
    )


def borrower_registry_state_mismatch(enriched: DataFrame) -> DataFrame:
    """Loans recorded in one state's registry whose borrower lives in another state."""
    registry, borrower = F.col("mortgage_county_state_code"), F.col("borrower_state_code")
    return (
        enriched.where(registry.isNotNull() & borrower.isNotNull() & (F.upper(F.trim(registry)) != F.upper(F.trim(borrower))))
        .groupBy(registry.alias("registry_state"), borrower.alias("borrower_state"))
        .agg(
            F.count_distinct("mortgage_id").alias("num_mortgages"),
            F.sum("mortgage_amount").cast("decimal(38,0)").alias("total_amount"),
        )
    )


def amount_outliers_by_county(loans: DataFrame, k: float = 10.0) -> DataFrame:
    """Loan rows whose amount exceeds ``k`` times the exact median of their county.

    The per-county exact medians (``quantiles.exact_quantiles``) form a table
    with one row per county, which Spark broadcasts when small enough and
    otherwise shuffles by county.
    """
    medians = exact_quantiles(
        loans.select(
            F.col("borrower_state_code").alias("_state"), F.col("borrower_county").alias("_county"), "mortgage_amount"
        ),
        ["_state", "_county"], "mortgage_amount", median="county_median",
    )
    same_county = (loans["borrower_state_code"] == medians["_state"]) & loans["borrower_county"].eqNullSafe(medians["_county"])
    amount = F.col("mortgage_amount").cast("double")
    return (
        loans.join(medians, same_county, "inner")
        .where(amount > F.lit(k) * F.col("county_median"))
        .select(
            "mortgage_id",
            F.col("borrower_state_code").alias("state_code"),
            F.col("borrower_county").alias("county"),
            "mortgage_amount",
            "county_median",
            (amount / F.col("county_median")).alias("ratio"),
        )
    )


def recording_lag_by_state(loans: DataFrame) -> DataFrame:
    """Days from issuance to recording per state and year: median, maximum, negatives."""
    lag = F.datediff("recording_date", "issuance_date")
    lags = loans.where(F.col("issuance_date").isNotNull()).select(
        _state(), F.year("recording_date").cast("int").alias("year"), lag.alias("_lag")
    )
    summary = lags.groupBy("state_code", "year").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.max("_lag").cast("int").alias("max_lag"),
        F.count_if(F.col("_lag") < 0).alias("negative_lags"),
    )
    medians = exact_quantiles(lags, ["state_code", "year"], "_lag", median="median_lag")
    return summary.join(medians, ["state_code", "year"]).select(
        "state_code", "year", "num_rows", "median_lag", "max_lag", "negative_lags"
    )


def flag_prevalence_by_year(mortgages: DataFrame) -> DataFrame:
    """Share of staged mortgages carrying each of the 15 flags, per recording year.

    A mortgage counts as flagged when any of its delivered copies has the
    flag set.  Copies are first reduced to one row per mortgage and year, the
    year totals are then counted once, and only the 15 small totals per year
    are turned into rows with ``stack``.
    """
    per_loan = mortgages.groupBy(F.year("recording_date").cast("int").alias("recording_year"), "mortgage_id").agg(
        *[F.bool_or(F.col(flag)).alias(flag) for flag in MORTGAGE_FLAGS.values()]
    )
    per_year = per_loan.groupBy("recording_year").agg(
        F.count(F.lit(1)).alias("num_mortgages"),
        *[F.count_if(F.col(flag)).alias(flag) for flag in MORTGAGE_FLAGS.values()],
    )
    pairs = ", ".join(f"'{flag}', `{flag}`" for flag in MORTGAGE_FLAGS.values())
    return per_year.selectExpr(
        "recording_year", "num_mortgages", f"stack({len(MORTGAGE_FLAGS)}, {pairs}) AS (flag, num_flagged)"
    ).select(
        "recording_year", "flag", "num_mortgages", F.col("num_flagged").cast("bigint"),
        (F.col("num_flagged").cast("double") / F.col("num_mortgages").cast("double")).alias("flagged_share"),
    )


def borrower_address_resolution(enriched: DataFrame) -> DataFrame:
    """Per registry state and recording month: loans whose borrower address resolves, and why not.

    A loan without a resolvable borrower address (or with one lacking a
    state) has no place in the monthly fact, so this shows where and when
    the fact loses loans.  Counts are of distinct mortgage ids; an id counts
    as resolved when any of its enriched rows has a borrower state.
    """
    per_loan = enriched.groupBy(
        F.col("mortgage_county_state_code").alias("registry_state"), "recording_month", "mortgage_id"
    ).agg(
        F.bool_or(F.col("borrower_address_id").isNotNull()).alias("_resolved"),
        F.bool_or(F.col("borrower_state_code").isNotNull()).alias("_placed"),
    )
    return (
        per_loan.groupBy("registry_state", "recording_month")
        .agg(
            F.count(F.lit(1)).alias("num_mortgages"),
            F.count_if("_resolved").alias("resolved_mortgages"),
            F.count_if("_placed").alias("placed_mortgages"),
        )
        .withColumn("resolved_share", F.col("resolved_mortgages").cast("double") / F.col("num_mortgages").cast("double"))
    )


# DuckDB statements (test oracles).
_LOANS = STAGED_TABLES_SQL + ENRICHED_SQL_CTE + LOANS_SQL_CTE

STATE_YOY_GROWTH_SQL = _LOANS + (
    ", y AS (SELECT borrower_state_code AS state_code, year(recording_date)::INTEGER AS year, "
    "count(DISTINCT mortgage_id)::BIGINT AS n, sum(mortgage_amount)::DECIMAL(38,0) AS a FROM loans GROUP BY ALL) "
    "SELECT y.state_code, y.year, y.n, y.a, p.a, (y.a - p.a)::DOUBLE / p.a::DOUBLE FROM y "
    "LEFT JOIN y p ON p.state_code = y.state_code AND p.year = y.year - 1"
)
STATE_ROLLING_SQL = _LOANS + (
    ", m AS (SELECT borrower_state_code AS state_code, recording_month, sum(mortgage_amount) AS a, count(*) AS r, "
    "year(recording_month) * 12 + month(recording_month) AS i FROM loans GROUP BY ALL) "
    "SELECT state_code, recording_month, a::DECIMAL(38,0), "
    "(sum(a) OVER w)::DECIMAL(38,0), (sum(r) OVER w)::BIGINT FROM m "
    "WINDOW w AS (PARTITION BY state_code ORDER BY i RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"
)
MEDIAN_BY_COUNTY_YEAR_SQL = _LOANS + (
    " SELECT borrower_state_code, borrower_county, year(recording_date)::INTEGER, count(*)::BIGINT, "
    "median(mortgage_amount::DOUBLE), quantile_disc(mortgage_amount::DOUBLE, 0.9) FROM loans GROUP BY ALL"
)
LOAN_TERM_DISTRIBUTION_SQL = _LOANS + (
    ", t AS (SELECT lender_type, count(DISTINCT mortgage_id) AS c FROM loans GROUP BY ALL) "
    "SELECT l.lender_type, l.loan_term_months, count(DISTINCT l.mortgage_id)::BIGINT, "
    "count(DISTINCT l.mortgage_id)::DOUBLE / any_value(t.c)::DOUBLE FROM loans l "
    "JOIN t ON t.lender_type IS NOT DISTINCT FROM l.lender_type GROUP BY l.lender_type, l.loan_term_months"
)
MATURITY_SCHEDULE_SQL = _LOANS + (
    " SELECT borrower_state_code, year(maturity_date)::INTEGER, count(DISTINCT mortgage_id)::BIGINT, "
    "sum(mortgage_amount)::DECIMAL(38,0) FROM loans WHERE satisfaction_id IS NULL AND maturity_date IS NOT NULL GROUP BY ALL"
)
SATISFACTION_BY_VINTAGE_SQL = _LOANS + (
    " SELECT year(recording_date)::INTEGER, lender_type, count(DISTINCT mortgage_id)::BIGINT, "
    "count(DISTINCT CASE WHEN satisfaction_id IS NOT NULL THEN mortgage_id END)::BIGINT, "
    "count(DISTINCT CASE WHEN satisfaction_id IS NOT NULL THEN mortgage_id END)::DOUBLE / count(DISTINCT mortgage_id)::DOUBLE "
    "FROM loans GROUP BY ALL"
)
BLANKET_LOAN_SUMMARY_SQL = _LOANS + (
    " SELECT year(recording_date)::INTEGER, count(DISTINCT mortgage_id)::BIGINT, sum(mortgage_amount)::DECIMAL(38,0), "
    "avg(num_properties_in_loan::DOUBLE), max(num_properties_in_loan)::INTEGER, "
    "count(DISTINCT CASE WHEN is_blanket_loan THEN mortgage_id END)::BIGINT FROM loans "
    "WHERE num_properties_in_loan >= 2 GROUP BY ALL"
)
REGISTRY_MISMATCH_SQL = STAGED_TABLES_SQL + ENRICHED_SQL_CTE + (
    " SELECT mortgage_county_state_code, borrower_state_code, count(DISTINCT mortgage_id)::BIGINT, "
    "sum(mortgage_amount)::DECIMAL(38,0) FROM enriched WHERE mortgage_county_state_code IS NOT NULL "
    "AND borrower_state_code IS NOT NULL AND upper(trim(mortgage_county_state_code)) <> upper(trim(borrower_state_code)) "
    "GROUP BY ALL"
)
AMOUNT_OUTLIERS_SQL = _LOANS + (
    ", med AS (SELECT borrower_state_code AS s, borrower_county AS c, median(mortgage_amount::DOUBLE) AS m "
    "FROM loans GROUP BY ALL) SELECT l.mortgage_id, l.borrower_state_code, l.borrower_county, l.mortgage_amount, med.m, "
    "l.mortgage_amount::DOUBLE / med.m FROM loans l JOIN med ON med.s = l.borrower_state_code "
    "AND med.c IS NOT DISTINCT FROM l.borrower_county WHERE l.mortgage_amount::DOUBLE > 10 * med.m"
)
RECORDING_LAG_SQL = _LOANS + (
    " SELECT borrower_state_code, year(recording_date)::INTEGER, count(*)::BIGINT, "
    "median((recording_date - issuance_date)::DOUBLE), max(recording_date - issuance_date)::INTEGER, "
    "count(*) FILTER (WHERE recording_date < issuance_date)::BIGINT FROM loans WHERE issuance_date IS NOT NULL GROUP BY ALL"
)
FLAG_PREVALENCE_SQL = STAGED_TABLES_SQL + (
    ", y AS (SELECT year(recording_date)::INTEGER AS recording_year, count(DISTINCT mortgage_id)::BIGINT AS n "
    "FROM stage_mortgages GROUP BY ALL) "
    + " UNION ALL ".join(
        f"SELECT y.recording_year, '{flag}' AS flag, y.n, (SELECT count(DISTINCT mortgage_id) FROM stage_mortgages m "
        f"WHERE year(m.recording_date) = y.recording_year AND m.{flag})::BIGINT AS f, "
        f"(SELECT count(DISTINCT mortgage_id) FROM stage_mortgages m WHERE year(m.recording_date) = y.recording_year "
        f"AND m.{flag})::DOUBLE / y.n::DOUBLE FROM y"
        for flag in MORTGAGE_FLAGS.values()
    )
)
BORROWER_ADDRESS_RESOLUTION_SQL = STAGED_TABLES_SQL + ENRICHED_SQL_CTE + (
    " SELECT mortgage_county_state_code, recording_month, count(DISTINCT mortgage_id)::BIGINT, "
    "count(DISTINCT CASE WHEN borrower_address_id IS NOT NULL THEN mortgage_id END)::BIGINT, "
    "count(DISTINCT CASE WHEN borrower_state_code IS NOT NULL THEN mortgage_id END)::BIGINT, "
    "count(DISTINCT CASE WHEN borrower_address_id IS NOT NULL THEN mortgage_id END)::DOUBLE "
    "/ count(DISTINCT mortgage_id)::DOUBLE FROM enriched GROUP BY ALL"
)
