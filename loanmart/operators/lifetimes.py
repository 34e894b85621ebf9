"""How long loans live: from recording to payoff or maturity.

``loan_lives`` brings mortgages and recorded satisfactions together.  On top of it,
``property_peak_liens`` finds when most loans lay on a property at once, and
``loan_payoff_curves`` how fast the loans of each year are paid off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.functions.parsing import parse_date
from loanmart.operators.staging import DUCKDB_DATE, STAGED_TABLES_SQL


def loan_lives(mortgages: DataFrame, satisfactions: DataFrame) -> DataFrame:
    """(mortgage_id, recorded_on, matures_on, paid_on) of each loan whose end is known or that has none yet.

    ``satisfactions`` is the raw table.  A loan is paid off on the earliest recording date of any
    satisfaction that any of its rows names.  Loans that name only satisfactions without a
    usable date are left out: they are paid off, but nobody knows when.
    """
    loans = mortgages.groupBy("mortgage_id").agg(
        F.min("recording_date").alias("recorded_on"),
        F.max("maturity_date").alias("matures_on"),
        F.max(F.col("satisfaction_id").isNotNull()).alias("_satisfied"),
    )
    day = parse_date(F.col("recording_date"), satisfactions.schema["recording_date"].dataType)
    paid = satisfactions.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("satisfaction_id")).agg(F.min(day).alias("paid_on"))
    named = mortgages.where(F.col("satisfaction_id").isNotNull()).select("mortgage_id", "satisfaction_id").distinct()
    payoffs = named.join(paid, "satisfaction_id").groupBy("mortgage_id").agg(F.min("paid_on").alias("paid_on"))
    return loans.join(payoffs, "mortgage_id", "left").where(~F.col("_satisfied") | F.col("paid_on").isNotNull()).drop("_satisfied")


def property_peak_liens(mortgages: DataFrame, satisfactions: DataFrame) -> DataFrame:
    """Per property the most loans open on one day, the first such day, and the first later day with fewer.

    A loan is open from its recording until the day before its payoff or maturity, whichever
    comes first.  Openings and closings are counted per property and day before
    anything is ordered, so a property's history has as many rows as days, however many
    loans lie on it.
    """
    ends = F.least("matures_on", "paid_on")
    lives = loan_lives(mortgages, satisfactions).select("mortgage_id", "recorded_on", ends.alias("ends_on"))
    lives = lives.where(F.col("ends_on").isNull() | (F.col("ends_on") > F.col("recorded_on")))
    links = mortgages.select("mortgage_id", F.explode("property_address_ids_array").alias("property_address_id"))
    links = links.where(F.col("property_address_id") != "").distinct()
    steps = F.array(F.struct(F.col("recorded_on").alias("day"), F.lit(1).alias("step")), F.struct(F.col("ends_on").alias("day"), F.lit(-1).alias("step")))
    days = (
        links.join(lives, "mortgage_id")
        .select("property_address_id", F.inline(steps))
        .where(F.col("day").isNotNull())
        .groupBy("property_address_id", "day")
        .agg(F.sum("step").alias("step"))
    )
    whole = Window.partitionBy("property_address_id")
    counted = (
        days.withColumn("open", F.sum("step").over(whole.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("max_open", F.max("open").over(whole))
        .withColumn("peak_from", F.min(F.when(F.col("open") == F.col("max_open"), F.col("day"))).over(whole))
    )
    fewer = (F.col("day") > F.col("peak_from")) & (F.col("open") < F.col("max_open"))
    return counted.groupBy("property_address_id").agg(
        F.max("max_open").alias("max_open"), F.min("peak_from").alias("peak_from"), F.min(F.when(fewer, F.col("day"))).alias("peak_until")
    )


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def loan_payoff_curves(mortgages: DataFrame, satisfactions: DataFrame, as_of: str) -> DataFrame:
    """Per recording year and age in months: loans still observed, loans paid off, and the share that stays open.

    Open loans count as observed up to their age at ``as_of`` and no longer, so recent years
    don't look slower than they are.  Loans are counted per year and month first; what is
    ordered after that are a few hundred rows for each year.
    """
    now = F.lit(as_of).cast("date")
    lives = loan_lives(mortgages, satisfactions).where(F.col("recorded_on") <= now)
    lives = lives.where(F.col("paid_on").isNull() | (F.col("paid_on") >= F.col("recorded_on")))
    paid = F.coalesce(F.col("paid_on") <= now, F.lit(False))
    counted = lives.groupBy(
        F.year("recorded_on").alias("vintage_year"),
        (_month_number(F.when(paid, F.col("paid_on")).otherwise(now)) - _month_number(F.col("recorded_on"))).alias("months"),
    ).agg(F.count(F.lit(1)).alias("_loans"), F.count_if(paid).alias("paid_off"))
    year = Window.partitionBy("vintage_year").orderBy("months")
    at_risk = F.sum("_loans").over(year.rowsBetween(0, Window.unboundedFollowing))
    steps = counted.withColumn("at_risk", at_risk).where(F.col("paid_off") > 0)
    share = F.product(1 - F.col("paid_off") / F.col("at_risk")).over(year.rowsBetween(Window.unboundedPreceding, 0))
    return steps.select("vintage_year", "months", "at_risk", "paid_off", share.alias("open_share"))


# DuckDB statements of the same results.
_LIVES_SQL = STAGED_TABLES_SQL + (
    f", paid AS (SELECT id, min({DUCKDB_DATE.format(c='recording_date')}) AS day FROM satisfactions GROUP BY id), "
    "lives AS (SELECT mortgage_id, min(recording_date) AS recorded_on, max(maturity_date) AS matures_on, min(day) AS paid_on "
    "FROM stage_mortgages LEFT JOIN paid ON id = satisfaction_id GROUP BY mortgage_id HAVING count(satisfaction_id) = 0 OR min(day) IS NOT NULL)"
)
PROPERTY_PEAK_LIENS_SQL = _LIVES_SQL + (
    ", links AS (SELECT DISTINCT mortgage_id, unnest(property_address_ids_array) AS p FROM stage_mortgages), "
    "spans AS (SELECT p, recorded_on AS a, coalesce(least(matures_on, paid_on), DATE '9999-01-01') AS b FROM links JOIN lives USING (mortgage_id) "
    "WHERE p <> '' AND coalesce(least(matures_on, paid_on) > recorded_on, true)), "
    "days AS (SELECT p, a AS day FROM spans UNION SELECT p, b FROM spans), "
    "counts AS (SELECT p, day, (SELECT count(*) FROM spans s WHERE s.p = days.p AND s.a <= day AND day < s.b) AS n FROM days), "
    "peaks AS (SELECT p, max(n) AS most, arg_max(day, (n, -epoch(day))) AS since FROM counts GROUP BY p) "
    "SELECT p, most, since, nullif((SELECT min(day) FROM counts c WHERE c.p = peaks.p AND day > since AND n < most), DATE '9999-01-01') FROM peaks"
)
LOAN_PAYOFF_CURVES_SQL = _LIVES_SQL + (
    ", ages AS (SELECT year(recorded_on) AS y, coalesce(paid_on <= DATE '2026-12-31', false) AS paid, "
    "datediff('month', recorded_on, CASE WHEN paid_on <= DATE '2026-12-31' THEN paid_on ELSE DATE '2026-12-31' END) AS m "
    "FROM lives WHERE recorded_on <= DATE '2026-12-31' AND coalesce(paid_on >= recorded_on, true)), "
    "steps AS (SELECT y, m, (SELECT count(*) FROM ages a WHERE a.y = s.y AND a.m >= s.m) AS at_risk, count(*) AS paid_off "
    "FROM ages s WHERE paid GROUP BY y, m) "
    "SELECT y::INTEGER, m::INTEGER, at_risk, paid_off, "
    "(SELECT product(1 - e.paid_off / e.at_risk) FROM steps e WHERE e.y = steps.y AND e.m <= steps.m) FROM steps"
)
