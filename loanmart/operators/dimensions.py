"""The three published dimensions: calendar, lender and property."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.functions.dates import last_of_quarter, last_of_year, weekday_sunday_zero

# The calendar starts on 2000-01-01 and spans "30 years" counted as 365 x 30 days.
CALENDAR_START = "2000-01-01"
CALENDAR_DAYS = 365 * 30


def date_spine(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Consecutive days from ``start``; ``spark.range`` generates them on executors."""
    return spark.range(days).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_day"))


def calendar_dimension(
    spark: SparkSession,
    start: str = CALENDAR_START,
    days: int = CALENDAR_DAYS,
    as_of: str | dt.date | None = None,
    ordered: bool = True,
) -> DataFrame:
    """One row per day up to ``as_of`` (today when omitted), ordered by day.

    Month and day names are full English names without padding.  Consumers
    that do not need the order (checks, joins) pass ``ordered=False`` to skip
    the global sort.
    """
    limit = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    d = F.col("date_day")
    dow = weekday_sunday_zero(d)
    calendar = (
        date_spine(spark, start, days)
        .where(d <= limit)
        .select(
            d,
            F.year(d).alias("year"),
            F.month(d).alias("month_of_year"),
            F.dayofmonth(d).alias("day_of_month"),
            F.quarter(d).alias("quarter_of_year"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.date_format(d, "MMM").alias("month_name_short"),
            dow.alias("day_of_week"),
            F.date_format(d, "EEEE").alias("day_name"),
            F.date_format(d, "EEE").alias("day_name_short"),
            F.weekofyear(d).alias("week_of_year_iso"),
            F.dayofyear(d).alias("day_of_year"),
            F.trunc(d, "month").alias("first_day_of_month"),
            F.last_day(d).alias("last_day_of_month"),
            F.trunc(d, "quarter").alias("first_day_of_quarter"),
            last_of_quarter(d).alias("last_day_of_quarter"),
            F.trunc(d, "year").alias("first_day_of_year"),
            last_of_year(d).alias("last_day_of_year"),
            dow.isin(0, 6).alias("is_weekend"),
        )
    )
    return calendar.orderBy("date_day") if ordered else calendar


def lender_dimension(lenders: DataFrame) -> DataFrame:
    """Current-state lender dimension; a missing type is labelled 'Unknown'."""
    return lenders.select(
        "lender_id",
        "lender_name",
        F.coalesce(F.col("lender_type"), F.lit("Unknown")).alias("lender_type"),
        "lender_address_full",
        "lender_domain_name",
    )


def property_dimension(addresses: DataFrame) -> DataFrame:
    """Every staged address as a property, repeats kept."""
    return addresses.select(
        F.col("address_id").alias("property_id"),
        "full_address", "short_address", "street_number", "street_name", "unit_number", "city",
        "county_name", "state_code", "zip_code", "latitude", "longitude", "region_id",
    )


# DuckDB statements of the lender and property dimensions (test oracles).
LENDER_DIMENSION_SQL = (
    "SELECT id AS lender_id, name AS lender_name, coalesce(lender_type, 'Unknown') AS lender_type, "
    "trim(address) AS lender_address_full, domain_name AS lender_domain_name FROM lenders WHERE id IS NOT NULL"
)
PROPERTY_DIMENSION_SQL = (
    "SELECT id AS property_id, address_full AS full_address, address_short AS short_address, street_number, "
    "street_name, unit AS unit_number, city, county AS county_name, state AS state_code, trim(zip_code) AS zip_code, "
    "latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, region_id FROM addresses "
    "WHERE id IS NOT NULL AND length(trim(zip_code)) BETWEEN 5 AND 10"
)
