"""Calendar expressions for the date dimension and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_of_month(d: Column) -> Column:
    return F.trunc(d, "month")


def first_of_year(d: Column) -> Column:
    return F.trunc(d, "year")


def last_of_quarter(d: Column) -> Column:
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))


def last_of_year(d: Column) -> Column:
    return F.make_date(F.year(d), F.lit(12), F.lit(31))


def weekday_sunday_zero(d: Column) -> Column:
    """Day of week with Sunday = 0 and Saturday = 6."""
    return F.dayofweek(d) - 1


def months_between_firsts(later: Column, earlier: Column) -> Column:
    """Whole months between two first-of-month dates."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
