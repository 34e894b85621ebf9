"""Parsing of raw provider text into typed values.

The provider delivers dates, amounts and flags as text, but a source may also
arrive already typed; every parser here accepts both.  Dates and numbers are
parsed leniently (bad text becomes NULL), flags strictly (unknown text stops
the run), as staging requires.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A date written yyyy-MM-dd, optionally followed by a time of day that is ignored.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"
# A date written MM/dd/yyyy.
US_DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}$"
# A plain signed decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"

# Flag spellings, compared without regard to case.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

WHOLE_NUMBER = T.DecimalType(38, 0)


def parse_date(c: Column, dtype: T.DataType = T.StringType()) -> Column:
    """Date from ``yyyy-MM-dd[ time]`` or ``MM/dd/yyyy`` text; NULL otherwise.

    Impossible calendar dates such as 2019-02-30 or 0000-00-00 are NULL.
    Already-typed dates pass through; timestamps are cut to their date.
    """
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    s = c.cast("string")
    return (
        F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
        .when(s.rlike(US_DATE_PATTERN), F.try_to_date(s, "MM/dd/yyyy"))
        .cast("date")
    )


def parse_whole_number(c: Column, dtype: T.DataType = T.StringType()) -> Column:
    """Whole number from a plain signed decimal text, rounded half away from zero.

    Text with thousands separators, currency signs or letters is NULL.  The
    rounding is decided on the first fractional digit, so it is exact for any
    number of digits.  Numbers too large for 38 digits are NULL.
    """
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast(WHOLE_NUMBER)
    if isinstance(dtype, (T.DecimalType, T.FloatType, T.DoubleType)):
        return F.round(c, 0).try_cast(WHOLE_NUMBER)
    s = c.cast("string")
    integer_digits = F.regexp_extract(s, r"^[+-]?(\d*)", 1)
    first_fraction_digit = F.regexp_extract(s, r"\.(\d)", 1)
    magnitude = F.try_add(
        F.when(integer_digits == "", F.lit("0")).otherwise(integer_digits).try_cast(WHOLE_NUMBER),
        F.when(first_fraction_digit >= "5", F.lit(1)).otherwise(F.lit(0)).cast(WHOLE_NUMBER),
    )
    signed = F.when(F.startswith(s, F.lit("-")), -magnitude).otherwise(magnitude)
    return F.when(s.rlike(PLAIN_DECIMAL_PATTERN), signed).cast(WHOLE_NUMBER)


def parse_flag(c: Column, name: str, dtype: T.DataType = T.StringType()) -> Column:
    """Boolean from a flag spelling; NULL stays NULL; any other text fails the run."""
    if isinstance(dtype, T.BooleanType):
        return c
    if isinstance(dtype, T.NumericType):
        return F.when(c.isNull(), F.lit(None)).otherwise(c != 0).cast("boolean")
    s = c.cast("string")
    lowered = F.lower(s)
    return (
        F.when(s.isNull(), F.lit(None))
        .when(lowered.isin(*TRUE_WORDS), F.lit(True))
        .when(lowered.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit(f"unrecognised flag text in {name}: '"), s, F.lit("'"))))
        .cast("boolean")
    )


def parse_text_list(c: Column, dtype: T.DataType = T.StringType()) -> Column:
    """A list of text: arrays keep their elements as text, JSON text is decoded.

    Lists of text are transformed too.  Spark compiles a selection with such a step into
    many short methods instead of a single one, which for all columns of a mortgage would
    be too long for the JVM to optimise, and parsing takes less than half the time.
    """
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: x.cast("string"))
    return F.from_json(c.cast("string"), "array<string>")


def blank_to_null(c: Column) -> Column:
    """Text trimmed of spaces, or NULL when nothing is left."""
    return F.nullif(F.trim(c), F.lit(""))
