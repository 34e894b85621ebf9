"""Text normalisation used to compare names across sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squeeze(c: Column) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")


def normalize_name(c: Column) -> Column:
    """Name key: trimmed, white space collapsed, upper-cased (accents kept)."""
    return F.upper(squeeze(c))


def fold_case(c: Column) -> Column:
    """Caseless form for equality tests (upper then lower, as Unicode folding does)."""
    return F.lower(F.upper(c))


def non_blank(c: Column) -> Column:
    """True for text that is neither NULL nor empty after trimming spaces."""
    return c.isNotNull() & (F.trim(c) != "")
