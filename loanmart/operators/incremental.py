"""Keeping the stored monthly fact up to date.

Two strategies are offered:

* ``high_water_mark_merge`` reproduces the historical daily load: aggregate
  only loans recorded strictly after the stored table's latest recording
  date, then merge the new cells on the nine grain columns.  It is kept for
  comparison; it loses back-dated loans, replaces partial months with the
  new loans alone and duplicates cells whose grain holds a NULL.
* ``refresh_fact`` (the default) recomputes whole months and replaces exactly
  those month partitions.  It finds the months whose loans changed since the
  last run, late, corrected and withdrawn loans included, so the table always
  equals a full build.  Medians and distinct counts do not add up across
  deliveries, so whole months are the unit of refresh.

The stored fact is a table partitioned by ``recording_month`` that changes in one
step (``loanmart.sources.versions``): a refresh that is stopped anywhere leaves
the old fact whole.  The version notes a count and a hash of each month's loans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.operators.activity import FACT_COLUMNS, FACT_INPUTS, FACT_SCHEMA, GRAIN, monthly_activity
from loanmart.sources.versions import latest_version, read_versioned, replace_in_one_step

PARTITION = "recording_month"


def read_fact(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored fact in its published column order, or None if never written."""
    stored = read_versioned(spark, path, PARTITION, FACT_SCHEMA)
    return None if stored is None else stored.select(*FACT_COLUMNS)


def high_water_mark(stored: DataFrame | None) -> dt.date | None:
    """Latest recording date in the stored fact (one aggregated value)."""
    if stored is None:
        return None
    return stored.agg(F.max("recording_date")).first()[0]


def incremental_new_rows(loans: DataFrame, mark: dt.date | None) -> DataFrame:
    """Loans recorded strictly after the high-water mark; none without a mark."""
    if mark is None:
        return loans.where(F.lit(False))
    return loans.where(F.col("recording_date") > F.lit(mark))


def merge_on_keys(stored: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: replace stored rows whose ``keys`` all equal a delta row's; append the rest.

    Equality is plain SQL equality, so a row with a NULL key never matches
    and is appended again.  An anti join keeps the unmatched stored rows.
    """
    delta_keys = delta.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    matched = None
    for k in keys:
        cond = stored[k] == delta_keys[f"_k_{k}"]
        matched = cond if matched is None else matched & cond
    kept = stored.join(delta_keys, matched, "left_anti")
    return kept.unionByName(delta.select(*stored.columns))


def merge_on_grain(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """The fact's merge: ``merge_on_keys`` on the nine grain columns."""
    return merge_on_keys(stored.select(*FACT_COLUMNS), delta, GRAIN)


def high_water_mark_merge(loans: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored table after one high-water-mark incremental run."""
    delta = monthly_activity(incremental_new_rows(loans, high_water_mark(stored)))
    return merge_on_grain(stored, delta)


def month_digests(loans: DataFrame) -> dict[str, str]:
    """Row count and a hash of all rows per month; one value per month reaches the driver."""
    # Hashing skips NULLs, so which columns are NULL is hashed as well.
    rows = F.xxhash64(*loans.columns, *[F.col(c).isNull() for c in loans.columns]).cast("decimal(38,0)")
    found = loans.groupBy(PARTITION).agg(F.count(F.lit(1)), F.sum(rows).cast("string"))
    return {str(month): f"{n} {digest}" for month, n, digest in found.collect()}


def full_build_fact(spark: SparkSession, loans: DataFrame, path: str) -> None:
    """Write the fact from all loans, replacing every stored month."""
    refresh_fact(spark, loans, path, full=True)


def refresh_fact(spark: SparkSession, loans: DataFrame, path: str, months: Iterable[str | dt.date] = (), full: bool = False) -> None:
    """Recompute every month whose loans were added, corrected or withdrawn since the last run, plus ``months``.

    ``full`` recomputes all months.  ``loans`` is read twice, once for the hashes and once
    for the changed months, so hand over a stored table where it takes work to compute.
    """
    loans = loans.select(*FACT_INPUTS)
    stored = latest_version(spark, path)
    before = {} if stored is None else stored.notes
    now = month_digests(loans)
    named = {str(dt.date.fromisoformat(str(m)).replace(day=1)) for m in months}
    rebuilt = {m for m, digest in now.items() if full or m in named or before.get(m) != digest}
    if stored is None or rebuilt or before.keys() - now.keys():
        some = loans if len(rebuilt) == len(now) else loans.where(F.col(PARTITION).isin([dt.date.fromisoformat(m) for m in rebuilt]))
        replace_in_one_step(spark, monthly_activity(some) if rebuilt else None, path, PARTITION, rebuilt, now)


def _new_rows_sql() -> str:
    from loanmart.operators.activity import LOANS_SQL_CTE
    from loanmart.operators.enrichment import ENRICHED_SQL_CTE
    from loanmart.operators.staging import STAGED_TABLES_SQL

    return STAGED_TABLES_SQL + ENRICHED_SQL_CTE + LOANS_SQL_CTE + (
        " SELECT mortgage_id, recording_date, mortgage_amount, lender_id FROM loans WHERE recording_date > "
        "(SELECT max(recording_date) FROM loans WHERE recording_date <= DATE '2020-06-30')"
    )


# DuckDB statement of the rows picked up after a first load up to 2020-06-30 (test oracle).
INCREMENTAL_NEW_ROWS_SQL = _new_rows_sql()
