"""Data-quality checks.

Each check returns its violating rows; no rows means a pass.  Row-local
checks on one table (not-null, range, length) are evaluated together in one
scan of that table: every row yields an array of the checks it fails, which
is exploded, so the table is read once however many checks it has.

The suite covers the project's 38 checks: 18 not-null, 7 unique, 3
relationship, 6 range, 3 length and 1 unique combination.
``quality_report`` summarises them per check with severity and status,
``run_outcome`` says in one row whether the run failed, and
``QualityGateError`` is raised by callers that must stop on error failures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """At least one error-severity check failed."""


@dataclass(frozen=True)
class Tables:
    """The tables the checks read."""

    addresses: DataFrame
    lenders: DataFrame
    mortgages: DataFrame
    persons: DataFrame
    signers: DataFrame
    enriched: DataFrame
    calendar: DataFrame
    fact: DataFrame
    property_links: DataFrame


# Not-null checks: table name -> (id column, checked columns).
NOT_NULL_CHECKS = {
    "addresses": ("address_id", ["address_id"]),
    "lenders": ("lender_id", ["lender_id", "lender_name"]),
    "mortgages": ("mortgage_id", ["mortgage_id", "lender_id", "recording_date", "county_state_code"]),
    "persons": ("person_id", ["person_id"]),
    "signers": ("signer_record_id", ["signer_record_id", "mortgage_id", "signer_full_name_normalized"]),
    "enriched": ("mortgage_id", ["mortgage_id", "lender_id", "recording_month"]),
    "calendar": ("date_day", ["date_day", "year"]),
    "monthly_activity": (None, ["recording_month", "property_state_code"]),
}

# Uniqueness checks: table name -> key column.
UNIQUE_CHECKS = {
    "addresses": "address_id",
    "lenders": "lender_id",
    "mortgages": "mortgage_id",
    "persons": "person_id",
    "signers": "signer_record_id",
    "enriched": "mortgage_id",
    "calendar": "date_day",
}

# Relationship checks: (child table, column, parent table, parent column, severity).
RELATIONSHIP_CHECKS = [
    ("mortgages", "lender_id", "lenders", "lender_id", "error"),
    ("mortgages", "borrower_address_id", "addresses", "address_id", "warn"),
    ("signers", "mortgage_id", "mortgages", "mortgage_id", "error"),
]

# Inclusive ranges: table name -> [(column, low, high)], None for an open end.
RANGE_CHECKS = {
    "addresses": [("latitude", -90, 90), ("longitude", -180, 180)],
    "mortgages": [("mortgage_amount", 0, None), ("loan_term_months", 1, 2500)],
    "monthly_activity": [("total_mortgage_amount", 0, None), ("num_mortgages", 0, None)],
}

# Inclusive character-length bounds: table name -> [(column, low, high)].
LENGTH_CHECKS = {
    "addresses": [("state_code", 2, 2), ("zip_code", 5, 10)],
    "mortgages": [("county_state_code", 2, 4)],
}

ID_COLUMNS = {
    "addresses": "address_id", "lenders": "lender_id", "mortgages": "mortgage_id", "persons": "person_id",
    "signers": "signer_record_id", "enriched": "mortgage_id", "calendar": "date_day", "monthly_activity": None,
}

PROPERTY_LINK_CHECK = ("property_links", "unique_combination:mortgage_id,property_address_id")


# ---------------------------------------------------------------- single checks on any table
#
# Each returns the violating rows of ``df``.  The suite below evaluates the
# project's rules in batches (one scan per table), but these work on any
# DataFrame and column.


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value held by two or more rows, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("record_count"))
        .where(F.col("record_count") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no equal ``field`` in the parent."""
    keys = parent.select(F.col(field).alias("_parent_key"))
    present = child.where(F.col(column).isNotNull())
    return present.join(keys, present[column] == keys["_parent_key"], "left_anti")


def check_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Rows whose non-NULL value lies outside [low, high] (either end may be open)."""
    return df.where(_outside(F.col(column), low, high))


def check_length(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    """Rows whose non-NULL text has fewer than ``low`` or more than ``high`` characters."""
    return df.where(_outside(F.length(F.col(column)), low, high))


def check_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a SQL predicate is false (NULL passes)."""
    return df.where(~F.coalesce(F.expr(predicate), F.lit(True)))


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations of ``columns`` (NULL is a value) held by two or more rows."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("record_count")).where(F.col("record_count") > 1)


def _table(tables: Tables, name: str) -> DataFrame:
    return getattr(tables, "fact" if name == "monthly_activity" else name)


def _as_text(c: Column, name: str) -> Column:
    return F.date_format(c, "yyyy-MM-dd") if name == "date_day" else c.cast("string")


def _record_id(table: str) -> Column:
    id_col = ID_COLUMNS[table]
    return F.lit(None).cast("string") if id_col is None else _as_text(F.col(id_col), id_col)


def _row_checks(df: DataFrame, table: str, failures: list[tuple[str, Column]], extra: list[Column]) -> DataFrame:
    """Rows of ``df`` exploded once per failing check, with the check name."""
    names = F.filter(F.array(*[F.when(bad, F.lit(name)) for name, bad in failures]), lambda x: x.isNotNull())
    return df.select(
        F.lit(table).alias("table_name"),
        _record_id(table).alias("record_id"),
        *extra,
        F.explode(names).alias("check_name"),
    )


def null_key_violations(tables: Tables) -> DataFrame:
    out = None
    for table, (_, columns) in NOT_NULL_CHECKS.items():
        failures = [(f"not_null:{c}", F.col(c).isNull()) for c in columns]
        part = _row_checks(_table(tables, table), table, failures, []).select("table_name", "check_name", "record_id")
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_key_violations(tables: Tables) -> DataFrame:
    """One row per non-NULL key value held by two or more rows (map-side counted)."""
    out = None
    for table, key in UNIQUE_CHECKS.items():
        part = (
            _table(tables, table)
            .where(F.col(key).isNotNull())
            .groupBy(_as_text(F.col(key), key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("record_count"))
            .where(F.col("record_count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(f"unique:{key}").alias("check_name"), "key_value", "record_count")
        )
        out = part if out is None else out.unionByName(part)
    return out


def relationship_violations(tables: Tables) -> DataFrame:
    """Child rows whose non-NULL reference has no equal value in the parent (anti joins)."""
    out = None
    for child, column, parent, parent_column, severity in RELATIONSHIP_CHECKS:
        parent_keys = _table(tables, parent).select(F.col(parent_column).alias("_parent_key"))
        child_df = _table(tables, child).where(F.col(column).isNotNull())
        part = child_df.join(parent_keys, child_df[column] == parent_keys["_parent_key"], "left_anti").select(
            F.lit(child).alias("table_name"),
            F.lit(f"relationship:{column}").alias("check_name"),
            _record_id(child).alias("record_id"),
            F.col(column).cast("string").alias("bad_value"),
            F.lit(severity).alias("severity"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _outside(c: Column, low, high) -> Column:
    bad = c < F.lit(low) if low is not None else F.lit(False)
    if high is not None:
        bad = bad | (c > F.lit(high))
    return c.isNotNull() & bad


def range_violations(tables: Tables) -> DataFrame:
    out = None
    for table, checks in RANGE_CHECKS.items():
        failures = [(f"range:{c}", _outside(F.col(c), lo, hi)) for c, lo, hi in checks]
        value = F.coalesce(*[F.when(F.col("check_name") == f"range:{c}", F.col(c).cast("double")) for c, _, _ in checks])
        df = _table(tables, table)
        part = (
            _row_checks(df, table, failures, [F.col(c) for c, _, _ in checks])
            .select("table_name", "check_name", "record_id", value.alias("value"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def length_violations(tables: Tables) -> DataFrame:
    out = None
    for table, checks in LENGTH_CHECKS.items():
        failures = [(f"length:{c}", _outside(F.length(F.col(c)), lo, hi)) for c, lo, hi in checks]
        value = F.coalesce(*[F.when(F.col("check_name") == f"length:{c}", F.col(c)) for c, _, _ in checks])
        part = (
            _row_checks(_table(tables, table), table, failures, [F.col(c) for c, _, _ in checks])
            .select("table_name", "check_name", "record_id", value.alias("bad_value"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_property_links(property_links: DataFrame) -> DataFrame:
    """(mortgage_id, property_address_id) pairs held by two or more link rows; NULL is a value."""
    return check_unique_combination(property_links, ["mortgage_id", "property_address_id"])


def check_catalog() -> list[tuple[str, str, str]]:
    """(table_name, check_name, severity) of all 38 checks."""
    rows = []
    for table, (_, columns) in NOT_NULL_CHECKS.items():
        rows += [(table, f"not_null:{c}", "error") for c in columns]
    rows += [(table, f"unique:{key}", "error") for table, key in UNIQUE_CHECKS.items()]
    rows += [(child, f"relationship:{col}", sev) for child, col, _, _, sev in RELATIONSHIP_CHECKS]
    for table, checks in RANGE_CHECKS.items():
        rows += [(table, f"range:{c}", "error") for c, _, _ in checks]
    for table, checks in LENGTH_CHECKS.items():
        rows += [(table, f"length:{c}", "error") for c, _, _ in checks]
    rows.append((*PROPERTY_LINK_CHECK, "error"))
    return rows


def _row_local_counts(tables: Tables) -> DataFrame:
    """Failures of every not-null, range and length check: one aggregate per table.

    Each table is scanned once; each check is a ``count_if`` in that scan's
    aggregate, so only one row per table leaves the scan.
    """
    out = None
    for table in NOT_NULL_CHECKS:
        checks = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL_CHECKS[table][1]]
        checks += [(f"range:{c}", _outside(F.col(c), lo, hi)) for c, lo, hi in RANGE_CHECKS.get(table, [])]
        checks += [(f"length:{c}", _outside(F.length(F.col(c)), lo, hi)) for c, lo, hi in LENGTH_CHECKS.get(table, [])]
        totals = _table(tables, table).agg(*[F.count_if(bad).alias(f"_c{n}") for n, (_, bad) in enumerate(checks)])
        pairs = ", ".join(f"'{name}', _c{n}" for n, (name, _) in enumerate(checks))
        part = totals.selectExpr(f"'{table}' AS table_name", f"stack({len(checks)}, {pairs}) AS (check_name, failures)")
        out = part if out is None else out.unionByName(part)
    return out


def quality_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """One row per check: failures (violating rows, or repeated values), severity, status."""
    keyed = (
        duplicate_key_violations(tables).select("table_name", "check_name")
        .unionByName(relationship_violations(tables).select("table_name", "check_name"))
        .unionByName(
            duplicate_property_links(tables.property_links).select(
                F.lit(PROPERTY_LINK_CHECK[0]).alias("table_name"), F.lit(PROPERTY_LINK_CHECK[1]).alias("check_name")
            )
        )
        .groupBy("table_name", "check_name")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    counted = _row_local_counts(tables).unionByName(keyed)
    catalog = spark.createDataFrame(check_catalog(), "table_name string, check_name string, severity string")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return catalog.join(counted, ["table_name", "check_name"], "left").select(
        "table_name",
        "check_name",
        "severity",
        failures.alias("failures"),
        F.when(failures == 0, F.lit("pass")).when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail")).alias(
            "status"
        ),
    )


def run_outcome(report: DataFrame) -> DataFrame:
    """One row for a run of the checks: when it was, how many checks failed or warned, and whether the run failed."""
    failed, warned = F.count_if(F.col("status") == "fail"), F.count_if(F.col("status") == "warn")
    return report.agg(
        F.current_timestamp().alias("checked_at"),
        F.count(F.lit(1)).alias("num_checks"),
        failed.alias("num_failed"),
        warned.alias("num_warned"),
        F.when(failed > 0, "failed").otherwise("passed").alias("outcome"),
    )


def enforce(report: DataFrame) -> None:
    """Raise ``QualityGateError`` when any error-severity check failed."""
    failed = report.where(F.col("status") == "fail").select("table_name", "check_name", "failures").collect()
    if failed:
        listing = ", ".join(f"{r.table_name}.{r.check_name} ({r.failures})" for r in failed)
        raise QualityGateError(f"{len(failed)} error checks failed: {listing}")


# DuckDB statements of the checks (test oracles), over the staged, enriched,
# calendar and fact common table expressions.
def _duck_sources() -> str:
    from loanmart.operators.activity import FACT_SQL_CTE, LOANS_SQL_CTE
    from loanmart.operators.enrichment import ENRICHED_SQL_CTE, PROPERTY_LINKS_SQL_CTE
    from loanmart.operators.staging import STAGED_TABLES_SQL

    calendar = (
        ", calendar AS (SELECT d AS date_day, year(d) AS year FROM (SELECT unnest(generate_series(DATE '2000-01-01', "
        "DATE '2000-01-01' + INTERVAL (365 * 30 - 1) DAY, INTERVAL 1 DAY))::DATE AS d) WHERE d <= DATE '2026-12-31')"
    )
    aliases = (
        ", addresses_t AS (SELECT * FROM stage_addresses), lenders_t AS (SELECT * FROM stage_lenders), "
        "mortgages_t AS (SELECT * FROM stage_mortgages), persons_t AS (SELECT * FROM stage_persons), "
        "signers_t AS (SELECT * FROM stage_signers), enriched_t AS (SELECT * FROM enriched), "
        "calendar_t AS (SELECT * FROM calendar), monthly_activity_t AS (SELECT * FROM fact)"
    )
    return STAGED_TABLES_SQL + ENRICHED_SQL_CTE + LOANS_SQL_CTE + FACT_SQL_CTE + PROPERTY_LINKS_SQL_CTE + calendar + aliases


def _duck_id(table: str) -> str:
    col = ID_COLUMNS[table]
    if col is None:
        return "NULL::VARCHAR"
    return "strftime(date_day, '%Y-%m-%d')" if col == "date_day" else f"{col}::VARCHAR"


def _null_key_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, 'not_null:{c}' AS check_name, {_duck_id(t)} AS record_id FROM {t}_t WHERE {c} IS NULL"
        for t, (_, cols) in NOT_NULL_CHECKS.items()
        for c in cols
    ]
    return " UNION ALL ".join(parts)


def _unique_sql() -> str:
    parts = []
    for t, key in UNIQUE_CHECKS.items():
        value = "strftime(date_day, '%Y-%m-%d')" if key == "date_day" else key
        parts.append(
            f"SELECT '{t}' AS table_name, 'unique:{key}' AS check_name, {value} AS key_value, count(*)::BIGINT AS record_count "
            f"FROM {t}_t WHERE {key} IS NOT NULL GROUP BY {value} HAVING count(*) > 1"
        )
    return " UNION ALL ".join(parts)


def _relationship_sql() -> str:
    parts = [
        f"SELECT '{child}' AS table_name, 'relationship:{col}' AS check_name, {_duck_id(child)} AS record_id, "
        f"{col} AS bad_value, '{sev}' AS severity FROM {child}_t c WHERE {col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent}_t p WHERE p.{pcol} = c.{col})"
        for child, col, parent, pcol, sev in RELATIONSHIP_CHECKS
    ]
    return " UNION ALL ".join(parts)


def _range_sql() -> str:
    parts = []
    for t, checks in RANGE_CHECKS.items():
        for c, lo, hi in checks:
            bad = f"{c} < {lo}" + (f" OR {c} > {hi}" if hi is not None else "")
            parts.append(
                f"SELECT '{t}' AS table_name, 'range:{c}' AS check_name, {_duck_id(t)} AS record_id, {c}::DOUBLE AS value "
                f"FROM {t}_t WHERE {c} IS NOT NULL AND ({bad})"
            )
    return " UNION ALL ".join(parts)


def _length_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, 'length:{c}' AS check_name, {_duck_id(t)} AS record_id, {c} AS bad_value "
        f"FROM {t}_t WHERE {c} IS NOT NULL AND length({c}) NOT BETWEEN {lo} AND {hi}"
        for t, checks in LENGTH_CHECKS.items()
        for c, lo, hi in checks
    ]
    return " UNION ALL ".join(parts)


_DUPLICATE_LINKS = (
    "SELECT mortgage_id, property_address_id, count(*)::BIGINT AS record_count FROM property_links "
    "GROUP BY mortgage_id, property_address_id HAVING count(*) > 1"
)

NULL_KEY_VIOLATIONS_SQL = _duck_sources() + " " + _null_key_sql()
DUPLICATE_KEY_VIOLATIONS_SQL = _duck_sources() + " " + _unique_sql()
RELATIONSHIP_VIOLATIONS_SQL = _duck_sources() + " " + _relationship_sql()
RANGE_VIOLATIONS_SQL = _duck_sources() + " " + _range_sql()
LENGTH_VIOLATIONS_SQL = _duck_sources() + " " + _length_sql()
DUPLICATE_PROPERTY_LINKS_SQL = _duck_sources() + " " + _DUPLICATE_LINKS
QUALITY_REPORT_SQL = (
    _duck_sources()
    + ", v AS ("
    + " UNION ALL ".join(
        f"SELECT table_name, check_name FROM ({q})"
        for q in (_null_key_sql(), _unique_sql(), _relationship_sql(), _range_sql(), _length_sql())
    )
    + f" UNION ALL SELECT '{PROPERTY_LINK_CHECK[0]}', '{PROPERTY_LINK_CHECK[1]}' FROM ({_DUPLICATE_LINKS})), "
    "c AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{t}', '{c}', '{s}')" for t, c, s in check_catalog())
    + ") AS c(table_name, check_name, severity)) "
    "SELECT c.table_name, c.check_name, c.severity, count(v.check_name)::BIGINT AS failures, "
    "CASE WHEN count(v.check_name) = 0 THEN 'pass' WHEN c.severity = 'warn' THEN 'warn' ELSE 'fail' END AS status "
    "FROM c LEFT JOIN v ON v.table_name = c.table_name AND v.check_name = c.check_name "
    "GROUP BY c.table_name, c.check_name, c.severity"
)
