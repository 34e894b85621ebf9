"""Profiles of delivered data: schema conformance and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.sources.readers import column_report


def source_schema_check(spark: SparkSession, raw_tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, present, type_ok) for every declared column of each raw table.

    Only the schemas are inspected, so the check is instant at any size and
    can stop a run before staging reads any data.
    """
    rows = [r for table, df in raw_tables.items() for r in column_report(table, df)]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean, type_ok boolean")


def raw_duplicate_summary(table: str, raw: DataFrame, id_column: str = "id") -> DataFrame:
    """Repeated rows and ids of one raw table, in two map-side-combined aggregations.

    Whole rows are grouped first (NULL equals NULL, lists compare element by
    element), then the distinct rows are grouped by id.
    """
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    ids = rows.groupBy(id_column).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants")
    )
    has_id = F.col(id_column).isNotNull()
    return ids.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(~has_id, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.count_if(has_id).cast("bigint").alias("distinct_ids"),
        F.count_if(has_id & (F.col("_rows") > 1)).cast("bigint").alias("repeated_ids"),
        F.count_if(has_id & (F.col("_variants") > 1)).cast("bigint").alias("ids_with_conflicting_rows"),
    ).select(F.lit(table).alias("table_name"), "*")


def repeated_mortgage_ids(mortgages: DataFrame) -> DataFrame:
    """Staged mortgage ids delivered more than once, and how their copies differ.

    Copies are compared by a digest of the whole row, so the shuffle carries
    four short columns instead of the table.
    """
    digest = F.md5(F.to_json(F.struct(*mortgages.columns)))
    rows = (
        mortgages.select("mortgage_id", "is_correction", "mortgage_amount", digest.alias("_digest"))
        .groupBy("mortgage_id", "is_correction", "mortgage_amount", "_digest")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        rows.groupBy("mortgage_id")
        .agg(
            F.sum("_copies").cast("bigint").alias("num_rows"),
            F.count(F.lit(1)).cast("bigint").alias("num_distinct_rows"),
            F.coalesce(F.bool_or("is_correction"), F.lit(False)).alias("has_correction"),
            (F.count_distinct("mortgage_amount") > 1).alias("amounts_differ"),
        )
        .where(F.col("num_rows") > 1)
    )


# DuckDB statements (test oracles).
def _raw_summary_sql(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table})::BIGINT, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))::BIGINT, "
        f"(SELECT count(*) FROM {table} WHERE id IS NULL)::BIGINT, "
        f"(SELECT count(DISTINCT id) FROM {table})::BIGINT, "
        f"(SELECT count(*) FROM (SELECT id FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT, "
        f"(SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM {table}) WHERE id IS NOT NULL "
        f"GROUP BY id HAVING count(*) > 1))::BIGINT"
    )


RAW_DUPLICATE_SUMMARY_SQL = " UNION ALL ".join(
    _raw_summary_sql(t) for t in ("mortgages", "addresses", "lenders", "signers", "persons")
)


def _repeated_ids_sql() -> str:
    from loanmart.operators.staging import STAGED_TABLES_SQL

    return STAGED_TABLES_SQL + (
        ", d AS (SELECT DISTINCT * FROM stage_mortgages) "
        "SELECT m.mortgage_id, count(*)::BIGINT, (SELECT count(*) FROM d WHERE d.mortgage_id = m.mortgage_id)::BIGINT, "
        "coalesce(bool_or(m.is_correction), false), count(DISTINCT m.mortgage_amount) > 1 "
        "FROM stage_mortgages m GROUP BY m.mortgage_id HAVING count(*) > 1"
    )


REPEATED_MORTGAGE_IDS_SQL = _repeated_ids_sql()
