"""The daily run's tables under lasting names, and a dictionary of their columns.

Analysts find the staged sources as views in one schema and the marts as
tables in another, from any session that shares the catalogue, without knowing where
the files lie.  The files are kept in the schemas' own folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.operators.incremental import read_fact
from loanmart.plans.daily import PUBLISHED, STAGED_SOURCES, run_daily_build
from loanmart.plans.inputs import DEFAULT_AS_OF
from loanmart.sources.tables import publish_stored

STAGING_SCHEMA, MART_SCHEMA = "raw_staging", "analytics"


def _folder(spark: SparkSession, schema: str) -> str:
    """The folder of a schema, which is made if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    return spark.catalog.getDatabase(schema).locationUri.rstrip("/")


def publish_by_name(
    spark: SparkSession,
    data_dir: str,
    staging_schema: str = STAGING_SCHEMA,
    mart_schema: str = MART_SCHEMA,
    as_of: str = DEFAULT_AS_OF,
    fail_on_error: bool = True,
) -> None:
    """Run the daily job and name its five staged sources and four marts in the catalogue.

    The next run replaces each of them in full.  As in the daily job itself, a run whose
    checks fail ends with ``QualityGateError`` unless ``fail_on_error`` is off; the names
    then still lead to the tables of the last run that passed.
    """
    root = f"{_folder(spark, staging_schema)}/daily"
    run_daily_build(spark, data_dir, root, as_of=as_of, fail_on_error=fail_on_error)
    for name in STAGED_SOURCES:
        publish_stored(spark, f"{root}/{name}", f"{staging_schema}.{name}")
    folder = _folder(spark, mart_schema)
    for name in PUBLISHED:
        mart = read_fact(spark, f"{root}/{name}") if name == "monthly_activity" else spark.read.parquet(f"{root}/{name}")
        # With a path of its own a table can be replaced although an earlier catalogue left files there.
        mart.write.mode("overwrite").option("path", f"{folder}/{name}").saveAsTable(f"{mart_schema}.{name}")


def data_dictionary(spark: SparkSession, *schemas: str) -> DataFrame:
    """One row per column of every view and table in ``schemas``: its place, type, and how often it is null.

    Each object is read once, however many columns it has.
    """
    parts = []
    for schema in schemas:
        for found in spark.catalog.listTables(schema):
            if found.isTemporary:
                continue
            table = spark.table(f"{schema}.{found.name}")
            kind = "view" if found.tableType == "VIEW" else "table"
            counts = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(f"`{c}`").alias(f"_{k}") for k, c in enumerate(table.columns)])
            described = F.array(*[
                F.struct(
                    F.lit(field.name).alias("column_name"), F.lit(kind).alias("object_kind"), F.lit(k + 1).alias("column_position"),
                    F.lit(field.dataType.simpleString()).alias("data_type"), F.col("_rows").alias("num_rows"),
                    (F.col("_rows") - F.col(f"_{k}")).alias("num_nulls"),
                )
                for k, field in enumerate(table.schema.fields)
            ])
            parts.append(counts.select(F.lit(schema).alias("schema_name"), F.lit(found.name).alias("object_name"), F.inline(described)))
    return reduce(DataFrame.unionByName, parts)


def published_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily run's views and tables by name (as of 2026-12-31) and describe what the names lead to.

    Real deliveries always carry repeated ids, which fail checks; this job
    publishes them all the same, and the run is recorded as failed.
    """
    publish_by_name(spark, data_dir, fail_on_error=False)
    return data_dictionary(spark, STAGING_SCHEMA, MART_SCHEMA)
