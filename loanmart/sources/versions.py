"""Partitioned tables whose changes appear in one step.

The rows of each partition lie on one of two sides of the table's folder.  A
change writes new partitions to the side that readers do not use, and then one
small file: the next version, which lists the side of every partition, with a note
about its contents.  Readers follow the latest version.  A run that is stopped
anywhere thus leaves the table as it was, and the folder never holds more than
two copies of a partition or two versions.

A query that began before a change goes on reading the old side; it fails only
if two more changes to the same partition overtake it.  One writer at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.sources.tables import read_table, replace_partitions

VERSIONS = "version long, partition string, side int, note string, half int"


@dataclass(frozen=True)
class Version:
    """A state of a table: the side and the note of each partition, by its value as text."""

    number: int
    sides: dict[str, int]
    notes: dict[str, str]


def latest_version(spark: SparkSession, path: str) -> Version | None:
    """The version that readers follow, or None if the table was never written."""
    stored = read_table(spark, f"{path}/versions", VERSIONS)
    # Two versions with one row per partition at most.
    rows = [] if stored is None else stored.collect()
    if not rows:
        return None
    number = max(r.version for r in rows)
    listed = [r for r in rows if r.version == number and r.partition is not None]
    return Version(number, {r.partition: r.side for r in listed}, {r.partition: r.note for r in listed})


def read_versioned(spark: SparkSession, path: str, column: str, schema: str) -> DataFrame | None:
    """The table's rows as of its latest version; partitions on the other side are not scanned."""
    version = latest_version(spark, path)
    if version is None:
        return None
    data = read_table(spark, f"{path}/data", f"{schema}, side int") if version.sides else None
    if data is None:
        return spark.createDataFrame([], schema)
    by_side = [[value for value, side in version.sides.items() if side == s] for s in (0, 1)]
    live = [(F.col("side") == s) & F.col(column).cast("string").isin(values) for s, values in enumerate(by_side) if values]
    return data.where(live[0] if len(live) == 1 else live[0] | live[1]).drop("side")


def replace_in_one_step(
    spark: SparkSession, df: DataFrame | None, path: str, column: str, replaced: set[str], notes: dict[str, str]
) -> None:
    """Make ``notes`` the table's partitions, with those in ``replaced`` taken from ``df``.

    Partitions that ``notes`` does not name leave the table.  ``df`` holds rows
    of replaced partitions only, and may be None when there are none.
    """
    before = latest_version(spark, path) or Version(0, {}, {})
    sides = {value: 1 - before.sides.get(value, 1) if value in replaced else before.sides[value] for value in notes}
    if df is not None:
        second = [value for value in replaced if sides.get(value) == 1]
        side = F.when(F.col(column).cast("string").isin(second), 1).otherwise(0) if second else F.lit(0)
        replace_partitions(df.withColumn("side", side), f"{path}/data", "side", column)
    number = before.number + 1
    rows = [(number, None, None, None, number % 2), *((number, value, sides[value], notes[value], number % 2) for value in notes)]
    replace_partitions(spark.createDataFrame(rows, VERSIONS).coalesce(1), f"{path}/versions", "half")


def name_versioned(spark: SparkSession, path: str, column: str, columns: list[str], name: str) -> None:
    """Give the table a lasting name in the catalogue: a view that follows the latest version."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM parquet.`{path}/data` AS d LEFT SEMI JOIN "
        f"(SELECT * FROM (SELECT *, max(version) OVER () AS latest FROM parquet.`{path}/versions`) WHERE version = latest) AS v "
        f"ON v.side = d.side AND v.partition = CAST(d.{column} AS STRING)"
    )
