"""Reading raw sources against their declared columns.

``read_source`` opens a raw table, checks that every declared column is
present (names compared without regard to case) and of an accepted type, and
returns the declared columns in declared order under their canonical names.
Extra columns are ignored, and because the selection happens before any
action, Spark's column pruning keeps them out of the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanmart.sources.schemas import COORDINATE, DATE, FLAG, NUMBER, RAW_COLUMNS, TEXT_LIST


class SourceSchemaError(ValueError):
    """A raw source lacks a declared column or carries it with an unusable type."""


def type_accepted(kind: str, dtype: T.DataType) -> bool:
    """Whether a raw column of this kind is text or already has the type that staging gives it (any number for a number)."""
    if kind == NUMBER:
        return isinstance(dtype, (T.StringType, T.NumericType))
    if kind == TEXT_LIST:
        return isinstance(dtype, T.StringType) or (isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StringType))
    return isinstance(dtype, T.StringType) or dtype == {DATE: T.DateType(), FLAG: T.BooleanType(), COORDINATE: T.DoubleType()}.get(kind)


def source_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def column_report(table: str, df: DataFrame) -> list[tuple[str, str, bool, bool]]:
    """(table, column, present, type_ok) for every declared column of a raw table."""
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    rows = []
    for name, kind in RAW_COLUMNS[table]:
        field = by_lower.get(name.lower())
        present = field is not None
        rows.append((table, name, present, present and type_accepted(kind, field.dataType)))
    return rows


def conform(table: str, df: DataFrame) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``; fail early on a bad schema."""
    problems = [f"{c} ({'missing' if not p else 'wrong type'})" for _, c, p, ok in column_report(table, df) if not ok]
    if problems:
        raise SourceSchemaError(f"raw table {table} is unusable: " + ", ".join(problems))
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select([F.col(f"`{by_lower[name]}`").alias(name) for name, _ in RAW_COLUMNS[table]])


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Open raw ``table`` in ``data_dir`` as a conformed DataFrame."""
    return conform(table, spark.read.parquet(source_path(data_dir, table)))
