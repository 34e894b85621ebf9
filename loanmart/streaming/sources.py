"""Declared stream schemas of the raw provider files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanmart.sources.schemas import COORDINATE, RAW_COLUMNS, TEXT_LIST


def raw_stream_schema(table: str) -> T.StructType:
    """File streams need their schema up front: text, lists of text, coordinates."""

    def spark_type(kind: str) -> T.DataType:
        if kind == TEXT_LIST:
            return T.ArrayType(T.StringType())
        if kind == COORDINATE:
            return T.DoubleType()
        return T.StringType()

    return T.StructType([T.StructField(name, spark_type(kind)) for name, kind in RAW_COLUMNS[table]])


def raw_stream(spark: SparkSession, table: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw ``table`` rows from the Parquet files arriving in ``folder``, oldest first."""
    reader = spark.readStream.schema(raw_stream_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
