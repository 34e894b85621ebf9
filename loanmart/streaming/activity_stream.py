"""Keeping the monthly fact and the daily recording counts current from the mortgage stream.

Each micro-batch:

1. stages its raw rows and appends them to a log of staged loans, written to
   ``log/batch_id=<n>`` with overwrite so that a replayed batch replaces its
   own rows.  The log keeps only what the published tables are made of, so that
   nothing else is read or parsed;
2. lists the recording months it touched (at most one per calendar month);
3. recomputes those months from every logged loan of those months (the log's
   files are sorted by month, so reading skips the others) and replaces their
   partitions in the published table.  Daily counts are replaced by whole years.

A back-dated loan therefore updates exactly its own month, and the exact
median and distinct counts stay correct, because they are recomputed from
the full month rather than merged from partial results.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.operators import activity, enrichment, staging
from loanmart.operators.incremental import read_fact
from loanmart.sources.tables import read_table, replace_partitions
from loanmart.sources.versions import latest_version, replace_in_one_step
from loanmart.streaming.sources import raw_stream

MONTH, YEAR = "recording_month", "recording_year"
#: What the log keeps of a staged loan, besides its month.
LOGGED = [
    "mortgage_id", "lender_id", "borrower_address_id", "recording_date", "mortgage_amount", "loan_term_months",
    "is_construction_loan", "is_heloc", "is_owner_occupied", "is_variable_rate", "is_second_mortgage",
]
DAILY_LOGGED = ["mortgage_id", "recording_date", "mortgage_amount"]
DAILY_SCHEMA = "recording_date date, num_rows bigint, num_mortgages bigint, total_amount decimal(38,0), recording_year int"


def _log_batch(staged: DataFrame, log_dir: str, batch_id: int) -> list[dt.date]:
    """Append one batch of staged loans to the log; return the months it touched."""
    path = os.path.join(log_dir, f"batch_id={batch_id}")
    # Sorted files instead of a folder per month: a batch of back-dated loans would make hundreds of those.
    staged.withColumn(MONTH, F.trunc("recording_date", "month")).sortWithinPartitions(MONTH).write.mode("overwrite").parquet(path)
    logged = read_table(staged.sparkSession, path, f"{MONTH} date")
    return [] if logged is None else sorted(r[0] for r in logged.distinct().collect())


def _logged_months(spark: SparkSession, log_dir: str, months: list[dt.date], columns: list[str]) -> DataFrame:
    logged = spark.read.parquet(log_dir).where(F.col(MONTH).isin(months))
    return logged.select(MONTH, *columns)


def _stream(spark, landing_dir, checkpoint_dir, max_files_per_trigger, columns, handle_batch) -> None:
    """Hand ``columns`` of the staged loans to ``handle_batch``; chosen here, only they are read from the files."""
    query = (
        staging.stage_mortgages(raw_stream(spark, "mortgages", landing_dir, max_files_per_trigger))
        .select(*columns)
        .writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def monthly_activity_stream(
    spark: SparkSession,
    landing_dir: str,
    lenders: DataFrame,
    addresses: DataFrame,
    work_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every arrived mortgage file and keep the fact at ``work_dir/fact`` current.

    ``lenders`` and ``addresses`` are the current staged tables; each batch's
    loans are enriched against them when their months are recomputed.
    """
    log_dir, fact_dir = os.path.join(work_dir, "log"), os.path.join(work_dir, "fact")

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        months = _log_batch(batch, log_dir, batch_id)
        if not months:
            return
        logged = _logged_months(spark, log_dir, months, LOGGED)
        loans = activity.fact_loans(enrichment.attach_lenders_and_addresses(logged, lenders, addresses))
        cells = activity.monthly_activity(loans).persist()
        try:
            present = {str(r[0]) for r in cells.select(MONTH).distinct().collect()}
            stored = latest_version(spark, fact_dir)
            kept = {} if stored is None else {m: note for m, note in stored.notes.items() if m not in set(map(str, months))}
            replace_in_one_step(spark, cells, fact_dir, MONTH, present, kept | dict.fromkeys(present, ""))
        finally:
            cells.unpersist()

    _stream(spark, landing_dir, checkpoint_dir, max_files_per_trigger, LOGGED, handle_batch)


def read_stream_fact(spark: SparkSession, work_dir: str) -> DataFrame:
    fact = read_fact(spark, os.path.join(work_dir, "fact"))
    if fact is None:
        return spark.createDataFrame([], activity.FACT_SCHEMA)
    return fact


def daily_recordings(staged: DataFrame) -> DataFrame:
    """Rows, distinct mortgages and volume per recording day of staged loans."""
    return staged.groupBy("recording_date").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_distinct("mortgage_id").alias("num_mortgages"),
        F.sum("mortgage_amount").cast("decimal(38,0)").alias("total_amount"),
    )


def daily_recordings_stream(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every arrived mortgage file and keep per-day counts at ``work_dir/daily`` current."""
    log_dir, daily_dir = os.path.join(work_dir, "log"), os.path.join(work_dir, "daily")

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        months = _log_batch(batch, log_dir, batch_id)
        if not months:
            return
        whole_years = [dt.date(year, month, 1) for year in sorted({m.year for m in months}) for month in range(1, 13)]
        days = daily_recordings(_logged_months(spark, log_dir, whole_years, DAILY_LOGGED)).withColumn(YEAR, F.year("recording_date"))
        replace_partitions(days, daily_dir, YEAR)

    _stream(spark, landing_dir, checkpoint_dir, max_files_per_trigger, DAILY_LOGGED, handle_batch)


def read_daily_recordings(spark: SparkSession, work_dir: str) -> DataFrame:
    daily = read_table(spark, os.path.join(work_dir, "daily"), DAILY_SCHEMA)
    if daily is None:
        return spark.createDataFrame([], DAILY_SCHEMA).drop(YEAR)
    return daily.select("recording_date", "num_rows", "num_mortgages", "total_amount")


def _daily_sql() -> str:
    from loanmart.operators.staging import STAGED_TABLES_SQL

    return STAGED_TABLES_SQL + (
        " SELECT recording_date, count(*)::BIGINT, count(DISTINCT mortgage_id)::BIGINT, "
        "sum(mortgage_amount)::DECIMAL(38,0) FROM stage_mortgages GROUP BY recording_date"
    )


# DuckDB statement of the per-day counts over all staged mortgages (test oracle).
DAILY_RECORDINGS_SQL = _daily_sql()
