"""Continuous staging of mortgage and signer deliveries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanmart.operators import staging
from loanmart.streaming.sources import raw_stream

STAGED_ID = "_staged_mortgage_id"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stage_mortgage_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stage every mortgage file that has arrived, then stop.

    Clean rows go to ``output_dir/clean``, rejected rows with their reason to
    ``output_dir/quarantine``.  Unrecognised flag text fails the batch and the
    stream, leaving the checkpoint at the last good batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Rejects need few columns, so reading those again costs less than keeping whole rows.
        staging.stage_mortgages(batch).write.mode("overwrite").parquet(os.path.join(output_dir, "clean", f"batch_id={batch_id}"))
        staging.mortgage_rejects(batch).write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine", f"batch_id={batch_id}"))

    query = (
        raw_stream(spark, "mortgages", landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_staged_mortgages(spark: SparkSession, output_dir: str) -> DataFrame:
    """The staged mortgage rows written so far, in staged column order."""
    return spark.read.parquet(os.path.join(output_dir, "clean")).select(*staging.STAGED_MORTGAGE_COLUMNS)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output_dir, "quarantine")).select("source_table", "raw_id", "reason")


def stage_signer_stream(
    spark: SparkSession,
    signer_landing_dir: str,
    mortgage_landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stage every signer file that has arrived, keeping signers whose mortgage has been staged.

    Each batch adds the ids of its staged mortgages to ``output_dir/mortgages`` and
    joins its signers, and those that still wait, with all ids so far.  Signers whose
    mortgage is there go to ``output_dir/staged``, once however many mortgage rows
    share the id; the others wait in files, for as long as it takes.

    The waiting signers have two folders, which batches use in turn: one is read while
    the other is replaced.  A batch that is repeated after a failure so finds what
    it found at first, and replaces its own output.
    """
    signers = staging.stage_signer_rows(raw_stream(spark, "signers", signer_landing_dir, max_files_per_trigger))
    staged_ids = staging.stage_mortgages(raw_stream(spark, "mortgages", mortgage_landing_dir, max_files_per_trigger)).select(
        F.col("mortgage_id").alias(STAGED_ID)
    )
    # A signer without a mortgage id can never be matched, so it need not wait.
    arrived = signers.where(F.col("mortgage_id").isNotNull()).unionByName(staged_ids, allowMissingColumns=True)
    schema = signers.select(*staging.STAGED_SIGNER_COLUMNS).schema

    def turn(batch_id: int) -> str:
        return os.path.join(output_dir, "waiting", f"turn={batch_id % 2}")

    def sorted_out(batch_id: int, found: bool) -> DataFrame:
        stored = spark.read.schema(T.StructType([*schema, T.StructField("found", T.BooleanType())])).parquet(turn(batch_id))
        return stored.where(F.col("found") == found).drop("found")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ids_dir = os.path.join(output_dir, "mortgages")
        batch.where(F.col(STAGED_ID).isNotNull()).select(STAGED_ID).distinct().write.mode("overwrite").parquet(
            os.path.join(ids_dir, f"batch_id={batch_id}")
        )
        ids = spark.read.schema(f"{STAGED_ID} string").parquet(ids_dir).select(STAGED_ID).distinct()
        open_signers = batch.where(F.col(STAGED_ID).isNull()).select(*staging.STAGED_SIGNER_COLUMNS)
        if batch_id:
            open_signers = open_signers.unionByName(sorted_out(batch_id - 1, found=False))
        # Both sides grow with the feed, so neither is sent whole to every task.
        joined = open_signers.join(ids.hint("merge"), F.col("mortgage_id") == F.col(STAGED_ID), "left")
        # Written once and then copied from there, since joining again for the found ones would cost more.
        joined.withColumn("found", F.col(STAGED_ID).isNotNull()).drop(STAGED_ID).write.mode("overwrite").partitionBy("found").parquet(turn(batch_id))
        sorted_out(batch_id, found=True).write.mode("overwrite").parquet(os.path.join(output_dir, "staged", f"batch_id={batch_id}"))

    query = (
        arrived.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_staged_signers(spark: SparkSession, output_dir: str) -> DataFrame:
    """The signers whose mortgage has been staged so far, in staged column order."""
    return spark.read.parquet(os.path.join(output_dir, "staged")).select(*staging.STAGED_SIGNER_COLUMNS)
