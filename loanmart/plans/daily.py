"""The daily job: stage, publish dimensions, refresh the fact, check quality.

Order of work, as the daily schedule runs it:

1. Write the five staged sources, the enriched loans and the quarantine of
   rejected rows, each parsed once; an unrecognised flag stops the run here.
2. Overwrite the calendar, lender and property dimensions in full.
3. Refresh the months of the fact whose loans changed (all on the first run).
4. Run the 38 quality checks over what was published and write the report next
   to the tables.  Add a row to ``quality_runs`` that says whether the run
   failed, which it does when an error-severity check fails.

A second run on unchanged inputs rewrites the same dimensions and the same
months, so the published tables do not change.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.operators import activity, dimensions, incremental, quality
from loanmart.plans.inputs import DEFAULT_AS_OF, STORED, Inputs
from loanmart.sources.tables import overwrite_table, publish_stored, publish_view
from loanmart.sources.versions import name_versioned

PUBLISHED = ("calendar_dimension", "lender_dimension", "property_dimension", "monthly_activity")
STAGED = tuple(STORED.values())
STAGED_SOURCES = tuple(name for name in STAGED if name.startswith("stage_"))


def run_daily_build(
    spark: SparkSession,
    data_dir: str,
    target_root: str,
    as_of: str = DEFAULT_AS_OF,
    fail_on_error: bool = True,
    months: Iterable[str] = (),
    full_refresh: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Run the daily job into ``target_root``; return (table_name, row_count) of what it published.

    Raises ``quality.QualityGateError`` after publishing when an error check
    fails and ``fail_on_error`` is set; the report is written either way.
    The fact is refreshed for the months whose loans changed, plus ``months``;
    ``full_refresh`` rebuilds all.  Every table gets its name as a view of the
    session; with ``database`` it gets a lasting one in that database.
    """
    i = Inputs(spark, data_dir)
    paths = {name: os.path.join(target_root, name) for name in (*STAGED, *PUBLISHED, "staging_rejects", "quality_report")}
    i.store(target_root)
    overwrite_table(i.rejects, paths["staging_rejects"])

    overwrite_table(dimensions.calendar_dimension(spark, as_of=as_of), paths["calendar_dimension"])
    overwrite_table(dimensions.lender_dimension(i.lenders), paths["lender_dimension"])
    overwrite_table(dimensions.property_dimension(i.addresses), paths["property_dimension"])
    incremental.refresh_fact(spark, activity.fact_loans(i.enriched), paths["monthly_activity"], months, full_refresh)

    published = {name: spark.read.parquet(paths[name]) for name in PUBLISHED[:3]}
    published["monthly_activity"] = incremental.read_fact(spark, paths["monthly_activity"])
    tables = quality.Tables(
        addresses=i.addresses, lenders=i.lenders, mortgages=i.mortgages, persons=i.persons, signers=i.signers,
        enriched=i.enriched, calendar=published["calendar_dimension"], fact=published["monthly_activity"],
        property_links=i.property_links,
    )
    overwrite_table(quality.quality_report(spark, tables).coalesce(1), paths["quality_report"])
    runs = os.path.join(target_root, "quality_runs")
    quality.run_outcome(spark.read.parquet(paths["quality_report"])).write.mode("append").parquet(runs)
    paths["quality_runs"] = runs
    for name, path in paths.items():
        publish_view(published[name] if name in published else spark.read.parquet(path), name)
        if database and name == "monthly_activity":
            name_versioned(spark, path, "recording_month", activity.FACT_COLUMNS, f"{database}.{name}")
        elif database:
            publish_stored(spark, path, f"{database}.{name}")
    counts = None
    for name in PUBLISHED:
        part = published[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    if fail_on_error:
        quality.enforce(spark.read.parquet(paths["quality_report"]))
    return counts
