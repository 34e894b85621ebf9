"""Lazy access to the raw, staged and enriched tables of one data folder.

``Inputs`` builds each DataFrame once per object and hands out the same plan
to every consumer, so a job that needs staged mortgages twice shares one
logical plan (and Spark reuses the exchange when both appear in one query).
Only ``store`` triggers an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loanmart.operators import activity, dimensions, enrichment, quality, staging
from loanmart.sources.readers import read_source
from loanmart.sources.tables import overwrite_table

# Calendar horizon used by the daily run and the jobs that join the calendar.
DEFAULT_AS_OF = "2026-12-31"

# Models that ``Inputs.store`` writes, each after those it is made from, and their table names.
STORED = {
    "mortgages": "stage_mortgages", "addresses": "stage_addresses", "lenders": "stage_lenders",
    "persons": "stage_persons", "signers": "stage_signers", "enriched": "enriched_mortgages",
}


class Inputs:
    """Raw tables under ``data_dir`` and the models derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, table: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, table)

    @cached_property
    def mortgages(self) -> DataFrame:
        return staging.stage_mortgages(self.raw("mortgages"))

    @cached_property
    def addresses(self) -> DataFrame:
        return staging.stage_addresses(self.raw("addresses"))

    @cached_property
    def lenders(self) -> DataFrame:
        return staging.stage_lenders(self.raw("lenders"))

    @cached_property
    def persons(self) -> DataFrame:
        return staging.stage_persons(self.raw("persons"))

    @cached_property
    def signers(self) -> DataFrame:
        return staging.stage_signers(self.raw("signers"), self.mortgages)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrichment.enrich_mortgages(self.mortgages, self.lenders, self.addresses)

    @cached_property
    def loans(self) -> DataFrame:
        """Enriched loans eligible for the fact (recorded, amount > 0, borrower state)."""
        return activity.fact_loans(self.enriched)

    @cached_property
    def fact(self) -> DataFrame:
        return activity.monthly_activity(self.loans)

    @cached_property
    def borrowers(self) -> DataFrame:
        return enrichment.mortgage_borrowers(self.mortgages)

    @cached_property
    def property_links(self) -> DataFrame:
        return enrichment.mortgage_property_links(self.mortgages, self.addresses)

    @cached_property
    def represented_entities(self) -> DataFrame:
        return enrichment.signer_represented_entities(self.signers)

    @cached_property
    def rejects(self) -> DataFrame:
        """Raw rows that staging drops, with the first rule each broke."""
        raws = [self.raw(t) for t in ("mortgages", "addresses", "lenders", "persons", "signers")]
        return staging.staging_rejects(*raws, self.mortgages)

    def calendar(self, as_of: str = DEFAULT_AS_OF, ordered: bool = True) -> DataFrame:
        return dimensions.calendar_dimension(self.spark, as_of=as_of, ordered=ordered)

    def store(self, root: str) -> None:
        """Write the staged sources and the enriched loans under ``root`` and read those from now on.

        For jobs that read them many times: the raw text is parsed once.  All
        columns are written, so an unrecognised flag stops the run here.
        """
        for name in STORED:
            path = f"{root.rstrip('/')}/{STORED[name]}"
            overwrite_table(getattr(self, name), path)
            setattr(self, name, self.spark.read.parquet(path))

    def quality_tables(self, as_of: str = DEFAULT_AS_OF) -> quality.Tables:
        return quality.Tables(
            addresses=self.addresses, lenders=self.lenders, mortgages=self.mortgages, persons=self.persons,
            signers=self.signers, enriched=self.enriched, calendar=self.calendar(as_of, ordered=False),
            fact=self.fact, property_links=self.property_links,
        )
