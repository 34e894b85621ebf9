"""Named jobs: each takes a SparkSession and the folder holding the raw
Parquet tables and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls.  They compose the
operators in ``loanmart.operators`` over ``Inputs``; parameters keep the
defaults documented on each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.operators import (
    activity,
    comparables,
    dimensions,
    graphs,
    incremental,
    lenders,
    lifetimes,
    markets,
    models,
    parties,
    payoff,
    people,
    profiling,
    properties,
    quality,
    recovery,
    reports,
    sketches,
    star,
    strength,
    summaries,
)
from loanmart.plans import daily
from loanmart.plans.inputs import DEFAULT_AS_OF, Inputs
from loanmart.sources.readers import source_path
from loanmart.sources.schemas import SOURCE_TABLES
from loanmart.sources.tables import overwrite_table, publish_view, work_dir


def _published(df: DataFrame, name: str) -> DataFrame:
    """Write a table in full and publish the stored rows under its name in the session."""
    path = work_dir(df.sparkSession, name)
    overwrite_table(df, path)
    return publish_view(df.sparkSession.read.parquet(path), name)


def stage_mortgages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged mortgages: parsed dates, amounts and flags; loans with id, date and lender."""
    return publish_view(Inputs(spark, data_dir).mortgages, "stage_mortgages")


def stage_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged addresses: renamed, ZIP trimmed, plausible ZIP length."""
    return publish_view(Inputs(spark, data_dir).addresses, "stage_addresses")


def stage_lenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lenders: renamed, address trimmed, rows without id dropped."""
    return publish_view(Inputs(spark, data_dir).lenders, "stage_lenders")


def stage_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged persons: renamed name and company fields, rows without id dropped."""
    return publish_view(Inputs(spark, data_dir).persons, "stage_persons")


def stage_signers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged signers whose mortgage survived mortgage staging."""
    return publish_view(Inputs(spark, data_dir).signers, "stage_signers")


def enrich_mortgages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged loans with lender, borrower address, month, year, property count, first borrower."""
    return Inputs(spark, data_dir).enriched


def mortgage_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per named borrower with its original list position."""
    return Inputs(spark, data_dir).borrowers


def mortgage_property_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct mortgage-to-property links with address attributes."""
    return Inputs(spark, data_dir).property_links


def signer_represented_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entity a staged signer signed on behalf of."""
    return Inputs(spark, data_dir).represented_entities


def lender_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state lender dimension with unknown types labelled."""
    return _published(dimensions.lender_dimension(Inputs(spark, data_dir).lenders), "lender_dimension")


def property_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged address as a property."""
    return _published(dimensions.property_dimension(Inputs(spark, data_dir).addresses), "property_dimension")


def monthly_activity_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly lending-activity fact built from all loans."""
    return _published(Inputs(spark, data_dir).fact, "monthly_activity")


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row staging drops, with the first rule it broke."""
    return _published(Inputs(spark, data_dir).rejects, "staging_rejects")


def loan_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan-level star: writes its dimensions and loan-property pairs, returns one row per mortgage."""
    i = Inputs(spark, data_dir)
    _published(star.one_per_id(dimensions.lender_dimension(i.lenders), "lender_id"), "loan_lenders")
    _published(star.one_per_id(dimensions.property_dimension(i.addresses), "property_id"), "loan_property_dimension")
    _published(star.loan_properties(i.property_links), "loan_properties")
    _published(i.calendar(), "loan_calendar")
    return _published(star.loan_fact(i.mortgages, i.lenders, i.addresses), "loan_fact")


# ---------------------------------------------------------------- data quality


def null_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that are NULL in a checked column (calendar up to 2026-12-31)."""
    return quality.null_key_violations(Inputs(spark, data_dir).quality_tables())


def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by two or more rows where the key must be unique."""
    return quality.duplicate_key_violations(Inputs(spark, data_dir).quality_tables())


def relationship_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan lender, borrower-address and mortgage references."""
    return quality.relationship_violations(Inputs(spark, data_dir).quality_tables())


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates, amounts, terms and fact measures outside their accepted ranges."""
    return quality.range_violations(Inputs(spark, data_dir).quality_tables())


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """State and ZIP codes whose length is outside the accepted bounds."""
    return quality.length_violations(Inputs(spark, data_dir).quality_tables())


def duplicate_property_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortgage-property pairs occurring more than once among the property links."""
    return quality.duplicate_property_links(Inputs(spark, data_dir).property_links)


def quality_report(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """All 38 checks with failures, severity and status, written as a report table.

    Whether the run failed is recorded as one row, published as ``quality_run``; with
    ``fail_on_error`` such a run also ends with ``quality.QualityGateError``.
    """
    report = _published(quality.quality_report(spark, Inputs(spark, data_dir).quality_tables()).coalesce(1), "quality_report")
    _published(quality.run_outcome(report), "quality_run")
    if fail_on_error:
        quality.enforce(report)
    return report


def lender_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loans without a known lender and the lender their alias or name points to."""
    i = Inputs(spark, data_dir)
    return recovery.lender_recovery(i.raw("mortgages"), i.raw("lenders"))


def property_address_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved mortgaged properties and the address record their recorded text points to."""
    i = Inputs(spark, data_dir)
    return recovery.property_address_recovery(i.mortgages, i.raw("addresses"))


# ---------------------------------------------------------------- profiling


def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and type of every declared raw column."""
    raws = {t: spark.read.parquet(source_path(data_dir, t)) for t in SOURCE_TABLES}
    return profiling.source_schema_check(spark, raws)


def raw_duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and ids in each raw source as delivered."""
    i = Inputs(spark, data_dir)
    out = None
    for table in SOURCE_TABLES:
        part = profiling.raw_duplicate_summary(table, i.raw(table))
        out = part if out is None else out.unionByName(part)
    return out


def repeated_mortgage_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged mortgage ids delivered more than once and whether copies disagree."""
    return profiling.repeated_mortgage_ids(Inputs(spark, data_dir).mortgages)


# ---------------------------------------------------------------- fact maintenance

FIRST_LOAD_CUTOFF = "2020-06-30"


def _first_load_loans(loans: DataFrame, cutoff: str = FIRST_LOAD_CUTOFF) -> DataFrame:
    return loans.where(F.col("recording_date") <= F.lit(cutoff).cast("date"))


def _stored_loans(i: Inputs) -> DataFrame:
    """The fact's loans, written once: keeping a stored fact reads them several times."""
    path = work_dir(i.spark, "fact-loans")
    overwrite_table(i.loans.select(*activity.FACT_INPUTS), path)
    return i.spark.read.parquet(path)


def incremental_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans a high-water-mark run would pick up after a first load up to 2020-06-30."""
    i = Inputs(spark, data_dir)
    mark = incremental.high_water_mark(activity.monthly_activity(_first_load_loans(i.loans)))
    return incremental.incremental_new_rows(i.loans, mark).select(
        "mortgage_id", "recording_date", "mortgage_amount", "lender_id"
    )


def monthly_activity_reference_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact after a first load up to 2020-06-30 and one high-water-mark merge run."""
    loans = _stored_loans(Inputs(spark, data_dir))
    first = work_dir(spark, "fact-first-load")
    incremental.full_build_fact(spark, _first_load_loans(loans), first)
    # The merge reads the stored table, so its result is written to a new location.
    return _published(incremental.high_water_mark_merge(loans, incremental.read_fact(spark, first)), "merged_monthly_activity")


def monthly_activity_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact after a first load up to 2020-06-30 and a whole-month refresh."""
    loans = _stored_loans(Inputs(spark, data_dir))
    path = work_dir(spark, "fact")
    incremental.full_build_fact(spark, _first_load_loans(loans), path)
    incremental.refresh_fact(spark, loans, path)
    return incremental.read_fact(spark, path)


def rebuild_monthly_activity(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Build the fact at ``path`` from all loans (safe to re-run after a stop) and read it back."""
    incremental.full_build_fact(spark, _stored_loans(Inputs(spark, data_dir)), path)
    return incremental.read_fact(spark, path)


def daily_build(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Row counts of the tables the daily job published (as of 2026-12-31).

    The provider's feed always carries repeated ids, so error checks fail on
    real deliveries; this entry point records the run as failed instead of
    stopping, unless ``fail_on_error`` is set.
    """
    return daily.run_daily_build(spark, data_dir, work_dir(spark, "daily"), fail_on_error=fail_on_error)


# ---------------------------------------------------------------- dashboard rollups


def report_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, volume and average loan size per month, from the fact."""
    return reports.report_market_trend(Inputs(spark, data_dir).fact)


def report_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and volume per state and county over all months, from the fact."""
    return reports.report_geography(Inputs(spark, data_dir).fact)


def report_loan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, volume and shares of construction, HELOC and owner-occupied loans."""
    return reports.report_loan_types(Inputs(spark, data_dir).fact)


def activity_rollup_state_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals by state, county and month with subtotals and a grand total."""
    return reports.activity_rollup_state_county(Inputs(spark, data_dir).fact)


def loan_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume split into loan-type columns."""
    return reports.loan_type_pivot(Inputs(spark, data_dir).fact)


def activity_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series per state with zero rows for calendar months without loans."""
    i = Inputs(spark, data_dir)
    return reports.activity_calendar_fill(i.fact, i.calendar(DEFAULT_AS_OF, ordered=False))


# ---------------------------------------------------------------- lenders


def lender_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, volume and average size per lender per month."""
    return lenders.lender_activity_monthly(Inputs(spark, data_dir).loans)


def top_lenders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten lenders by volume in each state."""
    return lenders.top_lenders_by_state(Inputs(spark, data_dir).loans)


def lender_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lender's share of its state's monthly volume."""
    return lenders.lender_market_share(Inputs(spark, data_dir).loans)


def lender_concentration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl-Hirschman index of lender shares per state and year."""
    return lenders.lender_concentration_index(Inputs(spark, data_dir).loans)


def lender_first_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last recording of each lender in each state."""
    return lenders.lender_first_appearance(Inputs(spark, data_dir).loans)


def lender_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose recorded lender name disagrees with their resolved lender's name."""
    i = Inputs(spark, data_dir)
    return lenders.lender_name_mismatch(i.mortgages, i.lenders)


def approx_heavy_lenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenders holding at least one percent of all loans."""
    return lenders.heavy_lenders(Inputs(spark, data_dir).loans, threshold=0.01)


# ---------------------------------------------------------------- markets


def borrower_address_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registry state and month, how many loans resolve to a borrower address and state."""
    return markets.borrower_address_resolution(Inputs(spark, data_dir).enriched)


def flag_prevalence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of staged mortgages carrying each of the 15 flags, per recording year."""
    return markets.flag_prevalence_by_year(Inputs(spark, data_dir).mortgages)


def state_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth of volume per state."""
    return markets.state_yoy_growth(Inputs(spark, data_dir).loans)


def state_rolling_12m_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month volume per state and month."""
    return markets.state_rolling_12m_volume(Inputs(spark, data_dir).loans)


def median_amount_by_county_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile loan amount per county and year."""
    return markets.median_amount_by_county_year(Inputs(spark, data_dir).loans)


def loan_term_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loans per lender type and term with shares."""
    return markets.loan_term_distribution(Inputs(spark, data_dir).loans)


def maturity_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsatisfied loans and volume by maturity year and state."""
    return markets.maturity_schedule(Inputs(spark, data_dir).loans)


def satisfaction_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of loans later paid off by recording year and lender type."""
    return markets.satisfaction_by_vintage(Inputs(spark, data_dir).loans)


def blanket_loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans on several properties per year."""
    return markets.blanket_loan_summary(Inputs(spark, data_dir).loans)


def borrower_registry_state_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans recorded in one state whose borrower lives in another."""
    return markets.borrower_registry_state_mismatch(Inputs(spark, data_dir).enriched)


def amount_outliers_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans above ten times their county's median amount."""
    return markets.amount_outliers_by_county(Inputs(spark, data_dir).loans, k=10.0)


def recording_lag_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from issuance to recording per state and year."""
    return markets.recording_lag_by_state(Inputs(spark, data_dir).loans)


# ---------------------------------------------------------------- properties


def property_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortgages recorded against each property and over what period."""
    i = Inputs(spark, data_dir)
    return properties.property_loan_history(i.property_links, i.mortgages, i.addresses)


def refinance_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive mortgages on each property and the days between them."""
    i = Inputs(spark, data_dir)
    return properties.refinance_intervals(i.property_links, i.mortgages)


def lender_succession_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lenders keep, win and lose properties from one loan to the next."""
    i = Inputs(spark, data_dir)
    return properties.lender_succession_flows(properties.refinance_intervals(i.property_links, i.mortgages), i.mortgages)


def lender_competitive_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenders by the loans they win from others, where a loan won from a strong lender counts for more."""
    return strength.lender_competitive_strength(lender_succession_flows(spark, data_dir))


def open_liens_per_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties with two or more mortgages open on 2026-12-31."""
    i = Inputs(spark, data_dir)
    return properties.open_liens_per_property(i.property_links, i.mortgages, as_of=DEFAULT_AS_OF)


def comparable_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's amount against the ten nearest loans recorded in the year before, within 10 km."""
    return comparables.comparable_loans(Inputs(spark, data_dir).enriched)


def property_peak_liens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most mortgages ever open on each property at once, and when."""
    i = Inputs(spark, data_dir)
    return lifetimes.property_peak_liens(i.mortgages, i.raw("satisfactions"))


def loan_payoff_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast the loans of each recording year are paid off, seen from 2026-12-31."""
    i = Inputs(spark, data_dir)
    return lifetimes.loan_payoff_curves(i.mortgages, i.raw("satisfactions"), as_of=DEFAULT_AS_OF)


def property_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, how many property links resolve to a known address."""
    i = Inputs(spark, data_dir)
    return properties.property_link_coverage(i.property_links, i.enriched, i.addresses)


def property_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties and mortgages per 0.1-degree grid cell."""
    i = Inputs(spark, data_dir)
    return properties.property_density_grid(dimensions.property_dimension(i.addresses), i.property_links)


# ---------------------------------------------------------------- people and companies


def multi_loan_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers named on several mortgages with their activity span."""
    i = Inputs(spark, data_dir)
    return people.multi_loan_borrowers(i.borrowers, i.mortgages)


def signers_per_mortgage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of distinct signers per staged mortgage."""
    i = Inputs(spark, data_dir)
    return people.signers_per_mortgage(i.mortgages, i.signers)


def notary_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workload per notary."""
    i = Inputs(spark, data_dir)
    return people.notary_activity(i.signers, i.mortgages)


def recurring_party_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two or three people and companies that appear together on at least five loans."""
    i = Inputs(spark, data_dir)
    return parties.recurring_party_groups(parties.loan_parties(i.borrowers, i.signers, i.represented_entities))


def top_represented_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 companies and trusts signed for on the most mortgages."""
    return people.top_represented_entities(Inputs(spark, data_dir).represented_entities, n=100)


def person_signer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person records and signer records with the same normalised full name."""
    i = Inputs(spark, data_dir)
    return people.person_signer_matches(i.persons, i.signers)


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with their people, roles and industries."""
    return people.company_directory(Inputs(spark, data_dir).persons)


# ---------------------------------------------------------------- sketches and samples


def approx_distinct_borrowers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct borrower names per recording month (HyperLogLog++)."""
    return sketches.approx_distinct_borrowers_by_month(Inputs(spark, data_dir).mortgages)


def approx_amount_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amounts per state."""
    return sketches.approx_amount_quantiles_by_state(Inputs(spark, data_dir).loans)


def rolling_borrowers_and_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct borrowers and typical amounts per state over any twelve months, from stored monthly summaries."""
    i = Inputs(spark, data_dir)
    path = work_dir(spark, "borrower-summaries")
    summaries.refresh_summaries(spark, summaries.summarized_values(i.loans, i.borrowers), path)
    return summaries.rolling_borrowers_and_amounts(summaries.read_summaries(spark, path))


def audit_sample_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of loans in every state."""
    return sketches.audit_sample_by_state(Inputs(spark, data_dir).loans, fraction=0.01)


# ---------------------------------------------------------------- networks


def entity_signer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies and trusts grouped into networks through the people who sign for them."""
    return graphs.entity_signer_components(Inputs(spark, data_dir).signers)


def borrower_property_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties connected through borrowers who share mortgages on them."""
    i = Inputs(spark, data_dir)
    return graphs.borrower_property_components(i.borrowers, i.property_links)


# ---------------------------------------------------------------- models


def lender_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted types for lenders whose type is missing, learned from names and descriptions."""
    return models.lender_type_classifier(Inputs(spark, data_dir).lenders)


def lender_dimension_with_predicted_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lender dimension with missing types predicted from names and descriptions."""
    return models.lender_dimension_with_predicted_types(Inputs(spark, data_dir).lenders)


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan count and volume forecasts per state for the twelve months after 2026-12."""
    return models.monthly_volume_forecast(Inputs(spark, data_dir).loans, as_of=DEFAULT_AS_OF)


def payoff_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every open loan is to be paid off, seen from 2026-12-31."""
    return payoff.payoff_likelihood(Inputs(spark, data_dir).mortgages, as_of=DEFAULT_AS_OF)


def mortgage_amount_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly scores of every loan against its place, lender, term and flags."""
    return models.mortgage_amount_anomaly(Inputs(spark, data_dir).loans)


def borrower_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """One identity per person or company across borrowers, signers and person records."""
    i = Inputs(spark, data_dir)
    return models.borrower_identity_resolution(i.borrowers, i.signers, i.persons)
