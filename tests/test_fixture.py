"""Hand-worked expectations on the small fixture in tests/fixture.py."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanmart.operators import dimensions, incremental, profiling, quality
from loanmart.plans import jobs
from loanmart.plans.inputs import Inputs
from loanmart.sources import readers
from tests.fixture import MORTGAGES, TABLES, write_fixture

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def test_staging(spark, folder):
    i = Inputs(spark, folder)
    assert sorted(r.address_id for r in i.addresses.collect()) == ["a1", "a2", "a4", "a5"]
    assert {r.address_id: r.zip_code for r in i.addresses.collect()}["a1"] == "33101"
    lenders = {r.lender_id: r for r in i.lenders.collect()}
    assert sorted(lenders) == ["l1", "l2", "l3"] and lenders["l1"].lender_address_full == "1 Main St"
    staged = {r.mortgage_id: r for r in i.mortgages.collect()}
    assert sorted(staged) == sorted(f"k{n}" for n in range(1, 11))
    assert staged["k2"].lender_id == "l1" and staged["k2"].mortgage_amount == Decimal(201)
    assert staged["k7"].mortgage_amount == Decimal(0) and staged["k10"].loan_term_months is None
    assert staged["k5"].is_construction_loan is True and staged["k3"].is_construction_loan is False
    assert len(i.persons.collect()) == 2
    assert sorted(r.signer_record_id for r in i.signers.collect()) == ["s1", "s4"]


def test_rejects_complete_staging(spark, folder):
    rejects = jobs.staging_rejects(spark, folder).collect()
    reasons = [(r.source_table, r.raw_id, r.reason) for r in rejects]
    assert ("mortgages", "k11", "missing_lender") in reasons
    assert ("mortgages", "k12", "bad_recording_date") in reasons
    assert ("addresses", "a3", "bad_zip") in reasons
    assert ("signers", "s2", "unknown_mortgage") in reasons and ("signers", "s3", "unknown_mortgage") in reasons
    staged = {"mortgages": 10, "addresses": 4, "lenders": 3, "persons": 2, "signers": 2}
    for table, rows in TABLES.items():
        assert staged[table] + sum(1 for r in reasons if r[0] == table) == len(rows)


def test_enrichment_and_unnesting(spark, folder):
    i = Inputs(spark, folder)
    enriched = {r.mortgage_id: r for r in i.enriched.collect()}
    assert len(enriched) == 10
    assert enriched["k5"].lender_id is None and enriched["k6"].borrower_address_id is None
    assert (enriched["k1"].num_properties_in_loan, enriched["k1"].primary_borrower_name) == (3, "Ann")
    assert (enriched["k2"].num_properties_in_loan, enriched["k2"].primary_borrower_name) == (2, "")
    assert (enriched["k3"].num_properties_in_loan, enriched["k3"].primary_borrower_name) == (0, None)
    assert (enriched["k4"].num_properties_in_loan, enriched["k4"].primary_borrower_name) == (None, None)
    borrowers = sorted(tuple(r) for r in i.borrowers.collect())
    assert borrowers == [("k1", " Bo ", 1), ("k1", "Ann", 0), ("k2", "Cy", 2), ("k5", "Di", 0)]
    links = sorted((r.mortgage_id, r.property_address_id, r.property_state_code) for r in i.property_links.collect())
    assert links == [("k1", "a1", "FL"), ("k1", "a2", "TX"), ("k2", "a3", None), ("k5", "", None)]
    entities = sorted(tuple(r) for r in i.represented_entities.collect())
    assert entities == [("s1", "k1", "Acme LLC", 0), ("s1", "k1", "Beta Trust", 3)]


def test_dimensions(spark, folder):
    calendar = dimensions.calendar_dimension(spark, as_of="2024-12-31")
    rows = calendar.collect()
    assert len(rows) == 9132 and rows[0].date_day == dt.date(2000, 1, 1)
    assert (rows[0].day_of_week, rows[0].week_of_year_iso, rows[0].is_weekend) == (6, 52, True)
    assert (rows[0].month_name, rows[0].day_name_short) == ("January", "Sat")
    assert [r.date_day for r in rows] == sorted(r.date_day for r in rows)
    assert dimensions.calendar_dimension(spark, as_of="2040-01-01").count() == 10950
    lenders = {r.lender_id: r.lender_type for r in jobs.lender_dimension(spark, folder).collect()}
    assert lenders == {"l1": "Bank", "l2": "Unknown", "l3": "Bank"}
    assert sorted(r.property_id for r in jobs.property_dimension(spark, folder).collect()) == ["a1", "a2", "a4", "a5"]


def _cells(df):
    return {(r.recording_month, r.property_state_code): r for r in df.collect()}


def test_fact(spark, folder):
    cells = _cells(jobs.monthly_activity_full_build(spark, folder))
    assert set(cells) == {(JAN, "FL"), (JAN, "TX"), (FEB, "FL")}
    fl = cells[(JAN, "FL")]
    assert (fl.num_mortgages, fl.total_mortgage_amount, fl.avg_mortgage_amount) == (3, 701, Decimal("233.666667"))
    assert (fl.median_mortgage_amount, fl.avg_loan_term_months, fl.recording_date) == (201.0, Decimal("270"), dt.date(2024, 1, 20))
    tx = cells[(JAN, "TX")]
    assert (tx.property_county, tx.lender_type, tx.is_construction_loan) == (None, None, True)
    assert (tx.num_mortgages, tx.total_mortgage_amount, tx.median_mortgage_amount) == (2, 1301, 650.5)
    assert (tx.avg_loan_term_months, tx.total_construction_loan_amount, tx.num_construction_loans) == (Decimal(60), 1301, 2)
    feb = cells[(FEB, "FL")]
    assert (feb.num_mortgages, feb.total_mortgage_amount, feb.avg_loan_term_months) == (1, 900, None)


def test_incremental_modes(spark, folder, tmp_path):
    i = Inputs(spark, folder)
    first = i.loans.where("recording_date <= DATE'2024-01-10'")
    path = str(tmp_path / "fact")
    incremental.full_build_fact(spark, first, path)
    stored = incremental.read_fact(spark, path)
    assert sorted((r.num_mortgages, int(r.total_mortgage_amount)) for r in stored.collect()) == [(1, 500), (2, 301)]
    merged = incremental.high_water_mark_merge(i.loans, stored).collect()
    assert sorted((r.recording_month, r.num_mortgages, int(r.total_mortgage_amount)) for r in merged) == [
        (JAN, 1, 400), (JAN, 1, 500), (JAN, 1, 801), (FEB, 1, 900)
    ]
    incremental.refresh_fact(spark, i.loans, path)
    once = sorted(tuple(r) for r in incremental.read_fact(spark, path).collect())
    assert once == sorted(tuple(r) for r in jobs.monthly_activity_full_build(spark, folder).collect())
    incremental.refresh_fact(spark, i.loans, path)
    assert sorted(tuple(r) for r in incremental.read_fact(spark, path).collect()) == once


def test_refresh_empties_months_without_loans(spark, folder, tmp_path):
    i = Inputs(spark, folder)
    path = str(tmp_path / "fact")
    incremental.full_build_fact(spark, i.loans, path)
    without_february = i.loans.where("recording_month < DATE'2024-02-01'")
    incremental.refresh_fact(spark, without_february, path, months=["2024-02-01"])
    months = {r.recording_month for r in incremental.read_fact(spark, path).collect()}
    assert months == {JAN}


def test_refresh_on_missing_table_builds_everything(spark, folder, tmp_path):
    path = str(tmp_path / "never-written")
    incremental.refresh_fact(spark, Inputs(spark, folder).loans, path)
    assert incremental.read_fact(spark, path).count() == 3


def test_quality_suite(spark, folder):
    report = {(r.table_name, r.check_name): r for r in jobs.quality_report(spark, folder).collect()}
    assert len(report) == 38
    failing = {k: (r.failures, r.status) for k, r in report.items() if r.failures}
    assert failing == {
        ("addresses", "length:state_code"): (1, "fail"),
        ("addresses", "range:latitude"): (1, "fail"),
        ("addresses", "range:longitude"): (1, "fail"),
        ("lenders", "not_null:lender_name"): (1, "fail"),
        ("mortgages", "relationship:lender_id"): (1, "fail"),
        ("mortgages", "relationship:borrower_address_id"): (1, "warn"),
        ("mortgages", "range:mortgage_amount"): (1, "fail"),
        ("mortgages", "range:loan_term_months"): (1, "fail"),
        ("persons", "unique:person_id"): (1, "fail"),
        ("signers", "not_null:signer_full_name_normalized"): (1, "fail"),
        ("enriched", "not_null:lender_id"): (1, "fail"),
    }
    assert [(r.num_checks, r.num_failed, r.num_warned, r.outcome) for r in spark.table("quality_run").collect()] == [(38, 10, 1, "failed")]
    with pytest.raises(quality.QualityGateError):
        jobs.quality_report(spark, folder, fail_on_error=True)


def test_schema_report_and_staging_accept_the_same_types(spark, folder, tmp_path):
    raw = spark.read.parquet(f"{folder}/mortgages.parquet")
    for column, kind, accepted in (("mortgage_amount", "bigint", True), ("recording_date", "timestamp", False)):
        changed = raw.withColumn(column, F.lit(None).cast(kind))
        report = {r.column_name: r.type_ok for r in profiling.source_schema_check(spark, {"mortgages": changed}).collect()}
        assert report[column] is accepted and sum(report.values()) == len(report) - (not accepted)
        if accepted:
            assert readers.conform("mortgages", changed).columns
        else:
            with pytest.raises(readers.SourceSchemaError):
                readers.conform("mortgages", changed)


def test_daily_build_is_repeatable(spark, folder, tmp_path):
    from loanmart.plans import daily

    target = str(tmp_path / "marts")
    with pytest.raises(quality.QualityGateError):
        daily.run_daily_build(spark, folder, target, as_of="2024-12-31")
    first = sorted(tuple(r) for r in daily.run_daily_build(spark, folder, target, as_of="2024-12-31", fail_on_error=False).collect())
    assert first == [("calendar_dimension", 9132), ("lender_dimension", 3), ("monthly_activity", 3), ("property_dimension", 4)]
    fact_before = sorted(tuple(r) for r in incremental.read_fact(spark, f"{target}/monthly_activity").collect())
    again = sorted(tuple(r) for r in daily.run_daily_build(spark, folder, target, as_of="2024-12-31", fail_on_error=False).collect())
    assert again == first
    assert sorted(tuple(r) for r in incremental.read_fact(spark, f"{target}/monthly_activity").collect()) == fact_before


def test_published_tables_are_read_by_name(spark, folder, tmp_path):
    from loanmart.plans import daily

    spark.sql("CREATE DATABASE IF NOT EXISTS marts")
    names = [*daily.STAGED, *daily.PUBLISHED, "staging_rejects", "quality_report"]
    try:
        daily.run_daily_build(spark, folder, str(tmp_path / "marts"), as_of="2024-12-31", fail_on_error=False, database="marts")
        for name in names:
            assert spark.table(f"marts.{name}").count() == spark.table(name).count() > 0, name
    finally:
        spark.sql("DROP DATABASE marts CASCADE")
    for job in ("stage_signers", "lender_dimension", "property_dimension", "monthly_activity_full_build", "staging_rejects"):
        result = getattr(jobs, job)(spark, folder)
        assert spark.table(job.removesuffix("_full_build")).count() == result.count()


def test_unknown_flag_text_stops_the_daily_run(spark, tmp_path):
    from loanmart.plans import daily

    bad = dict(MORTGAGES[0], is_amendment="maybe")
    folder = write_fixture(spark, str(tmp_path / "in"), dict(TABLES, mortgages=[bad]))
    with pytest.raises(Exception, match="unrecognised flag text"):
        daily.run_daily_build(spark, folder, str(tmp_path / "out"), fail_on_error=False)


def test_unknown_flag_text_stops_staging(spark, tmp_path):
    bad = dict(MORTGAGES[0], is_amendment="maybe")
    folder = write_fixture(spark, str(tmp_path), dict(TABLES, mortgages=[bad]))
    with pytest.raises(Exception, match="unrecognised flag text"):
        jobs.stage_mortgages(spark, folder).collect()


def test_typed_sources_stage_like_text(spark, folder, tmp_path):
    """A source delivering dates, numbers and flags already typed stages the same way."""
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{folder}/mortgages.parquet")
    typed = raw.select(
        *[
            F.try_to_date("recording_date", "yyyy-MM-dd").alias(c) if c == "recording_date"
            else F.col(c).try_cast("decimal(20,2)").alias(c) if c == "mortgage_amount"
            else F.col(c)
            for c in raw.columns
        ]
    )
    typed_dir = str(tmp_path / "typed")
    for name in TABLES:
        src = raw if name != "mortgages" else typed
        (src if name == "mortgages" else spark.read.parquet(f"{folder}/{name}.parquet")).write.parquet(f"{typed_dir}/{name}.parquet")
    a = sorted(tuple(r) for r in jobs.stage_mortgages(spark, folder).collect())
    b = sorted(tuple(r) for r in jobs.stage_mortgages(spark, typed_dir).collect())
    assert a == b


def test_schema_check_reports_missing_columns(spark, folder, tmp_path):
    from loanmart.sources.readers import SourceSchemaError

    broken = str(tmp_path / "broken")
    for name in TABLES:
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        (df.drop("zip_code") if name == "addresses" else df).write.parquet(f"{broken}/{name}.parquet")
    rows = {(r.table_name, r.column_name): (r.present, r.type_ok) for r in jobs.source_schema_check(spark, broken).collect()}
    assert len(rows) == 87 and rows[("addresses", "zip_code")] == (False, False)
    with pytest.raises(SourceSchemaError):
        jobs.stage_addresses(spark, broken)


def test_single_checks_on_any_table(spark):
    from loanmart.operators import quality as q

    # Made-up rows with one violation of each kind.
    df = spark.createDataFrame(
        [("a", 1, "CA"), ("a", 5, "TX"), (None, -1, "Texas"), ("b", None, None)], "k string, n int, s string"
    )
    assert q.check_not_null(df, "k").count() == 1
    assert [tuple(r) for r in q.check_unique(df, "k").collect()] == [("a", 2)]
    assert q.check_range(df, "n", 0, 4).count() == 2
    assert q.check_length(df, "s", 2, 2).count() == 1
    assert q.check_expression(df, "n >= 0").count() == 1
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r.k for r in q.check_relationship(df, "k", parent, "k").collect()] == ["b"]
    assert q.check_unique_combination(df.select("k"), ["k"]).count() == 1
