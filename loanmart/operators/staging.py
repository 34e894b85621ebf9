"""Staging: rename, parse and filter the five raw sources.

Each function takes a conformed raw DataFrame (see ``sources.readers``) and
returns the staged view.  Staging never de-duplicates: repeated deliveries
stay, and the quality checks report them.  ``staging_rejects`` returns the
complement of staging with the first rule each dropped row broke, so staged
rows plus rejects always equal the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.functions.parsing import (
    blank_to_null,
    parse_date,
    parse_flag,
    parse_text_list,
    parse_whole_number,
)
from loanmart.sources.schemas import MORTGAGE_FLAGS

STAGED_MORTGAGE_COLUMNS = [
    "mortgage_id", "document_id", "county_document_id", "lender_id", "lender_address_id",
    "lender_alias_id", "borrower_address_id", "satisfaction_id", "lender_name_raw",
    "issuance_date", "recording_date", "maturity_date", "mortgage_amount", "loan_term_months",
    "county_id", "county_name", "county_state_code", "region_id",
    *MORTGAGE_FLAGS.values(),
    "property_raw_addresses_array", "property_address_ids_array", "borrower_names_array",
]


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def mortgage_keep_rule(raw: DataFrame) -> tuple[Column, Column, Column]:
    """The three staging rules for mortgages, in order: id, recording date, lender."""
    has_id = F.col("id").isNotNull()
    has_date = parse_date(F.col("recording_date"), _dtype(raw, "recording_date")).isNotNull()
    has_lender = blank_to_null(F.col("lender_id")).isNotNull()
    return has_id, has_date, has_lender


def parse_mortgages(raw: DataFrame) -> DataFrame:
    """Rename and parse every raw mortgage row, without filtering."""
    def d(name: str):
        return _dtype(raw, name)

    return raw.select(
        F.col("id").alias("mortgage_id"),
        "document_id",
        "county_document_id",
        blank_to_null(F.col("lender_id")).alias("lender_id"),
        "lender_address_id",
        "lender_alias_id",
        "borrower_address_id",
        "satisfaction_id",
        F.col("lender_name").alias("lender_name_raw"),
        parse_date(F.col("issuance_date"), d("issuance_date")).alias("issuance_date"),
        parse_date(F.col("recording_date"), d("recording_date")).alias("recording_date"),
        parse_date(F.col("maturity_date"), d("maturity_date")).alias("maturity_date"),
        parse_whole_number(F.col("mortgage_amount"), d("mortgage_amount")).alias("mortgage_amount"),
        parse_whole_number(F.col("loan_term_months"), d("loan_term_months")).alias("loan_term_months"),
        "county_id",
        "county_name",
        F.col("county_state").alias("county_state_code"),
        "region_id",
        *[parse_flag(F.col(raw_name), raw_name, d(raw_name)).alias(staged) for raw_name, staged in MORTGAGE_FLAGS.items()],
        parse_text_list(F.col("addresses"), d("addresses")).alias("property_raw_addresses_array"),
        parse_text_list(F.col("addresses_ids"), d("addresses_ids")).alias("property_address_ids_array"),
        parse_text_list(F.col("borrower_names"), d("borrower_names")).alias("borrower_names_array"),
    )


def stage_mortgages(raw: DataFrame) -> DataFrame:
    """Loans with an id, a parseable recording date and a non-blank lender id.

    The filter is stated on parsed columns after the projection; Catalyst
    pushes the id test into the Parquet scan and evaluates the rest once.
    """
    staged = parse_mortgages(raw)
    return staged.where(
        F.col("mortgage_id").isNotNull() & F.col("recording_date").isNotNull() & F.col("lender_id").isNotNull()
    )


def stage_addresses(raw: DataFrame) -> DataFrame:
    """Addresses with an id and a trimmed ZIP of 5 to 10 characters."""
    zip_trimmed = F.trim(F.col("zip_code"))
    return raw.where(F.col("id").isNotNull() & F.length(zip_trimmed).between(5, 10)).select(
        F.col("id").alias("address_id"),
        "region_id",
        F.col("address_full").alias("full_address"),
        F.col("address_short").alias("short_address"),
        "street_number",
        "street_name_pre_directional",
        "street_name",
        "street_name_post_type",
        "street_name_post_directional",
        F.col("unit").alias("unit_number"),
        "city",
        F.col("county").alias("county_name"),
        F.col("state").alias("state_code"),
        zip_trimmed.alias("zip_code"),
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
    )


def stage_lenders(raw: DataFrame) -> DataFrame:
    """Lenders with an id; the address is trimmed (blank stays ''), the id is not."""
    return raw.where(F.col("id").isNotNull()).select(
        F.col("id").alias("lender_id"),
        F.col("name").alias("lender_name"),
        "lender_type",
        F.trim(F.col("address")).alias("lender_address_full"),
        F.col("domain_name").alias("lender_domain_name"),
        F.col("description").alias("lender_description"),
    )


def stage_persons(raw: DataFrame) -> DataFrame:
    """Persons with an id, name and company fields renamed."""
    return raw.where(F.col("id").isNotNull()).select(
        F.col("id").alias("person_id"),
        "best_person_alias_id",
        F.col("name").alias("person_name_raw"),
        F.col("normalized_first_name").alias("person_first_name_normalized"),
        F.col("normalized_middle_name").alias("person_middle_name_normalized"),
        F.col("normalized_last_name").alias("person_last_name_normalized"),
        F.col("company_name").alias("person_company_name"),
        F.col("company_role").alias("person_company_role"),
        F.col("company_type").alias("person_company_type"),
        F.col("company_address").alias("person_company_address"),
        F.col("company_domain_name").alias("person_company_domain_name"),
        F.col("company_industry").alias("person_company_industry"),
        F.col("description_at_company").alias("person_description_at_company"),
        "region_id",
    )


def _rename_signers(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("signer_record_id"),
        "deed_id",
        "mortgage_id",
        "satisfaction_id",
        F.col("name").alias("signer_name_raw"),
        F.col("normalized_first_name").alias("signer_first_name_normalized"),
        F.col("normalized_middle_name").alias("signer_middle_name_normalized"),
        F.col("normalized_last_name").alias("signer_last_name_normalized"),
        F.col("normalized_full_name").alias("signer_full_name_normalized"),
        "original_cleaned_name",
        F.col("title").alias("signer_title"),
        "notary_id",
        "notary_name",
        F.col("notary_state").alias("notary_state_code"),
        parse_text_list(F.col("signing_on_behalf_of"), _dtype(raw, "signing_on_behalf_of")).alias(
            "signing_on_behalf_of_array"
        ),
    )


STAGED_SIGNER_COLUMNS = [
    "signer_record_id", "deed_id", "mortgage_id", "satisfaction_id", "signer_name_raw",
    "signer_first_name_normalized", "signer_middle_name_normalized", "signer_last_name_normalized",
    "signer_full_name_normalized", "original_cleaned_name", "signer_title", "notary_id",
    "notary_name", "notary_state_code", "signing_on_behalf_of_array",
]


def stage_signer_rows(raw: DataFrame) -> DataFrame:
    """Renamed signer rows that have an id (before the mortgage check)."""
    return _rename_signers(raw).where(F.col("signer_record_id").isNotNull())


def stage_signers(raw: DataFrame, staged_mortgages: DataFrame) -> DataFrame:
    """Signers with an id whose mortgage survived mortgage staging.

    A left-semi join keeps each signer row once, however many staged mortgage
    rows share its mortgage id; Spark plans it as a semi join on the key with
    no de-duplication step of its own.
    """
    mortgage_ids = staged_mortgages.select("mortgage_id")
    return stage_signer_rows(raw).join(mortgage_ids, "mortgage_id", "left_semi").select(*STAGED_SIGNER_COLUMNS)


def _rejects(source: str, raw: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    reason = None
    for name, keep in reversed(rules):
        reason = F.when(~keep, F.lit(name)) if reason is None else F.when(~keep, F.lit(name)).otherwise(reason)
    return raw.select(F.lit(source).alias("source_table"), F.col("id").alias("raw_id"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def mortgage_rejects(raw: DataFrame) -> DataFrame:
    has_id, has_date, has_lender = mortgage_keep_rule(raw)
    return _rejects(
        "mortgages", raw, [("missing_id", has_id), ("bad_recording_date", has_date), ("missing_lender", has_lender)]
    )


def staging_rejects(
    raw_mortgages: DataFrame,
    raw_addresses: DataFrame,
    raw_lenders: DataFrame,
    raw_persons: DataFrame,
    raw_signers: DataFrame,
    staged_mortgages: DataFrame,
) -> DataFrame:
    """Every raw row that staging drops, with the first rule it broke."""
    zip_ok = F.coalesce(F.length(F.trim(F.col("zip_code"))).between(5, 10), F.lit(False))
    has_id = F.col("id").isNotNull()
    signers_without_id = raw_signers.where(F.col("id").isNull()).select(
        F.lit("signers").alias("source_table"), F.col("id").alias("raw_id"), F.lit("missing_id").alias("reason")
    )
    # An anti join finds signers whose mortgage did not stage (a NULL id never matches).
    signers_unmatched = (
        raw_signers.where(F.col("id").isNotNull())
        .join(staged_mortgages.select("mortgage_id"), "mortgage_id", "left_anti")
        .select(F.lit("signers").alias("source_table"), F.col("id").alias("raw_id"), F.lit("unknown_mortgage").alias("reason"))
    )
    return (
        mortgage_rejects(raw_mortgages)
        .unionByName(_rejects("addresses", raw_addresses, [("missing_id", has_id), ("bad_zip", zip_ok)]))
        .unionByName(_rejects("lenders", raw_lenders, [("missing_id", has_id)]))
        .unionByName(_rejects("persons", raw_persons, [("missing_id", has_id)]))
        .unionByName(signers_without_id)
        .unionByName(signers_unmatched)
    )


# DuckDB statement of the five staged views over the raw tables, used by the
# tests as an independent check of the Spark staging.  Query-specific SQL
# appends further common table expressions and a final SELECT to it.
DUCKDB_DATE = (
    "CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?)?$') "
    "THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d')::DATE "
    "WHEN regexp_matches({c}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') THEN try_strptime({c}, '%m/%d/%Y')::DATE END"
)
_DUCKDB_NUMBER = (
    "CASE WHEN regexp_matches({c}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$') "
    "THEN round(try_cast({c} AS DECIMAL(38,9)), 0)::DECIMAL(38,0) END"
)
_DUCKDB_FLAG = (
    "CASE WHEN {c} IS NULL THEN NULL WHEN lower({c}) IN ('true','t','yes','y','1') THEN true "
    "WHEN lower({c}) IN ('false','f','no','n','0') THEN false ELSE error('unrecognised flag text') END"
)

STAGED_TABLES_SQL = (
    "WITH stage_mortgages AS (SELECT id AS mortgage_id, document_id, county_document_id, "
    "nullif(trim(lender_id), '') AS lender_id, lender_address_id, lender_alias_id, borrower_address_id, "
    "satisfaction_id, lender_name AS lender_name_raw, "
    + ", ".join(DUCKDB_DATE.format(c=c) + f" AS {c}" for c in ("issuance_date", "recording_date", "maturity_date"))
    + ", "
    + ", ".join(_DUCKDB_NUMBER.format(c=c) + f" AS {c}" for c in ("mortgage_amount", "loan_term_months"))
    + ", county_id, county_name, county_state AS county_state_code, region_id, "
    + ", ".join(_DUCKDB_FLAG.format(c=raw) + f" AS {staged}" for raw, staged in MORTGAGE_FLAGS.items())
    + ", addresses AS property_raw_addresses_array, addresses_ids AS property_address_ids_array, "
    "borrower_names AS borrower_names_array FROM mortgages WHERE id IS NOT NULL "
    "AND (" + DUCKDB_DATE.format(c="recording_date") + ") IS NOT NULL AND nullif(trim(lender_id), '') IS NOT NULL), "
    "stage_addresses AS (SELECT id AS address_id, region_id, address_full AS full_address, "
    "address_short AS short_address, street_number, street_name_pre_directional, street_name, "
    "street_name_post_type, street_name_post_directional, unit AS unit_number, city, county AS county_name, "
    "state AS state_code, trim(zip_code) AS zip_code, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude "
    "FROM addresses WHERE id IS NOT NULL AND length(trim(zip_code)) BETWEEN 5 AND 10), "
    "stage_lenders AS (SELECT id AS lender_id, name AS lender_name, lender_type, trim(address) AS lender_address_full, "
    "domain_name AS lender_domain_name, description AS lender_description FROM lenders WHERE id IS NOT NULL), "
    "stage_persons AS (SELECT id AS person_id, best_person_alias_id, name AS person_name_raw, "
    "normalized_first_name AS person_first_name_normalized, normalized_middle_name AS person_middle_name_normalized, "
    "normalized_last_name AS person_last_name_normalized, company_name AS person_company_name, "
    "company_role AS person_company_role, company_type AS person_company_type, "
    "company_address AS person_company_address, company_domain_name AS person_company_domain_name, "
    "company_industry AS person_company_industry, description_at_company AS person_description_at_company, "
    "region_id FROM persons WHERE id IS NOT NULL), "
    "stage_signers AS (SELECT id AS signer_record_id, deed_id, mortgage_id, satisfaction_id, name AS signer_name_raw, "
    "normalized_first_name AS signer_first_name_normalized, normalized_middle_name AS signer_middle_name_normalized, "
    "normalized_last_name AS signer_last_name_normalized, normalized_full_name AS signer_full_name_normalized, "
    "original_cleaned_name, title AS signer_title, notary_id, notary_name, notary_state AS notary_state_code, "
    "signing_on_behalf_of AS signing_on_behalf_of_array FROM signers s WHERE id IS NOT NULL "
    "AND EXISTS (SELECT 1 FROM stage_mortgages m WHERE m.mortgage_id = s.mortgage_id))"
)

STAGED_MORTGAGES_SQL = STAGED_TABLES_SQL + " SELECT * FROM stage_mortgages"
STAGED_ADDRESSES_SQL = STAGED_TABLES_SQL + " SELECT * FROM stage_addresses"
STAGED_LENDERS_SQL = STAGED_TABLES_SQL + " SELECT * FROM stage_lenders"
STAGED_PERSONS_SQL = STAGED_TABLES_SQL + " SELECT * FROM stage_persons"
STAGED_SIGNERS_SQL = STAGED_TABLES_SQL + " SELECT * FROM stage_signers"

STAGING_REJECTS_SQL = (
    STAGED_TABLES_SQL
    + " SELECT 'mortgages' AS source_table, id AS raw_id, CASE WHEN id IS NULL THEN 'missing_id' "
    "WHEN (" + DUCKDB_DATE.format(c="recording_date") + ") IS NULL THEN 'bad_recording_date' "
    "WHEN nullif(trim(lender_id), '') IS NULL THEN 'missing_lender' END AS reason FROM mortgages "
    "WHERE id IS NULL OR (" + DUCKDB_DATE.format(c="recording_date") + ") IS NULL "
    "OR nullif(trim(lender_id), '') IS NULL "
    "UNION ALL SELECT 'addresses', id, CASE WHEN id IS NULL THEN 'missing_id' ELSE 'bad_zip' END FROM addresses "
    "WHERE id IS NULL OR coalesce(length(trim(zip_code)) NOT BETWEEN 5 AND 10, true) "
    "UNION ALL SELECT 'lenders', id, 'missing_id' FROM lenders WHERE id IS NULL "
    "UNION ALL SELECT 'persons', id, 'missing_id' FROM persons WHERE id IS NULL "
    "UNION ALL SELECT 'signers', id, CASE WHEN id IS NULL THEN 'missing_id' ELSE 'unknown_mortgage' END FROM signers s "
    "WHERE id IS NULL OR NOT EXISTS (SELECT 1 FROM stage_mortgages m WHERE m.mortgage_id = s.mortgage_id)"
)
