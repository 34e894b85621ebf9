"""Enrichment and unnesting of staged mortgages and signers.

* ``enrich_mortgages`` attaches lender and borrower-address details to every
  staged loan with two left joins.  The lender list is a small reference
  table; Spark broadcasts it when its estimated size is under
  ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, and adaptive
  execution splits skewed join partitions (one national lender carries a large
  share of all loans).  Addresses grow with the feed and are joined by shuffle.
* The unnest operators turn the provider's lists into one row per element,
  keeping each element's position in the original list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.functions.text import non_blank
from loanmart.operators.staging import STAGED_TABLES_SQL

ENRICHED_COLUMNS = [
    "mortgage_id", "document_id", "issuance_date", "recording_date", "maturity_date",
    "mortgage_amount", "loan_term_months", "mortgage_county_id", "mortgage_county_name",
    "mortgage_county_state_code", "mortgage_region_id", "is_amendment", "is_blanket_loan",
    "is_condo_loan", "is_construction_loan", "is_correction", "is_heloc", "is_interest_only",
    "is_leasehold", "is_open_end", "is_owner_occupied", "has_prepayment_penalty",
    "is_reverse_mortgage", "is_second_mortgage", "is_subordinate", "is_variable_rate",
    "satisfaction_id", "lender_id", "lender_name", "lender_type", "borrower_address_id",
    "borrower_full_address", "borrower_city", "borrower_county", "borrower_state_code",
    "borrower_zip_code", "borrower_latitude", "borrower_longitude", "recording_month",
    "recording_year", "num_properties_in_loan", "primary_borrower_name",
]


def attach_lenders_and_addresses(mortgages: DataFrame, lenders: DataFrame, addresses: DataFrame) -> DataFrame:
    """The columns of ``mortgages`` with the lender's and the borrower address's, once per matching pair of those."""
    lender = lenders.select(F.col("lender_id").alias("_lender_key"), "lender_name", "lender_type")
    address = addresses.select(
        F.col("address_id").alias("_address_key"),
        F.col("full_address").alias("borrower_full_address"),
        F.col("city").alias("borrower_city"),
        F.col("county_name").alias("borrower_county"),
        F.col("state_code").alias("borrower_state_code"),
        F.col("zip_code").alias("borrower_zip_code"),
        F.col("latitude").alias("borrower_latitude"),
        F.col("longitude").alias("borrower_longitude"),
    )
    return mortgages.join(lender, mortgages["lender_id"] == lender["_lender_key"], "left").join(
        address, mortgages["borrower_address_id"] == address["_address_key"], "left"
    )


def enrich_mortgages(mortgages: DataFrame, lenders: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per staged loan per matching lender row per matching address row.

    The lender and address keys are taken from the right-hand side, so an
    unresolved reference shows as a NULL key downstream.
    """
    joined = attach_lenders_and_addresses(mortgages, lenders, addresses)
    return joined.select(
        "mortgage_id", "document_id", "issuance_date", "recording_date", "maturity_date",
        "mortgage_amount", "loan_term_months",
        F.col("county_id").alias("mortgage_county_id"),
        F.col("county_name").alias("mortgage_county_name"),
        F.col("county_state_code").alias("mortgage_county_state_code"),
        F.col("region_id").alias("mortgage_region_id"),
        "is_amendment", "is_blanket_loan", "is_condo_loan", "is_construction_loan", "is_correction",
        "is_heloc", "is_interest_only", "is_leasehold", "is_open_end", "is_owner_occupied",
        "has_prepayment_penalty", "is_reverse_mortgage", "is_second_mortgage", "is_subordinate",
        "is_variable_rate", "satisfaction_id",
        F.col("_lender_key").alias("lender_id"),
        "lender_name",
        "lender_type",
        F.col("_address_key").alias("borrower_address_id"),
        "borrower_full_address", "borrower_city", "borrower_county", "borrower_state_code",
        "borrower_zip_code", "borrower_latitude", "borrower_longitude",
        F.trunc("recording_date", "month").alias("recording_month"),
        F.trunc("recording_date", "year").alias("recording_year"),
        F.array_size("property_address_ids_array").cast("int").alias("num_properties_in_loan"),
        F.get(F.col("borrower_names_array"), 0).alias("primary_borrower_name"),
    )


def unnest_with_position(df: DataFrame, keys: list[str], array: str, value: str, index: str) -> DataFrame:
    """One row per non-blank element of ``array`` with its 0-based position in the original list.

    Positions count skipped elements; values are kept untrimmed.  A NULL or
    empty list yields no rows.
    """
    return (
        df.select(*keys, F.posexplode(array).alias(index, value))
        .where(non_blank(F.col(value)))
        .select(*keys, value, F.col(index).cast("int"))
    )


def mortgage_borrowers(mortgages: DataFrame) -> DataFrame:
    """One row per non-blank borrower name, untrimmed, with its 0-based position."""
    return unnest_with_position(mortgages, ["mortgage_id"], "borrower_names_array", "borrower_name", "borrower_index")


def signer_represented_entities(signers: DataFrame) -> DataFrame:
    """One row per non-blank entity a staged signer represents, with its position."""
    return unnest_with_position(
        signers, ["signer_record_id", "mortgage_id"], "signing_on_behalf_of_array", "signing_on_behalf_of_entity",
        "behalf_of_index",
    )


def property_ids(mortgages: DataFrame) -> DataFrame:
    """(mortgage_id, property_address_id) for each non-NULL listed id; blanks kept."""
    return mortgages.select("mortgage_id", F.explode("property_address_ids_array").alias("property_address_id")).where(
        F.col("property_address_id").isNotNull()
    )


def mortgage_property_links(mortgages: DataFrame, addresses: DataFrame) -> DataFrame:
    """Distinct mortgage-to-property links with the property's address attributes.

    Unresolved ids keep one row with NULL attributes.  The ids are made
    distinct before the join so that repeated list elements and re-delivered
    mortgages do not multiply join output; the final distinct then only has
    to merge what the join produced.
    """
    links = property_ids(mortgages).distinct()
    address = addresses.select(
        F.col("address_id").alias("_address_key"),
        F.col("full_address").alias("property_full_address"),
        F.col("city").alias("property_city"),
        F.col("county_name").alias("property_county"),
        F.col("state_code").alias("property_state_code"),
        F.col("zip_code").alias("property_zip_code"),
        F.col("latitude").alias("property_latitude"),
        F.col("longitude").alias("property_longitude"),
    )
    return (
        links.join(address, links["property_address_id"] == address["_address_key"], "left")
        .select(
            "mortgage_id", "property_address_id", "property_full_address", "property_city", "property_county",
            "property_state_code", "property_zip_code", "property_latitude", "property_longitude",
        )
        .distinct()
    )


# DuckDB statements of the enrichment and unnest operators, used by the tests
# as independent checks.  ENRICHED_SQL_CTE extends STAGED_TABLES_SQL.
ENRICHED_SQL_CTE = (
    ", enriched AS (SELECT m.mortgage_id, m.document_id, m.issuance_date, m.recording_date, m.maturity_date, "
    "m.mortgage_amount, m.loan_term_months, m.county_id AS mortgage_county_id, m.county_name AS mortgage_county_name, "
    "m.county_state_code AS mortgage_county_state_code, m.region_id AS mortgage_region_id, m.is_amendment, "
    "m.is_blanket_loan, m.is_condo_loan, m.is_construction_loan, m.is_correction, m.is_heloc, m.is_interest_only, "
    "m.is_leasehold, m.is_open_end, m.is_owner_occupied, m.has_prepayment_penalty, m.is_reverse_mortgage, "
    "m.is_second_mortgage, m.is_subordinate, m.is_variable_rate, m.satisfaction_id, l.lender_id, l.lender_name, "
    "l.lender_type, a.address_id AS borrower_address_id, a.full_address AS borrower_full_address, "
    "a.city AS borrower_city, a.county_name AS borrower_county, a.state_code AS borrower_state_code, "
    "a.zip_code AS borrower_zip_code, a.latitude AS borrower_latitude, a.longitude AS borrower_longitude, "
    "date_trunc('month', m.recording_date)::DATE AS recording_month, "
    "date_trunc('year', m.recording_date)::DATE AS recording_year, "
    "len(m.property_address_ids_array)::INTEGER AS num_properties_in_loan, "
    "m.borrower_names_array[1] AS primary_borrower_name "
    "FROM stage_mortgages m LEFT JOIN stage_lenders l ON l.lender_id = m.lender_id "
    "LEFT JOIN stage_addresses a ON a.address_id = m.borrower_address_id)"
)

ENRICHED_MORTGAGES_SQL = STAGED_TABLES_SQL + ENRICHED_SQL_CTE + " SELECT * FROM enriched"

BORROWERS_SQL_CTE = (
    ", borrowers AS (SELECT mortgage_id, borrower_name, borrower_index::INTEGER AS borrower_index FROM "
    "(SELECT mortgage_id, unnest(borrower_names_array) AS borrower_name, "
    "unnest(range(len(borrower_names_array))) AS borrower_index FROM stage_mortgages) "
    "WHERE borrower_name IS NOT NULL AND trim(borrower_name) <> '')"
)
MORTGAGE_BORROWERS_SQL = STAGED_TABLES_SQL + BORROWERS_SQL_CTE + " SELECT * FROM borrowers"

REPRESENTED_SQL_CTE = (
    ", represented AS (SELECT signer_record_id, mortgage_id, signing_on_behalf_of_entity, "
    "behalf_of_index::INTEGER AS behalf_of_index FROM (SELECT signer_record_id, mortgage_id, "
    "unnest(signing_on_behalf_of_array) AS signing_on_behalf_of_entity, "
    "unnest(range(len(signing_on_behalf_of_array))) AS behalf_of_index FROM stage_signers) "
    "WHERE signing_on_behalf_of_entity IS NOT NULL AND trim(signing_on_behalf_of_entity) <> '')"
)
REPRESENTED_ENTITIES_SQL = STAGED_TABLES_SQL + REPRESENTED_SQL_CTE + " SELECT * FROM represented"

PROPERTY_LINKS_SQL_CTE = (
    ", property_links AS (SELECT DISTINCT p.mortgage_id, p.property_address_id, a.full_address AS property_full_address, "
    "a.city AS property_city, a.county_name AS property_county, a.state_code AS property_state_code, "
    "a.zip_code AS property_zip_code, a.latitude AS property_latitude, a.longitude AS property_longitude "
    "FROM (SELECT mortgage_id, unnest(property_address_ids_array) AS property_address_id FROM stage_mortgages) p "
    "LEFT JOIN stage_addresses a ON a.address_id = p.property_address_id WHERE p.property_address_id IS NOT NULL)"
)
PROPERTY_LINKS_SQL = STAGED_TABLES_SQL + PROPERTY_LINKS_SQL_CTE + " SELECT * FROM property_links"
