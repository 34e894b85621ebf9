"""Recovering references that a delivery left out.

``lender_recovery`` finds the lender of loans whose lender id is missing or
unknown; ``property_address_recovery`` finds the address record of properties
known only by their text.  Evidence is first reduced to one row per alias, name
or address text, so no join ever pairs the rows that share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.functions.text import fold_case, non_blank, squeeze
from loanmart.operators.staging import STAGED_TABLES_SQL


def _lender_name_key(name: Column) -> Column:
    """Caseless name with single spaces and without a final ", N.A."; NULL when nothing is left."""
    return F.nullif(F.regexp_replace(fold_case(squeeze(name)), r", n\.a\.$", ""), F.lit(""))


def _shared(c: str) -> Column:
    """The value that all rows of a group hold, NULL if they differ or some hold none."""
    return F.when((F.min(c) == F.max(c)) & (F.count(c) == F.count(F.lit(1))), F.min(c))


def lender_recovery(mortgages: DataFrame, lenders: DataFrame) -> DataFrame:
    """Every raw loan without a known lender, and the lender that its alias or its name points to.

    An alias is evidence if all its loans with a known lender have the same one;
    a name is evidence if all lenders of that name share one id.  Rows repeat as
    delivered; without evidence the recovered columns are NULL.
    """
    by_id = lenders.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("_known")).agg(_shared("lender_type").alias("_id_type"))
    loans = mortgages.select(
        "id", "lender_id", "lender_name", F.when(non_blank(F.col("lender_alias_id")), F.col("lender_alias_id")).alias("_alias"),
        F.trim("lender_id").alias("_trimmed"),
    )
    matched = loans.join(by_id, F.col("_trimmed") == F.col("_known"), "left")
    by_alias = (
        matched.where(F.col("_known").isNotNull() & F.col("_alias").isNotNull())
        .groupBy(F.col("_alias").alias("_of_alias"))
        .agg(F.min("_known").alias("_alias_id"), F.max("_known").alias("_other"), F.min_by("_id_type", "_known").alias("_alias_type"))
        .where(F.col("_alias_id") == F.col("_other"))
        .drop("_other")
    )
    by_name = (
        lenders.select(_lender_name_key(F.col("name")).alias("_of_name"), "id", "lender_type")
        .where(F.col("_of_name").isNotNull())
        .groupBy("_of_name")
        .agg(_shared("id").alias("_name_id"), F.count("id").alias("_ids"), _shared("lender_type").alias("_name_type"))
        .where(F.col("_name_id").isNotNull() | (F.col("_ids") == 0))
        .drop("_ids")
    )
    has_alias, has_name = F.col("_of_alias").isNotNull(), F.col("_of_name").isNotNull()
    return (
        matched.where(F.col("id").isNotNull() & F.col("_known").isNull())
        .join(by_alias, F.col("_alias") == F.col("_of_alias"), "left")
        .join(by_name, _lender_name_key(F.col("lender_name")) == F.col("_of_name"), "left")
        .select(
            "id", "lender_id", "lender_name",
            F.when(has_alias, F.lit("alias")).when(has_name, F.lit("name")).alias("evidence"),
            F.when(has_alias, F.col("_alias_id")).otherwise(F.col("_name_id")).alias("recovered_lender_id"),
            F.when(has_alias, F.col("_alias_type")).otherwise(F.col("_name_type")).alias("recovered_lender_type"),
        )
    )


def property_address_recovery(mortgages: DataFrame, addresses: DataFrame) -> DataFrame:
    """Address records for the unresolved properties of staged loans, found by the recorded text.

    ``addresses`` are the raw records.  A property is unresolved if it has a text
    but no id that some record carries.  A text that several records share is
    settled by the loan's county and state, if just one of them lies there.
    """
    texts = F.coalesce("property_raw_addresses_array", F.array().cast("array<string>"))
    ids = F.coalesce("property_address_ids_array", F.array().cast("array<string>"))
    pairs = F.arrays_zip(texts.alias("text"), ids.alias("id"))
    listed = mortgages.select("mortgage_id", "county_name", "county_state_code", F.explode(pairs).alias("_p")).select(
        "mortgage_id", "county_name", "county_state_code", F.col("_p.text").alias("raw_address"), F.col("_p.id").alias("_id"),
    )
    named = listed.where(F.length(squeeze(F.col("raw_address"))) > 0).withColumn("_id", F.when(non_blank(F.col("_id")), F.col("_id")))
    known = addresses.where(F.col("id").isNotNull())
    keys = ["mortgage_id", "county_name", "county_state_code", "raw_address"]
    unresolved = named.join(known.select(F.col("id").alias("_id")), "_id", "left_anti").select(*keys).distinct()

    def place(c: str) -> Column:
        return fold_case(F.trim(c))

    records = known.select(
        fold_case(squeeze(F.col("address_short"))).alias("_text"), place("county").alias("_county"), place("state").alias("_state"), "id"
    ).where(F.col("_text").isNotNull())
    by_text = records.select("_text", "id").distinct().groupBy("_text").agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_only"))
    by_place = (
        records.groupBy(F.col("_text").alias("_placed_text"), "_county", "_state")
        .agg(F.min("id").alias("_there"), F.max("id").alias("_other"))
        .where(F.col("_there") == F.col("_other"))
    )
    here = (
        (F.col("_text") == F.col("_placed_text"))
        & (place("county_name") == F.col("_county"))
        & (place("county_state_code") == F.col("_state"))
    )
    return (
        unresolved.join(by_text, fold_case(squeeze(F.col("raw_address"))) == F.col("_text"), "left")
        .join(by_place, here, "left")
        .select(
            *keys,
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("num_candidates"),
            F.when(F.col("_n") == 1, F.col("_only")).otherwise(F.col("_there")).alias("recovered_address_id"),
        )
    )


# DuckDB statements of both results (test oracles).
_SQL_SQUEEZED = "lower(upper(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')))"
_SQL_NAME = "nullif(regexp_replace(" + _SQL_SQUEEZED + ", ', n\\.a\\.$', ''), '')"
LENDER_RECOVERY_SQL = (
    "WITH m AS (SELECT *, (SELECT min(l.id) FROM lenders l WHERE l.id = trim(m.lender_id)) AS known FROM mortgages m), "
    "a AS (SELECT lender_alias_id AS alias, min(known) AS found FROM m WHERE known IS NOT NULL AND trim(lender_alias_id) <> '' "
    "GROUP BY lender_alias_id HAVING count(DISTINCT known) = 1), "
    "n AS (SELECT " + _SQL_NAME.format(c="name") + " AS name_key, list_distinct(list(coalesce(id, chr(1)))) AS ids, "
    "list_distinct(list(coalesce(lender_type, chr(1)))) AS types FROM lenders GROUP BY 1), "
    "t AS (SELECT id, list_distinct(list(coalesce(lender_type, chr(1)))) AS types FROM lenders GROUP BY id) "
    "SELECT m.id, m.lender_id, m.lender_name, "
    "CASE WHEN a.alias IS NOT NULL THEN 'alias' WHEN n.name_key IS NOT NULL THEN 'name' END, "
    "CASE WHEN a.alias IS NOT NULL THEN a.found ELSE nullif(n.ids[1], chr(1)) END, "
    "CASE WHEN a.alias IS NOT NULL THEN CASE WHEN len(t.types) = 1 THEN nullif(t.types[1], chr(1)) END "
    "WHEN len(n.types) = 1 THEN nullif(n.types[1], chr(1)) END "
    "FROM m LEFT JOIN a ON a.alias = m.lender_alias_id LEFT JOIN t ON t.id = a.found "
    "LEFT JOIN n ON n.name_key = " + _SQL_NAME.format(c="m.lender_name") + " AND len(n.ids) = 1 "
    "WHERE m.id IS NOT NULL AND m.known IS NULL"
)
PROPERTY_ADDRESS_RECOVERY_SQL = STAGED_TABLES_SQL + (
    ", p AS (SELECT mortgage_id, county_name, county_state_code, property_raw_addresses_array[k] AS raw_address, "
    "property_address_ids_array[k] AS pid FROM (SELECT *, unnest(range(1, len(property_raw_addresses_array) + 1)) AS k FROM stage_mortgages)), "
    "u AS (SELECT DISTINCT mortgage_id, county_name, county_state_code, raw_address, " + _SQL_SQUEEZED.format(c="raw_address") + " AS k "
    "FROM p WHERE trim(raw_address) <> '' AND (pid IS NULL OR trim(pid) = '' OR NOT EXISTS (SELECT 1 FROM addresses a WHERE a.id = p.pid))), "
    "r AS (SELECT id, " + _SQL_SQUEEZED.format(c="address_short") + " AS k, lower(trim(county)) AS c, lower(trim(state)) AS s "
    "FROM addresses WHERE id IS NOT NULL), "
    "j AS (SELECT u.mortgage_id, u.county_name, u.county_state_code, u.raw_address, count(DISTINCT r.id) AS n, min(r.id) AS only_id, "
    "count(DISTINCT r.id) FILTER (WHERE r.c = lower(trim(u.county_name)) AND r.s = lower(trim(u.county_state_code))) AS n_there, "
    "min(r.id) FILTER (WHERE r.c = lower(trim(u.county_name)) AND r.s = lower(trim(u.county_state_code))) AS there "
    "FROM u LEFT JOIN r ON r.k = u.k GROUP BY ALL) "
    "SELECT mortgage_id, county_name, county_state_code, raw_address, n::BIGINT, "
    "CASE WHEN n = 1 THEN only_id WHEN n_there = 1 THEN there END FROM j"
)
