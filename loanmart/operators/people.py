"""Borrower, signer, notary, person and company analytics.

Names from different sources are compared on a normalised key (trimmed,
white space collapsed, upper-cased, accents kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.functions.text import normalize_name
from loanmart.operators.enrichment import BORROWERS_SQL_CTE, REPRESENTED_SQL_CTE
from loanmart.operators.staging import STAGED_TABLES_SQL

# DuckDB spelling of the name key, for the test oracles.
_DUCK_NAME = "upper(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"


def multi_loan_borrowers(borrowers: DataFrame, mortgages: DataFrame) -> DataFrame:
    """Borrowers named on two or more distinct mortgages, with their activity span."""
    dates = mortgages.groupBy("mortgage_id").agg(F.min("recording_date").alias("_first"), F.max("recording_date").alias("_last"))
    names = borrowers.select(normalize_name(F.col("borrower_name")).alias("borrower_name"), "mortgage_id").distinct()
    return (
        names.join(dates, "mortgage_id", "inner")
        .groupBy("borrower_name")
        .agg(
            F.count(F.lit(1)).alias("num_mortgages"),
            F.min("_first").alias("first_recording_date"),
            F.max("_last").alias("last_recording_date"),
        )
        .where(F.col("num_mortgages") >= 2)
    )


def signers_per_mortgage(mortgages: DataFrame, signers: DataFrame) -> DataFrame:
    """How many staged mortgage ids have 0, 1, 2, ... distinct signers."""
    ids = mortgages.select("mortgage_id").distinct()
    counts = signers.groupBy("mortgage_id").agg(F.count_distinct("signer_record_id").alias("_signers"))
    return (
        ids.join(counts, "mortgage_id", "left")
        .groupBy(F.coalesce(F.col("_signers"), F.lit(0)).cast("int").alias("num_signers"))
        .agg(F.count(F.lit(1)).alias("num_mortgages"))
    )


def notary_activity(signers: DataFrame, mortgages: DataFrame) -> DataFrame:
    """Signings, mortgages, states and out-of-state mortgages per notary (NULL notary is a group).

    Signings are counted apart from mortgages, and mortgages are reduced to one
    row per notary first, so no row is multiplied for several distinct counts.
    """
    states = mortgages.select("mortgage_id", F.col("county_state_code").alias("_state")).distinct()
    away = F.coalesce(F.col("_state") != F.col("notary_state_code"), F.lit(False))
    per_mortgage = (
        signers.select("notary_id", "mortgage_id", "notary_state_code")
        .join(states, "mortgage_id", "left")
        .groupBy("notary_id", "mortgage_id", "_state")
        .agg(F.bool_or(away).alias("_away"))
        .groupBy("notary_id", "mortgage_id")
        .agg(F.bool_or("_away").alias("_away"), F.collect_set("_state").alias("_states"))
    )
    mortgage_counts = per_mortgage.groupBy("notary_id").agg(
        F.count("mortgage_id").alias("num_mortgages"),
        F.count_if(F.col("_away") & F.col("mortgage_id").isNotNull()).alias("out_of_state"),
    )
    state_counts = per_mortgage.select("notary_id", F.explode_outer("_states").alias("_state")).groupBy("notary_id").agg(
        F.count_distinct("_state").alias("num_states")
    )
    signings = signers.groupBy("notary_id").agg(F.count_distinct("signer_record_id").alias("num_signings"))
    joined = signings
    for counts in (mortgage_counts, state_counts):
        counts = counts.withColumnRenamed("notary_id", "_notary")
        joined = joined.join(counts, F.col("notary_id").eqNullSafe(F.col("_notary"))).drop("_notary")
    return joined.select("notary_id", "num_signings", "num_mortgages", "num_states", "out_of_state")


def top_represented_entities(entities: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` entities signed for on the most distinct mortgages.

    The global order is taken with ``orderBy(...).limit(n)``, which Spark runs
    as a per-partition top-n followed by a merge of n rows per partition;
    ranks are numbered on those n rows only, and signers are counted for
    those n entities only.
    """
    named = entities.withColumn("entity", normalize_name(F.col("signing_on_behalf_of_entity")))
    per_entity = named.groupBy("entity").agg(F.count_distinct("mortgage_id").alias("num_mortgages"))
    best = per_entity.orderBy(F.col("num_mortgages").desc(), F.col("entity").asc()).limit(n).withColumnRenamed("entity", "_entity")
    top = (
        named.join(best, F.col("entity").eqNullSafe(F.col("_entity")))
        .groupBy("entity", "num_mortgages")
        .agg(F.count_distinct("signer_record_id").alias("num_signers"))
    )
    rank = F.row_number().over(Window.orderBy(F.col("num_mortgages").desc(), F.col("entity").asc()))
    return top.select(rank.cast("int").alias("rank"), "entity", "num_mortgages", "num_signers")


def person_name_key(persons: DataFrame):
    full = F.concat_ws(
        " ", F.col("person_first_name_normalized"), F.col("person_middle_name_normalized"), F.col("person_last_name_normalized")
    )
    return normalize_name(full)


def person_signer_matches(persons: DataFrame, signers: DataFrame) -> DataFrame:
    """(person, signer) pairs whose normalised full names are equal and not empty.

    Both sides are reduced to distinct (id, name) first; the equi-join on
    the name is shuffled by name, and adaptive execution splits a name that
    is far more common than the rest.
    """
    people = persons.select("person_id", person_name_key(persons).alias("matched_name")).where(
        F.col("person_id").isNotNull() & (F.col("matched_name") != "")
    ).distinct()
    signer_names = signers.select(
        "signer_record_id", normalize_name(F.col("signer_full_name_normalized")).alias("matched_name")
    ).where(F.col("matched_name").isNotNull() & (F.col("matched_name") != "")).distinct()
    return people.join(signer_names, "matched_name", "inner").select("person_id", "signer_record_id", "matched_name")


def company_directory(persons: DataFrame) -> DataFrame:
    """Companies with their distinct people, roles and industries (sorted by code point)."""
    return (
        persons.where(F.col("person_company_name").isNotNull())
        .groupBy(F.col("person_company_name").alias("company_name"))
        .agg(
            F.count_distinct("person_id").alias("num_persons"),
            F.array_sort(F.collect_set("person_company_role")).alias("roles"),
            F.array_sort(F.collect_set("person_company_industry")).alias("industries"),
        )
    )


# DuckDB statements (test oracles).
MULTI_LOAN_BORROWERS_SQL = STAGED_TABLES_SQL + BORROWERS_SQL_CTE + (
    f" SELECT {_DUCK_NAME.format(c='b.borrower_name')} AS n, count(DISTINCT b.mortgage_id)::BIGINT, "
    "min(m.recording_date), max(m.recording_date) FROM borrowers b JOIN stage_mortgages m USING (mortgage_id) "
    "GROUP BY n HAVING count(DISTINCT b.mortgage_id) >= 2"
)
SIGNERS_PER_MORTGAGE_SQL = STAGED_TABLES_SQL + (
    ", c AS (SELECT m.mortgage_id, count(DISTINCT s.signer_record_id) AS n FROM (SELECT DISTINCT mortgage_id "
    "FROM stage_mortgages) m LEFT JOIN stage_signers s ON s.mortgage_id = m.mortgage_id GROUP BY m.mortgage_id) "
    "SELECT n::INTEGER, count(*)::BIGINT FROM c GROUP BY n"
)
NOTARY_ACTIVITY_SQL = STAGED_TABLES_SQL + (
    " SELECT s.notary_id, count(DISTINCT s.signer_record_id)::BIGINT, count(DISTINCT s.mortgage_id)::BIGINT, "
    "count(DISTINCT m.county_state_code)::BIGINT, count(DISTINCT CASE WHEN m.county_state_code <> s.notary_state_code "
    "THEN s.mortgage_id END)::BIGINT FROM stage_signers s LEFT JOIN stage_mortgages m ON m.mortgage_id = s.mortgage_id "
    "GROUP BY s.notary_id"
)
TOP_REPRESENTED_SQL = STAGED_TABLES_SQL + REPRESENTED_SQL_CTE + (
    f", e AS (SELECT {_DUCK_NAME.format(c='signing_on_behalf_of_entity')} AS entity, count(DISTINCT mortgage_id) AS nm, "
    "count(DISTINCT signer_record_id) AS ns FROM represented GROUP BY entity) "
    "SELECT rank::INTEGER, entity, nm::BIGINT, ns::BIGINT FROM (SELECT *, row_number() OVER "
    "(ORDER BY nm DESC, entity ASC) AS rank FROM e) WHERE rank <= 100"
)
PERSON_SIGNER_MATCHES_SQL = STAGED_TABLES_SQL + (
    ", p AS (SELECT DISTINCT person_id, "
    + _DUCK_NAME.format(
        c="concat_ws(' ', person_first_name_normalized, person_middle_name_normalized, person_last_name_normalized)"
    )
    + " AS k FROM stage_persons), s AS (SELECT DISTINCT signer_record_id, "
    + _DUCK_NAME.format(c="signer_full_name_normalized")
    + " AS k FROM stage_signers) SELECT DISTINCT p.person_id, s.signer_record_id, p.k FROM p JOIN s ON p.k = s.k "
    "WHERE p.k <> ''"
)
COMPANY_DIRECTORY_SQL = STAGED_TABLES_SQL + (
    " SELECT person_company_name, count(DISTINCT person_id)::BIGINT, "
    "list_sort(list_distinct(list(person_company_role))), list_sort(list_distinct(list(person_company_industry))) "
    "FROM stage_persons WHERE person_company_name IS NOT NULL GROUP BY person_company_name"
)
