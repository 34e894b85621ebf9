"""People and companies that keep appearing together on loans.

Straw buyers and fraud rings show up as the same few names on loan after loan.
Groups of two and three are counted step by step: a group can only recur if each
of its members and each of its pairs does, so names that are rare drop out before
any pair is formed, and rare pairs before any triple.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.functions.text import normalize_name
from loanmart.operators.staging import STAGED_TABLES_SQL
from loanmart.sources.tables import overwrite_table, work_dir

#: Loans on which a group must appear together.
RECURRING = 5


def loan_parties(borrowers: DataFrame, signers: DataFrame, entities: DataFrame) -> DataFrame:
    """Distinct (mortgage_id, party): borrowers, signers and those they sign for, by name."""
    named = (
        borrowers.select("mortgage_id", F.col("borrower_name").alias("party"))
        .unionByName(signers.select("mortgage_id", F.col("signer_full_name_normalized").alias("party")))
        .unionByName(entities.select("mortgage_id", F.col("signing_on_behalf_of_entity").alias("party")))
    )
    return named.withColumn("party", normalize_name(F.col("party"))).where(F.col("party") != "").distinct()


def recurring_party_groups(parties: DataFrame, least: int = RECURRING) -> DataFrame:
    """Groups of two or three parties that appear together on at least ``least`` mortgages.

    ``parties`` holds each party of a mortgage once.  Names stand in code-point order, with
    a null third one for pairs.  Only the parties of one mortgage meet, never those of one name.
    """
    spark = parties.sparkSession

    def recurring(df: DataFrame, *members: str) -> DataFrame:
        return df.groupBy(*members).agg(F.count(F.lit(1)).alias("num_mortgages")).where(F.col("num_mortgages") >= least)

    def kept(df: DataFrame, label: str) -> DataFrame:
        path = work_dir(spark, label)
        overwrite_table(df, path)
        return spark.read.parquet(path)

    often = parties.join(recurring(parties, "party").select("party"), "party", "left_semi")
    one = often.select("mortgage_id", F.col("party").alias("party_1"))
    two = often.select("mortgage_id", F.col("party").alias("party_2"))
    together = kept(one.join(two, "mortgage_id").where("party_1 < party_2"), "party-pairs")
    pairs = kept(recurring(together, "party_1", "party_2"), "recurring-pairs")

    members = ["party_1", "party_2"]
    again = together.join(pairs.select(*members), members, "left_semi")
    third = again.withColumnRenamed("party_2", "party_3")
    triples = recurring(again.join(third, ["mortgage_id", "party_1"]).where("party_2 < party_3"), *members, "party_3")
    columns = [*members, "party_3", "num_mortgages"]
    return pairs.withColumn("party_3", F.lit(None).cast("string")).select(*columns).unionByName(triples.select(*columns))


# DuckDB statement that counts every pair and triple of every mortgage.
RECURRING_PARTY_GROUPS_SQL = STAGED_TABLES_SQL + (
    ", named AS (SELECT mortgage_id, unnest(borrower_names_array) AS party FROM stage_mortgages "
    "UNION ALL SELECT mortgage_id, signer_full_name_normalized FROM stage_signers "
    "UNION ALL SELECT mortgage_id, unnest(signing_on_behalf_of_array) FROM stage_signers), "
    "parties AS (SELECT DISTINCT mortgage_id, upper(regexp_replace(trim(party), '\\s+', ' ', 'g')) AS party FROM named WHERE trim(party) <> '') "
    "SELECT a.party, b.party, NULL, count(*) FROM parties a JOIN parties b ON a.mortgage_id = b.mortgage_id AND a.party < b.party "
    "GROUP BY a.party, b.party HAVING count(*) >= 5 UNION ALL "
    "SELECT a.party, b.party, c.party, count(*) FROM parties a JOIN parties b ON a.mortgage_id = b.mortgage_id AND a.party < b.party "
    "JOIN parties c ON b.mortgage_id = c.mortgage_id AND b.party < c.party GROUP BY a.party, b.party, c.party HAVING count(*) >= 5"
)
