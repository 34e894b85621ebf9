"""How strong lenders are in the business they win from one another.

Every loan that follows another lender's loan on a property is a win for its lender.  A
win counts by the loser's own strength, shared out over all that the loser lost, so a lender
is strong that takes loans from strong lenders.  This is PageRank over the loans that moved.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.sources.tables import work_dir

#: Part of a lender's strength that passes on to those who win its loans.
PASSED_ON = 0.85
#: Steps between two stored results; each step is one join and one aggregation.
STEPS = 8


def lender_competitive_strength(flows: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """(lender_id, score, num_won, num_lost) for every lender in ``flows`` (see ``lender_succession_flows``).

    Scores are positive and add up to 1.  Lenders that lost nothing pass their strength on to all
    lenders alike.  Loans that stayed with their lender don't count, and neither do flows from or
    to an unknown lender.  The steps stop when the scores move by at most ``tolerance`` in sum.

    A uniform gift from such lenders raises all scores by one factor.  The steps therefore
    leave it out, and dividing by the total at the end puts it right, so no step needs a total.
    """
    spark = flows.sparkSession
    root = work_dir(spark, "lender-strength")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    known = flows.where(F.col("from_lender_id").isNotNull() & F.col("to_lender_id").isNotNull())
    moved = F.when(F.col("from_lender_id") != F.col("to_lender_id"), F.col("num_loans")).otherwise(F.lit(0))
    known = store(known.select(F.col("from_lender_id").alias("loser"), F.col("to_lender_id").alias("winner"), moved.alias("loans")), "flows")
    lenders = store(
        known.select(F.col("winner").alias("lender_id"), F.col("loans").alias("won"), F.lit(0).alias("lost"))
        .unionByName(known.select(F.col("loser").alias("lender_id"), F.lit(0).alias("won"), F.col("loans").alias("lost")))
        .groupBy("lender_id").agg(F.sum("won").alias("num_won"), F.sum("lost").alias("num_lost")),
        "lenders",
    )
    losses = lenders.select(F.col("lender_id").alias("loser"), "num_lost")
    shares = store(
        known.where(F.col("loans") > 0).join(losses, "loser").select("loser", "winner", (PASSED_ON * F.col("loans") / F.col("num_lost")).alias("share")),
        "shares",
    )
    own = lenders.select("lender_id", F.lit(1.0).alias("score"))

    # The average result where every lender loses loans, so that only the differences remain to be found.
    scores = store(own.withColumn("score", F.lit(1 / (1 - PASSED_ON))), "scores-0")
    for number in count(1):
        after = scores
        for _ in range(STEPS):
            won = shares.join(after.withColumnRenamed("lender_id", "loser"), "loser").select(
                F.col("winner").alias("lender_id"), (F.col("share") * F.col("score")).alias("score")
            )
            after = own.unionByName(won).groupBy("lender_id").agg(F.sum("score").alias("score"))
        after = store(after, f"scores-{number % 2}")
        both = after.join(scores.withColumnRenamed("score", "before"), "lender_id")
        change, total = both.agg(F.sum(F.abs(F.col("score") - F.col("before"))), F.sum("score")).first()
        scores = after
        if not total or change <= tolerance * total:
            break
    return lenders.join(scores, "lender_id").select("lender_id", (F.col("score") / F.lit(total or 1.0)).alias("score"), "num_won", "num_lost")
