"""Distributed exact quantiles against Spark's own exact aggregates."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from loanmart.operators.quantiles import exact_quantiles


def test_matches_spark_exact_percentiles(spark):
    random.seed(3)
    # Made-up values: one group holds most rows and repeats values; NULL keys and values included.
    rows = [("hot", random.choice([100, 200, 200, 300, 5000])) for _ in range(3000)]
    rows += [("g%d" % (i % 7), random.randint(-50, 50)) for i in range(400)]
    rows += [(None, 7), (None, 9), ("single", 42), ("nulls", None), ("pair", 1), ("pair", 4)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = {
        r.k: (r.n, r.med, r.p90, r.p10)
        for r in exact_quantiles(df, ["k"], "v", median="med", discrete={"p90": 0.9, "p10": 0.1}, count="n", partitions=7).collect()
    }
    want = {
        r.k: (r.n, r.med, r.p90, r.p10)
        for r in df.where("v IS NOT NULL").groupBy("k").agg(
            F.count("v").alias("n"),
            F.median("v").cast("double").alias("med"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY v)").cast("double").alias("p90"),
            F.expr("percentile_disc(0.1) WITHIN GROUP (ORDER BY v)").cast("double").alias("p10"),
        ).collect()
    }
    assert got == want
