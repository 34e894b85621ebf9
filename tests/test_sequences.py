"""previous_row against a window lag over whole groups."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from loanmart.operators.sequences import previous_row


def test_matches_window_lag(spark):
    random.seed(5)
    # Made-up rows: one group far larger than the rest, a NULL group, single-row groups.
    rows = [("hot", random.randint(0, 400), f"id{n:05d}") for n in range(2500)]
    rows += [(f"g{n % 9}", random.randint(0, 50), f"x{n:04d}") for n in range(300)]
    rows += [(None, 1, "n1"), (None, 1, "n2"), ("solo", 3, "s1")]
    df = spark.createDataFrame(rows, "k string, d int, i string")
    got = {
        (r.k, r.i): (r.previous_i, r.previous_d)
        for r in previous_row(df, ["k"], ["d", "i"], ["i", "d"], partitions=11).collect()
    }
    w = Window.partitionBy("k").orderBy("d", "i")
    want = {
        (r.k, r.i): (r.p_i, r.p_d)
        for r in df.select("k", "i", F.lag("i").over(w).alias("p_i"), F.lag("d").over(w).alias("p_d")).collect()
    }
    assert got == want
