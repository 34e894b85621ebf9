"""Exact quantiles per group without holding any group in one task.

Spark's exact ``percentile`` keeps, for each group, a map of every distinct
value to its count; a group holding a large share of the data (one county
holds 15% of the addresses) would keep all its distinct values in one task.
``exact_quantiles`` computes the same results with bounded work per task:

1. count rows per (group, value), combined map-side;
2. range-partition those counts by (group, value) — the sampled range
   boundaries cut a large group into several partitions — and write them,
   with the partition number as a column, to the session's work folder (the
   sampled boundaries differ between runs, so the numbering is fixed once);
   then take running counts inside each (partition, group) slice;
3. add to each slice the counts of the same group in earlier partitions
   (a running sum over at most one row per partition and group);
4. keep the value whose running-count interval holds the wanted rank.

The median is the midpoint of the two middle values for an even count, like
SQL ``median``; discrete quantiles return the smallest value with at least
that fraction of rows at or below it, like ``percentile_disc``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.sources.tables import work_dir


def _running_counts(df: DataFrame, keys: list[str], value: str, partitions: int | None) -> DataFrame:
    """(keys, value, n, below, upto): rows with that value, and rows of the group below / up to it."""
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = work_dir(spark, "quantile-slices")
    counted.repartitionByRange(n_parts, *keys, value).withColumn("_part", F.spark_partition_id()).write.parquet(folder)
    ranged = spark.read.parquet(folder)
    slice_order = Window.partitionBy("_part", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum("n").over(slice_order))
    slices = local.groupBy("_part", *keys).agg(F.sum("n").alias("_slice"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_slice").over(earlier), F.lit(0))).drop("_slice")
    # Fresh names on the offsets side keep the self-join conditions unambiguous.
    offsets = offsets.select(F.col("_part").alias("_o_part"), *[F.col(k).alias(f"_o_{k}") for k in keys], "_offset")
    cond = local["_part"] == offsets["_o_part"]
    for k in keys:
        cond = cond & local[k].eqNullSafe(offsets[f"_o_{k}"])
    joined = local.join(offsets, cond).select(*[local[k] for k in keys], local[value], local["n"], (
        local["_local"] + offsets["_offset"]).alias("upto"))
    return joined.withColumn("below", F.col("upto") - F.col("n"))


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    median: str | None = "median",
    discrete: dict[str, float] | None = None,
    count: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Per group of ``keys``: the exact median of ``value`` and discrete quantiles, as doubles.

    ``discrete`` maps output column names to fractions, e.g. {"p90": 0.9};
    ``count`` names an optional column with the number of non-NULL values.
    NULL values are ignored; a NULL key is a group of its own.
    """
    discrete = discrete or {}
    runs = _running_counts(df, keys, value, partitions)
    totals = runs.groupBy(*keys).agg(F.sum("n").alias("_total"))
    totals = totals.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "_total")
    same_group = None
    for k in keys:
        c = runs[k].eqNullSafe(totals[f"_t_{k}"])
        same_group = c if same_group is None else same_group & c
    rows = runs.join(totals, same_group)
    below, upto, total = F.col("below"), F.col("upto"), F.col("_total")

    def holds_rank(rank: Column) -> Column:
        return (below < rank) & (rank <= upto)

    picks = [F.max("_total").alias("_count")]
    if median:
        low_rank, high_rank = F.floor((total + 1) / 2), F.ceil((total + 1) / 2)
        picks += [
            F.max(F.when(holds_rank(low_rank), F.col(value))).alias("_median_low"),
            F.max(F.when(holds_rank(high_rank), F.col(value))).alias("_median_high"),
        ]
    for name, q in discrete.items():
        frac = Fraction(q).limit_denominator(1_000_000)
        # Smallest value whose share of rows at or below it reaches q: below * d < n_q <= upto * d.
        need = total * F.lit(frac.numerator)
        picks.append(
            F.max(F.when((below * frac.denominator < need) & (need <= upto * frac.denominator), F.col(value))).alias(name)
        )
    picked = rows.groupBy(*[F.col(f"_t_{k}").alias(k) for k in keys]).agg(*picks)
    out = [F.col(k) for k in keys]
    if count:
        out.append(F.col("_count").cast("bigint").alias(count))
    if median:
        out.append(((F.col("_median_low").cast("double") + F.col("_median_high").cast("double")) / 2).alias(median))
    out += [F.col(name).cast("double").alias(name) for name in discrete]
    return picked.select(*out)
