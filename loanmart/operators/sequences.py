"""Previous-row lookups within groups without holding any group in one task.

A ``lag`` window sends every row of a group to one task.  ``previous_row``
gives the same answer with bounded work per task: rows are range-partitioned
by (group, order) — the sampled boundaries cut a large group into several
slices — and written with their slice number to the session's work folder;
``lag`` then runs inside each (slice, group); and the first row of each slice
takes the last row of the group's previous non-empty slice, found with a
window over at most one row per slice and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.sources.tables import work_dir


def previous_row(
    df: DataFrame, keys: list[str], order: list[str], carry: list[str], partitions: int | None = None
) -> DataFrame:
    """``df`` with ``previous_<c>`` for each ``carry`` column: the value on the row before, per group.

    Rows are ordered by ``order`` (ascending, which must be a total order
    within a group); the first row of a group gets NULLs.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = work_dir(spark, "ordered-slices")
    df.repartitionByRange(n_parts, *keys, *order).withColumn("_slice", F.spark_partition_id()).write.parquet(folder)
    sliced = spark.read.parquet(folder)

    inside = Window.partitionBy("_slice", *keys).orderBy(*order)
    with_lag = sliced.select(
        "*",
        F.row_number().over(inside).alias("_pos"),
        *[F.lag(c).over(inside).alias(f"_in_{c}") for c in carry],
    )
    last_of_slice = sliced.groupBy("_slice", *keys).agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in carry])).alias("_last")
    )
    earlier = Window.partitionBy(*keys).orderBy("_slice")
    carried = last_of_slice.select(
        F.col("_slice").alias("_c_slice"),
        *[F.col(k).alias(f"_c_{k}") for k in keys],
        F.lag("_last").over(earlier).alias("_before"),
    )
    cond = (with_lag["_slice"] == carried["_c_slice"]) & (with_lag["_pos"] == 1)
    for k in keys:
        cond = cond & with_lag[k].eqNullSafe(carried[f"_c_{k}"])
    joined = with_lag.join(carried, cond, "left")
    return joined.select(
        *df.columns,
        *[F.coalesce(F.col(f"_in_{c}"), F.col("_before")[f"_v_{c}"]).alias(f"previous_{c}") for c in carry],
    )
