"""Helpers for functions that run on Arrow batches inside Spark tasks.

* ``stored`` writes an intermediate table once and reads it back, so that later
  steps neither recompute it nor depend on executors that may be lost.
* ``portions`` bounds what a task works on at once.
* ``total_before`` is a prefix sum over a long key without gathering all rows.
* ``whole_groups`` re-cuts a sorted stream of batches so that no group is split.
* ``partner_pairs`` lists the pairs to compare inside groups, a bounded number
  at a time.
* ``spread_groups`` deals the rows of large groups to blocks that meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.sources.tables import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared work folder and return the stored table."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portions(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task's working arrays stay small."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def total_before(df: DataFrame, key: str, value: str, within: list[str] | None = None, width: int = 65536) -> DataFrame:
    """(within..., key, before): the sum of ``value`` over all smaller keys.

    ``df`` holds each key once per ``within`` group.  Keys are non-negative longs.  They
    are summed in blocks of ``width`` keys first, so one task sees at most
    ``width`` rows of a group, or one row per block.
    """
    within = within or []
    blocks = df.withColumn("_block", F.floor(F.col(key) / width))
    sums = blocks.groupBy(*within, "_block").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*within, "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*within, "_block").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = blocks.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return local.join(starts, [*within, "_block"]).select(*within, key, (F.col("_start") + F.col("_local")).alias("before"))


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key`` (not null)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        cut = batch.num_rows
        while cut and keys[cut - 1] == last:
            cut = _group_start(keys, cut, last)
        if held and (cut or held[-1].column(key)[-1] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _group_start(keys: pa.Array, end: int, value: pa.Scalar) -> int:
    """First index of the run of ``value`` that ends at ``end`` in a sorted array."""
    low, high = 0, end - 1
    while low < high:
        middle = (low + high) // 2
        if keys[middle] == value:
            high = middle
        else:
            low = middle + 1
    return low


def spread_groups(df: DataFrame, group: str, sizes: DataFrame, rows: int, by: str) -> DataFrame:
    """Deal groups to blocks of about ``rows`` rows, and every pair of blocks to a unit of work.

    ``sizes`` has (group, n).  Each row appears once per block of its group, in
    the unit where its block meets that one; a group that fits one block is one
    unit.  Adds ``unit`` (hash of group and block pair), ``side`` (0 or 1) and
    ``mixed`` (whether only pairs across the two sides belong to the unit).
    """
    blocks = F.ceil(F.col("n") / rows).cast("int")
    dealt = df.join(sizes, group).withColumn("_of", F.pmod(F.xxhash64(by), blocks).cast("int"))
    met = dealt.withColumn("_with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    low, high = F.least("_of", "_with"), F.greatest("_of", "_with")
    return (
        met.withColumn("unit", F.xxhash64(F.col(group), low, high))
        .withColumn("side", F.when(F.col("_of") > F.col("_with"), 1).otherwise(0))
        .withColumn("mixed", F.col("_of") != F.col("_with"))
        .drop("n", "_of", "_with")
    )


def partner_pairs(unit: np.ndarray, side: np.ndarray, mixed: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs to compare, about ``most`` at a time, for rows sorted by (unit, side).

    In a unit of one block every row meets the later ones; in a unit of two
    blocks the rows of side 0 meet those of side 1.
    """
    n = len(unit)
    if not n:
        return
    new = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
    ends = np.repeat(np.r_[new[1:], n], np.diff(np.r_[new, n]))
    zeros = np.cumsum(np.r_[0, side == 0])
    begins = np.repeat(new, np.diff(np.r_[new, n]))
    second = begins + zeros[ends] - zeros[begins]
    low = np.where(mixed, np.where(side == 0, second, ends), np.arange(n) + 1)
    counts = ends - low
    upto = np.cumsum(counts)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(upto, (upto[row - 1] if row else 0) + most, "right")))
        these = counts[row:stop]
        if these.sum():
            left = np.repeat(np.arange(row, stop), these)
            step = np.arange(len(left)) - np.repeat(np.cumsum(these) - these, these)
            yield left, np.repeat(low[row:stop], these) + step
        row = stop


def smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest row index that its links reach."""
    label = np.arange(n)
    while len(left):
        least = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def learning_rows(doc_id: Column) -> Column:
    """Whether a classifier may learn from a document; the others, a third, are held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1
