"""Near-duplicate embeddings by cross-polytope hashing.

Each vector is rotated by random sign changes and fast Hadamard transforms and
hashed to the nearest signed axis; a few such hashes name a bucket.  A vector
also enters the buckets of its second-nearest axes (multiprobe), so that close
vectors on either side of a border still meet.  Pairs that meet are verified by
their exact cosine and join vectors to clusters; within a cluster every vector
counts its links with matrix products, so no task emits pairs.  Equal vectors
are one row until the end, and large groups are cut into blocks that meet in
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm.batches import partner_pairs, smallest_linked, spread_groups, stored, whole_groups
from loanmart.llm.vectors import comparable, unit_rows
from loanmart.operators.graphs import connected_components

SIMILAR = 0.9
TABLES = 10
#: Axes that name a bucket: (2 * width) ** AXES buckets in each table.
AXES = 3
BLOCK = 1024
MIX = np.uint64(0x9E3779B97F4A7C15)


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, width // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def buckets(rows: np.ndarray) -> np.ndarray:
    """Bucket keys of unit vectors: per table the nearest one and AXES neighbours."""
    width = rows.shape[1]
    full = 1 << max(1, (width - 1).bit_length())
    padded = np.zeros((len(rows), full))
    padded[:, :width] = rows
    rng = np.random.default_rng(width)
    keys = []
    for table in range(TABLES):
        near = []
        for _ in range(AXES):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], full))
            axes = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            size = np.abs(np.take_along_axis(turned, axes, 1))
            axes = np.where((size[:, :1] >= size[:, 1:]), axes, axes[:, ::-1])
            near.append(2 * axes + (np.take_along_axis(turned, axes, 1) < 0))
        for moved in range(-1, AXES):
            key = np.full(len(rows), table * 1_000_003 + width, np.uint64)
            for k in range(AXES):
                key = (key ^ near[k][:, int(k == moved)].astype(np.uint64)) * MIX
                key ^= key >> np.uint64(32)
            keys.append(key.view(np.int64))
    return np.stack(keys, axis=1)


def _clusters(classes: DataFrame, similar: float) -> DataFrame:
    """(node, component) of the vectors joined by verified links."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 2000):
                batch = whole.slice(begin, 2000)
                rows, widths = unit_rows(batch.column("vector"))
                node = batch.column("node").to_numpy()
                for width in np.unique(widths):
                    keys = buckets(rows[widths == width, :width])
                    names = np.repeat(node[widths == width], keys.shape[1])
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(keys.ravel())], names=["node", "bucket"])

    meeting = stored(classes.select("node", "vector").mapInArrow(hashed, "node long, bucket long"), "buckets")
    sizes = meeting.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    units = spread_groups(meeting, "bucket", sizes, BLOCK, "node").join(classes.select("node", "vector"), "node")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "unit"):
            unit, side, mixed, node = (table[c].to_numpy() for c in ("unit", "side", "mixed", "node"))
            rows, _ = unit_rows(table["vector"])
            kept = [(np.empty(0, np.int64), np.empty(0, np.int64))]
            for left, right in partner_pairs(unit, side, mixed, 1 << 16):
                linked = np.einsum("ij,ij->i", rows[left], rows[right]) >= similar
                kept.append((left[linked], right[linked]))
            root = smallest_linked(len(node), *(np.concatenate(x) for x in zip(*kept)))
            moved = root != np.arange(len(node))
            yield pa.RecordBatch.from_arrays([pa.array(node[root[moved]]), pa.array(node[moved])], names=["src", "dst"])

    dealt = units.select("unit", "side", "mixed", "node", "vector").repartition("unit").sortWithinPartitions("unit", "side")
    return connected_components(dealt.mapInArrow(link, "src long, dst long"))


def _link_counts(members: DataFrame, similar: float) -> DataFrame:
    """(node, links): for each vector of a cluster, the rows of other vectors that are similar enough."""
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    units = spread_groups(members, "component", sizes, BLOCK, "node")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "unit"):
            unit, side, mixed, node, copies = (table[c].to_numpy() for c in ("unit", "side", "mixed", "node", "copies"))
            rows, _ = unit_rows(table["vector"])
            links = np.zeros(len(node), np.int64)
            starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
            for low, high in zip(starts, np.r_[starts[1:], len(unit)]):
                near = rows[low:high] @ rows[low:high].T >= similar
                if mixed[low]:
                    near &= side[low:high, None] != side[low:high]
                np.fill_diagonal(near, False)
                links[low:high] = near @ copies[low:high]
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links)], names=["node", "links"])

    dealt = units.select("unit", "side", "mixed", "node", "copies", "vector").repartition("unit").sortWithinPartitions("unit", "side")
    return dealt.mapInArrow(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def similar_embeddings(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Two rows are linked when the cosine of their embeddings, in double precision,
    is at least ``similar``; ``component_id`` is the smallest vec_id that links
    reach.  Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different widths.  Repeated
    rows are links of each other.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(comparable(vector), vector).alias("vector")).withColumn(
        "node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))
    )
    classes = stored(
        rows.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")),
        "vectors",
    )
    clusters = _clusters(classes, similar)
    links = _link_counts(clusters.join(classes.drop("vec_id"), "node"), similar)
    grouped = (
        classes.drop("vector").join(clusters, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    heads = grouped.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = grouped.join(heads, "component").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all links with a cosine of at least 0.9 in the whole ``embeddings`` table."""
    return similar_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
