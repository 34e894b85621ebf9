"""Approximate nearest neighbours: one hierarchical small-world graph per shard.

Rows are dealt to shards of bounded size by a hash of their id.  Each shard
holds its distinct vectors in insertion order and, per layer, a flat array of
neighbours.  Upper layers hold geometrically fewer vectors.  A search walks
down from the top and ends with a beam in the lowest layer, for a whole block
of queries at once.  The results of all shards are merged per query, so a
group of equal or similar vectors spreads over many tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanmart.llm.batches import stored
from loanmart.llm.vectors import comparable, unit_rows

#: Vectors of one shard, about.
SHARD = 4096
#: Queries searched at once, about.
QUERY_BLOCK = 1024
#: Neighbours that a vector chooses when it enters a layer; it keeps twice as many in the lowest.
LINKS = 16
#: Nearest earlier vectors among which it chooses.
CHOICES = 64
#: Best vectors that a search keeps open.
BEAM = 128


def _diverse(rows: np.ndarray, of: np.ndarray, choices: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """For vectors ``of``, up to ``most`` of their ``choices`` (nearest first, -1: none).

    A choice that lies closer to one already taken than to the vector itself is
    passed over; free places go to the nearest of those.
    """
    taken = np.zeros(choices.shape, bool)
    there = choices >= 0
    points = rows[np.maximum(choices, 0)]
    between = np.matmul(points, points.transpose(0, 2, 1))
    for k in range(choices.shape[1]):
        hidden = (taken[:, :k] & (between[:, k, :k] > near[:, k, None])).any(axis=1)
        taken[:, k] = there[:, k] & ~hidden & (taken.sum(axis=1) < most)
    order = np.argsort(np.where(taken, 0, np.where(there, 1, 2)), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(np.where(there, choices, -1), order, 1)


def build_layer(rows: np.ndarray, keep: int) -> np.ndarray:
    """Neighbours (n x keep, -1: none) after inserting unit vectors one after the other."""
    n = len(rows)
    sources, targets = [], []
    for low in range(0, n, 256):
        high = min(low + 256, n)
        near = rows[low:high] @ rows[:high].T
        near[np.arange(high) >= np.arange(low, high)[:, None]] = -np.inf
        width = min(CHOICES, high)
        choices = np.argpartition(-near, width - 1, axis=1)[:, :width]
        size = np.take_along_axis(near, choices, 1)
        order = np.lexsort((choices, -size), axis=1)
        choices, size = np.take_along_axis(choices, order, 1), np.take_along_axis(size, order, 1)
        chosen = _diverse(rows, np.arange(low, high), np.where(np.isfinite(size), choices, -1), size, LINKS)
        sources.append(np.repeat(np.arange(low, high), chosen.shape[1])[chosen.ravel() >= 0])
        targets.append(chosen.ravel()[chosen.ravel() >= 0])
    a, b = np.concatenate(sources), np.concatenate(targets)
    a, b = np.r_[a, b], np.r_[b, a]
    size = np.einsum("ij,ij->i", rows[a], rows[b])
    order = np.lexsort((b, -size, a))
    a, b, size = a[order], b[order], size[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    kept = place < 2 * CHOICES
    choices = np.full((n, 2 * CHOICES), -1)
    near = np.full(choices.shape, -np.inf)
    choices[a[kept], place[kept]], near[a[kept], place[kept]] = b[kept], size[kept]
    links = np.full((n, keep), -1, np.int32)
    for low in range(0, n, 256):
        part = slice(low, low + 256)
        used = max(1, int((choices[part] >= 0).sum(axis=1).max()))
        found = _diverse(rows, np.arange(n)[part], choices[part, :used], near[part, :used], keep)
        links[part, : found.shape[1]] = found
    return links


class Graph:
    """Layers of flat neighbour arrays over unit vectors; layer k holds the first ``len(layers[k])`` of them."""

    def __init__(self, rows: np.ndarray, layers: list[np.ndarray]):
        self.rows, self.layers = rows, layers

    @classmethod
    def build(cls, rows: np.ndarray) -> Graph:
        """Insert ``rows`` in their order, which must not depend on their content."""
        layers, held = [], len(rows)
        while held > 1 or not layers:
            layers.append(build_layer(rows[:held], 2 * LINKS if not layers else LINKS))
            held //= LINKS
        return cls(rows, layers)

    def search(self, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """For each query up to ``beam`` near vectors (-1: none), best first."""
        best = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(self.layers):
            best = self._walk(layer, queries, best, beam if layer is self.layers[0] else 4)
        return best

    def _walk(self, layer: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
        every = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(layer) + 1), bool)  # the last column stands for "none"
        seen[:, -1] = True
        open_ = np.full((len(queries), beam), -1)
        open_[:, : start.shape[1]] = start[:, :beam]
        near = np.where(open_ >= 0, np.einsum("qd,qkd->qk", queries, self.rows[np.maximum(open_, 0)]), -np.inf)
        done = open_ < 0
        seen[every, open_] = True
        while not done.all():
            at = np.where(done, -np.inf, near).argmax(axis=1)[:, None]
            idle = np.take_along_axis(done, at, 1)
            np.put_along_axis(done, at, True, 1)
            found = np.where(idle, -1, layer[np.take_along_axis(open_, at, 1)[:, 0]])
            found = np.where(seen[every, found], -1, found)
            seen[every, found] = True
            size = np.where(found >= 0, np.einsum("qd,qkd->qk", queries, self.rows[np.maximum(found, 0)]), -np.inf)
            all_near = np.hstack([near, size])
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            near = np.take_along_axis(all_near, order, 1)
            open_ = np.take_along_axis(np.hstack([open_, found]), order, 1)
            done = np.take_along_axis(np.hstack([done, found < 0]), order, 1)
        return open_


def build_index(vectors: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row per shard: its ids, distinct vectors and neighbour arrays.

    ``vectors`` has (vec_id, vector) with comparable vectors of one width.
    """
    shards = max(1, math.ceil(vectors.count() / shard))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        raw = np.stack(group.vector.to_numpy())
        distinct, owner = np.unique(raw, axis=0, return_inverse=True)
        shuffled = np.random.default_rng(len(distinct)).permutation(len(distinct))
        distinct, owner = distinct[shuffled], np.argsort(shuffled)[owner.ravel()]
        order = np.argsort(owner, kind="stable")
        rows = unit_rows(pa.array(list(distinct), pa.list_(pa.float64())))[0]
        graph = Graph.build(rows)
        return pd.DataFrame(
            {
                "shard": [group.shard.iloc[0]],
                "ids": [group.vec_id.to_numpy()[order].astype(np.int64).tobytes()],
                "ends": [np.cumsum(np.bincount(owner, minlength=len(distinct))).astype(np.int64).tobytes()],
                "width": [rows.shape[1]],
                "vectors": [distinct.tobytes()],
                "layers": [[layer.tobytes() for layer in graph.layers]],
            }
        )

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    schema = "shard int, ids binary, ends binary, width int, vectors binary, layers array<binary>"
    return stored(dealt.groupBy("shard").applyInPandas(build, schema), "neighbour-index")


def search_index(index: DataFrame, queries: DataFrame, nearest: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest indexed rows of each query but its own.

    ``queries`` has (vec_id, vector).  Equal scores go to the smaller vec_id.
    """
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
    shards = index.agg(F.coalesce(F.max("shard"), F.lit(-1))).first()[0] + 1
    if not shards:
        return queries.limit(0).selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score")
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    shown = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pd.DataFrame, shown: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(shown):
            one = shown.iloc[0]
            raw = np.frombuffer(one.vectors).reshape(-1, one.width)
            ids, ends = np.frombuffer(one.ids, np.int64), np.frombuffer(one.ends, np.int64)
            rows = unit_rows(pa.array(list(raw), pa.list_(pa.float64())))[0]
            layers = [np.frombuffer(x, np.int32).reshape(-1, LINKS if k else 2 * LINKS) for k, x in enumerate(one.layers)]
            wanted = unit_rows(pa.array(asked.vector.tolist(), pa.list_(pa.float64())))[0]
            near = Graph(rows, layers).search(wanted)
            begins = np.r_[0, ends[:-1]]
            for query, own, points in zip(asked.vec_id.to_numpy(), wanted, near):
                points = points[points >= 0]
                scores = np.einsum("kd,d->k", rows[points], own)
                # Whatever ties with the last place stays, since the merge prefers smaller ids.
                enough = scores >= np.sort(scores)[-min(nearest + 1, len(scores))]
                for score, point in zip(scores[enough], points[enough]):
                    # Equal vectors tie, so the smallest ids of each are enough.
                    same = ids[begins[point] : min(ends[point], begins[point] + nearest + 1)]
                    found += [(query, other, score) for other in same if other != query]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = asked.groupBy("shard", "block").cogroup(shown.groupBy("shard", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(vectors: DataFrame, is_query: Column, nearest: int = 5) -> DataFrame:
    """Search all comparable rows of ``vectors`` (vec_id, embedding) for those that ``is_query`` selects.

    Vectors that are null, empty, zero or hold null or non-finite components take
    no part, nor do rows without an id.  A repeated ``vec_id`` counts once, with its smallest vector.  Vectors are
    compared with others of their width alone, in an index of their own.  With fewer than
    ``nearest`` candidates all are returned.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(comparable(F.col("vector")))
    usable = usable.where(F.col("vec_id").isNotNull())
    usable = stored(usable.groupBy("vec_id").agg(F.min("vector").alias("vector")), "comparable-vectors")
    widths = [r.width for r in usable.select(F.size("vector").alias("width")).distinct().collect()]
    found = None
    for width in widths or [0]:
        same = usable.where(F.size("vector") == width)
        part = search_index(build_index(same), same.where(is_query), nearest)
        found = part if found is None else found.unionByName(part)
    return found


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest rows of ``embeddings`` for every fiftieth vec_id."""
    return nearest_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
