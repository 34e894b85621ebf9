"""The prefix tree of conversations: what is shared, and what sharing saves.

Serving and training on many conversations repeats their common openings.  The
tree has one node for each distinct sequence of first turns; a node says how
many conversations start with it and how many words its subtree need not
process again.

Conversations are sorted by the digests of their turns, so that every subtree
is a run of neighbours, and cut into pieces.  A task builds the nodes of one
piece.  Those on the paths at its two ends may continue in other pieces; the
rest is complete.  The two paths go on to the next round with what hangs on
them, until few enough are left for one task.  A common opening or thousands of
equal conversations thus spread over many tasks.

Sums over subtrees come from a centroid decomposition of the parent edges, which takes
as many steps as the logarithm of the largest tree, however deep it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm.batches import stored

#: Turns that a task works on at once, and the fewest paths in a piece, so that each round leaves fewer.
PIECE_TURNS, PIECE_PATHS = 1 << 18, 16
#: Paths that the last round joins in one task.
LAST_PATHS = 4096
#: Conversation ids that are joined to one text before hashing.
ID_BLOCK = 1024
NOBODY = np.iinfo(np.int64).max
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PATH = "path binary, words array<long>, owner array<long>, ends array<string>, " + ", ".join(f"{c}_on array<long>" for c in SUMS)
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node binary, parent binary"
)
NOTHING_SHA256 = hashlib.sha256(b"").hexdigest()


def conversation_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) per conversation; each turn as (turn, digest, words), in order.

    Turns stand in the order of ``turn``, nulls first, equal ones in the order of their
    digests.  Null roles and texts are empty, repeated rows are repeated turns, and rows
    without a ``conv_id`` belong to no conversation.  Only digests are gathered, 16 bytes
    and a number for each turn, so conversations of millions of turns fit a task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    known = turns.where(F.col("conv_id").isNotNull())
    return known.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per node of the prefix tree of ``conversations`` (see ``conversation_turns``).

    ``conv_id`` is the smallest conversation that starts with the node's turns, and with
    ``depth`` its key; ``ends_sha256`` digests the ids of those that end there.  Conversations
    without turns end at the root.  Without conversations there are no nodes.
    """
    digests = F.array_join(F.transform("turns", lambda t: t["digest"]), "")
    same = conversations.groupBy(
        F.unhex(F.concat(F.lit("0" * 32), digests)).alias("path"), F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    ).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids"),
        F.first(F.transform("turns", lambda t: t["words"].cast("long"))).alias("words"),
    )
    ended = same.select("path", "block", "words", F.element_at("ids", 1).alias("first"), F.size("ids").alias("n"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    built = ended.repartitionByRange(parts, "path").sortWithinPartitions("path", "block").mapInArrow(_first_round, f"{NODE}, {PATH}")
    rounds = []
    while True:
        built = stored(built, "prefix-tree")
        rounds.append(built.where(F.col("depth").isNotNull()))
        paths = built.where(F.col("path").isNotNull()).select([c.split()[0] for c in PATH.split(", ")])
        left = paths.count()
        if not left:
            break
        dealt = paths.coalesce(1) if left <= LAST_PATHS else paths.repartitionByRange(-(-left // LAST_PATHS), "path")
        built = dealt.sortWithinPartitions("path").mapInArrow(_last_round if left <= LAST_PATHS else _next_round, f"{NODE}, {PATH}")

    nodes = rounds[0]
    for later in rounds[1:]:
        nodes = nodes.unionByName(later)
    # Nodes at the edge of a piece learn their smallest conversation late; their children wait for it.
    late = (later.select(F.col("node").alias("parent"), F.col("conv_id").alias("found")) for later in rounds[1:])
    owners = next(late, None)
    for more in late:
        owners = owners.unionByName(more)
    done = nodes.where(F.col("parent").isNull())
    if owners is not None:
        waiting = nodes.where(F.col("parent").isNotNull()).join(owners, "parent")
        done = done.unionByName(waiting.withColumn("parent_conv_id", F.col("found")).select(nodes.columns))
    return done.drop("node", "parent")


def _first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _rounds(_distinct(batches), keep_keys=False)


def _next_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
    yield from _rounds(rows, keep_keys=True)


def _last_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    if rows:
        yield from build(rows, keep_keys=True, last=True).to_batches()


def _distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """One path per distinct conversation; the ids of equal ones arrive in order, in blocks."""
    path = None
    for batch in batches:
        for row in batch.to_pylist():
            if row["path"] != path:
                if path is not None:
                    yield _path(path, words, first, n, ids.hexdigest())
                path, words, first, n = row["path"], row["words"], row["first"], row["n"]
                ids = hashlib.sha256(row["ids"].encode())
            else:
                n += row["n"]
                ids.update(b"," + row["ids"].encode())
    if path is not None:
        yield _path(path, words, first, n, ids.hexdigest())


def _path(path: bytes, words: list[int], first: int, n: int, ends: str) -> tuple:
    none = [0] * (len(words) + 1)
    return path, [0, *words], [first] * len(none), [None] * len(words) + [ends], [n] * len(none), none, none, none


def _rounds(rows: Iterable[tuple], keep_keys: bool) -> Iterator[pa.RecordBatch]:
    piece, turns = [], 0
    for row in rows:
        piece.append(row)
        turns += len(row[1])
        if turns >= PIECE_TURNS and len(piece) >= PIECE_PATHS:
            yield from build(piece, keep_keys).to_batches()
            piece, turns = [], 0
    if piece:
        yield from build(piece, keep_keys).to_batches()


def _keys(path: bytes) -> list[bytes]:
    """A key for each node on a path."""
    so_far, keys = hashlib.blake2b(digest_size=16), []
    for at in range(0, len(path), 16):
        so_far.update(path[at : at + 16])
        keys.append(so_far.digest())
    return keys


def build(rows: list[tuple], keep_keys: bool, last: bool = False) -> pa.Table:
    """The complete nodes of a sorted piece of paths, and the paths at its ends.

    A row holds what PATH lists.  Nodes are numbered as a walk through the tree
    meets them, so that the subtree of a node is the run [node, end).
    """
    lengths = np.array([len(row[1]) for row in rows])
    starts = np.cumsum(lengths) - lengths
    row_of = np.repeat(np.arange(len(rows)), lengths)
    depth = np.arange(len(row_of)) - starts[row_of]
    turn = np.frombuffer(b"".join(row[0] for row in rows), np.uint64).reshape(-1, 2)
    words, owner = (np.concatenate([row[c] for row in rows]).astype(np.int64) for c in (1, 2))
    carried = np.stack([np.concatenate([row[c] for row in rows]).astype(np.int64) for c in range(4, 8)], 1)
    ends = pa.array([x for row in rows for x in row[3]], pa.string())

    # A turn begins a node where its path leaves that of the row before.
    before = np.where((row_of > 0) & (depth < lengths[row_of - 1]), starts[row_of - 1] + depth, -1)
    leaves = (before < 0) | (turn != turn[before]).any(1)
    shared = np.minimum.reduceat(np.where(leaves, depth, NOBODY), starts)
    new = depth >= shared[row_of]
    number = np.cumsum(new) - 1
    by_depth = np.argsort(depth, kind="stable")
    run = np.flatnonzero(new[by_depth])
    ids = number[by_depth[run]]
    node_of = np.empty(len(row_of), np.int64)
    node_of[by_depth] = np.repeat(ids, np.diff(np.r_[run, len(row_of)]))

    def merged(values: np.ndarray, how: np.ufunc) -> np.ndarray:
        out = np.empty((len(ids), *values.shape[1:]), np.int64)
        out[ids] = how.reduceat(values[by_depth], run)
        return out

    n, children, below, saved = merged(carried, np.add).T
    owner = merged(owner, np.minimum)
    end = np.cumsum(new)[(starts + lengths - 1)[merged(row_of, np.maximum)]]
    at_end = merged(np.where(ends.is_valid().to_numpy(zero_copy_only=False), np.arange(len(row_of)), -1), np.maximum)
    first_at = np.flatnonzero(new)
    parent = np.where(depth[first_at] > 0, node_of[first_at - 1], -1)
    words, depth_of = words[first_at], depth[first_at]

    edges = [] if last else sorted({0, len(rows) - 1})
    on_path = [node_of[starts[r] : starts[r] + lengths[r]] for r in edges]
    open_ = np.zeros(len(ids), bool)
    for path in on_path:
        open_[path] = True
    closed = np.flatnonzero(~open_)
    inner = parent[closed]
    np.add.at(children, inner[inner >= 0], 1)
    place = np.cumsum(~open_) - 1
    within = np.where((inner >= 0) & ~open_[inner], place[inner], -1)
    own = np.stack([below[closed] + (children[closed] == 0), saved[closed] + (n[closed] - 1) * words[closed]], 1)
    sums = subtree_sums(within, end[closed] - closed, own)
    tops = np.flatnonzero((within < 0) & (inner >= 0))
    np.add.at(below, inner[tops], sums[tops, 0])
    np.add.at(saved, inner[tops], sums[tops, 1])

    keys = np.full(len(ids) + 1, None, object)
    for r in range(len(rows)) if keep_keys else edges:
        keys[node_of[starts[r] : starts[r] + lengths[r]]] = _keys(rows[r][0])
    waits = (within < 0) & (inner >= 0)
    at = at_end[closed]
    nodes = pa.table({
        "conv_id": owner[closed],
        "depth": depth_of[closed],
        "parent_conv_id": pa.array(owner[inner], mask=within < 0),
        "n_convs": n[closed],
        "n_children": children[closed],
        "n_leaves": sums[:, 0],
        "saved_tokens": sums[:, 1],
        "ends_sha256": ends.take(pa.array(at, mask=at < 0)).fill_null(NOTHING_SHA256),
        "node": pa.array(keys[closed] if keep_keys else [None] * len(closed), pa.binary()),
        "parent": pa.array(np.where(waits, keys[inner], None), pa.binary()),
    })
    # What both paths share goes with the last one.
    paths = {c.split()[0]: [] for c in PATH.split(", ")}
    for r, path in zip(edges, on_path):
        here = np.ones(len(path), bool) if r == edges[-1] else ~np.isin(path, on_path[-1])
        paths["path"].append(rows[r][0])
        paths["words"].append(words[path])
        paths["owner"].append(np.where(here, owner[path], NOBODY))
        paths["ends"].append(ends.take(pa.array(at_end[path], mask=~here | (at_end[path] < 0))).to_pylist())
        for name, values in zip(SUMS, (n, children, below, saved)):
            paths[f"{name}_on"].append(np.where(here, values[path], 0))
    kinds = {"path": pa.binary(), "ends": pa.list_(pa.string())}
    onward = pa.table({name: pa.array(values, kinds.get(name, pa.list_(pa.int64()))) for name, values in paths.items()})
    return pa.concat_tables([nodes, onward], promote_options="default").combine_chunks()


def subtree_sums(parent: np.ndarray, size: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each node of a forest the sum of ``values`` over its subtree, by centroid decomposition.

    Nodes are numbered so that the subtree of node i is i to i + size[i] - 1;
    ``parent`` is -1 for the tops.  Each step finds the centroid of every component: the
    deepest node with more than half of it below.  The total below the centroid is added to
    all nodes from there to the top.  Then the component is split around the
    centroid, and no part is larger than half of it.
    """
    out = np.zeros_like(values)
    end = np.arange(len(parent)) + size
    size = size.copy()
    node = np.arange(len(parent))
    top = node.copy()
    is_top = parent < 0
    if len(node):
        top = np.flatnonzero(is_top)[np.cumsum(is_top) - 1]
    while len(node):
        begins = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
        counts = np.diff(np.r_[begins, len(node)])
        path = 2 * size[node] > size[top]
        centroid = np.repeat(np.maximum.reduceat(np.where(path, node, -1), begins), counts)
        below = (node >= centroid) & (node < end[centroid])
        total = np.add.reduceat(np.where(below[:, None], values[node], 0), begins)
        out[node[path]] += np.repeat(total, counts, axis=0)[path]
        above = path & (node != centroid)
        size[node[above]] -= size[centroid[above]]
        # Below the centroid each of its children is the top of a new component.
        child = below & (parent[node] == centroid)
        latest = np.maximum.accumulate(np.where(child, np.arange(len(node)), 0))
        top = np.where(below, node[latest], top)
        rest = node != centroid
        node, top = node[rest], top[rest]
        order = np.lexsort((node, top))
        node, top = node[order], top[order]
    return out
