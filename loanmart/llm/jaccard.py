"""Near-duplicate documents: an n-gram Jaccard join with Bayesian pruning.

1. Documents with the same words in the same order form one class; one row per
   class goes on, so a group of copies costs as much as one document.
2. Each class gets MinHash values of its word shingles.  Classes that agree on
   a whole band of values meet.
3. Classes that meet compare their values a few at a time, and a pair is dropped
   as soon as the posterior probability that its similarity reaches the
   threshold falls below a tolerance.  The pairs left join classes to clusters.
4. Within a cluster the pairs that survive the same pruning are verified on the
   complete shingle sets.  Tasks return counts and one link per class, never the pairs,
   so a large group of near copies gives as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm.batches import partner_pairs, portions, smallest_linked, spread_groups, stored, whole_groups
from loanmart.operators.graphs import connected_components

WORDS = 5
SIMILAR = 0.8
BANDS = 25
ROWS = 5
#: A pair is dropped when it is this unlikely to be similar enough.
TOLERANCE = 1e-5
#: MinHash values compared before each look at the posterior.
STEP = 25
#: Rows of one block of a large group; blocks of a group meet in pairs.
BLOCK = 1024
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of a batch, and the positions where the texts begin and end.

    Words are runs of letters, digits and underscores, in lower case.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}\p{N}_]+", " ")
    cut = pc.utf8_split_whitespace(pc.utf8_trim(plain, " "))
    words = cut.flatten().dictionary_encode()
    hashes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    offsets = cut.offsets.to_numpy().astype(np.int64)
    flat = hashes[words.indices.to_numpy()] if len(words) else np.empty(0, np.uint64)
    filled = flat != pd.util.hash_array(np.array([""], object), categorize=False)[0]
    upto = np.r_[0, np.cumsum(filled)]
    return flat[filled], upto[offsets - offsets[0]]


def shingles(hashes: np.ndarray, ends: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and where each text's runs begin and end.

    A text of fewer words has one shingle, all its words; a text without words has none.
    """
    lengths = np.diff(ends)
    counts = np.where(lengths == 0, 0, np.maximum(lengths - words + 1, 1))
    upto = np.r_[0, np.cumsum(counts)]
    begin = np.repeat(ends[:-1] - upto[:-1], counts) + np.arange(int(upto[-1]))
    stop = np.repeat(ends[1:], counts)
    mixed = np.full(len(begin), 7, np.uint64)
    for k in range(words):
        inside = begin + k < stop
        following = hashes[np.minimum(begin + k, max(len(hashes) - 1, 0))] if len(hashes) else hashes
        mixed = np.where(inside, (mixed ^ following) * MIX, mixed)
        mixed ^= mixed >> np.uint64(29)
    return mixed, upto


def signatures(found: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """MinHash values, one row per text that has shingles."""
    rng = np.random.default_rng(20)
    factors = rng.integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
    begins = upto[:-1][np.diff(upto) > 0]
    values = np.empty((len(begins), BANDS * ROWS), np.uint32)
    folded = (found ^ (found >> np.uint64(32))).astype(np.uint32)
    for k in range(BANDS * ROWS):
        mixed = (folded ^ shifts[k]) * factors[k]
        mixed ^= mixed >> np.uint32(15)
        values[:, k] = np.minimum.reduceat(mixed * np.uint32(0x2C1B3C6D), begins) if len(begins) else 0
    return values


def fewest_matches(similar: float = SIMILAR, tolerance: float = TOLERANCE) -> np.ndarray:
    """Per number of compared values, the fewest matches with which a pair stays.

    The similarity is uniform beforehand; one byte of each value is compared, so
    different shingles match once in 256.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    match = grid + (1 - grid) / 256
    fewest = np.zeros(BANDS * ROWS + 1, np.int64)
    for n in range(1, BANDS * ROWS + 1):
        m = np.arange(n + 1)[:, None]
        weight = m * np.log(match) + (n - m) * np.log1p(-match)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        likely = weight[:, grid >= similar].sum(axis=1) / weight.sum(axis=1)
        fewest[n] = np.argmax(likely >= tolerance)
    return fewest


def surviving(values: np.ndarray, left: np.ndarray, right: np.ndarray, fewest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that are not dropped while their MinHash bytes are compared step by step."""
    matches = np.zeros(len(left), np.int64)
    for begin in range(0, values.shape[1], STEP):
        stop = min(begin + STEP, values.shape[1])
        matches += (values[left, begin:stop] == values[right, begin:stop]).sum(axis=1)
        stay = matches >= fewest[stop]
        left, right, matches = left[stay], right[stay], matches[stay]
    return left, right


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes of sets of hashes."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[number] > 1
    owner, number = owner[shared], np.unique(number[shared], return_inverse=True)[1]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for begin in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        low, high = np.searchsorted(number, [begin, begin + width])
        dense = np.zeros((len(sets), width), np.float32)
        dense[owner[low:high], number[low:high] - begin] = 1
        counts += dense @ dense.T
    return counts


def _texts(docs: DataFrame, row: Column) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(row.alias("row"), F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _fingerprints(texts: DataFrame) -> DataFrame:
    """(row, doc_id, text_hash, node, n_words, bytes, bands): ``node`` is a hash of the text's words in order."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            hashes, ends = word_hashes(batch.column("text"))
            place = np.arange(len(hashes)) - np.repeat(ends[:-1], np.diff(ends))
            ordered = (hashes ^ (place.astype(np.uint64) * MIX)) * np.uint64(0xD6E8FEB86659FD93)
            sums = np.r_[np.uint64(0), np.cumsum(ordered ^ (ordered >> np.uint64(32)), dtype=np.uint64)]
            node = (sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)
            values = signatures(*shingles(hashes, ends))
            bands = values.reshape(len(values), BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64) * MIX, bands.shape[:2]).copy()
            for k in range(ROWS):
                keys = (keys ^ bands[:, :, k]) * MIX
                keys ^= keys >> np.uint64(32)
            full = np.diff(ends) > 0
            at = np.cumsum(full) - 1
            low = (values & 255).astype(np.uint8)
            keys = keys.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(node),
                    pa.array(np.diff(ends)),
                    pa.array([low[k].tobytes() if has else None for k, has in zip(at, full)], pa.binary()),
                    pa.array([keys[k] if has else None for k, has in zip(at, full)], pa.list_(pa.int64())),
                ],
                names=["row", "doc_id", "text_hash", "node", "n_words", "bytes", "bands"],
            )

    return texts.mapInArrow(compute, "row long, doc_id long, text_hash long, node long, n_words long, bytes binary, bands array<long>")


def _clusters(classes: DataFrame) -> DataFrame:
    """(node, component) of the classes that some likely pair joins."""
    meeting = classes.select("node", F.explode("bands").alias("bucket"))
    sizes = meeting.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    units = spread_groups(meeting, "bucket", sizes, BLOCK, "node").join(classes.select("node", "bytes"), "node")
    fewest = fewest_matches()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "unit"):
            unit, side, mixed, node = (table[c].to_numpy() for c in ("unit", "side", "mixed", "node"))
            values = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8).reshape(len(node), -1)
            kept = [surviving(values, left, right, fewest) for left, right in partner_pairs(unit, side, mixed)]
            if kept:
                left, right = (np.concatenate(x) for x in zip(*kept))
                root = smallest_linked(len(node), left, right)
                moved = root != np.arange(len(node))
                yield pa.RecordBatch.from_arrays([pa.array(node[root[moved]]), pa.array(node[moved])], names=["src", "dst"])

    dealt = units.select("unit", "side", "mixed", "node", "bytes").repartition("unit").sortWithinPartitions("unit", "side")
    return connected_components(dealt.mapInArrow(link, "src long, dst long"))


def _verified(members: DataFrame) -> DataFrame:
    """(node, root, links) per class and unit of work, from complete shingle sets.

    ``links`` counts the documents of other classes that are similar enough.
    """
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    units = spread_groups(members, "component", sizes, BLOCK // 2, "node")
    fewest = fewest_matches()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "unit"):
            unit, side, mixed, node, copies = (table[c].to_numpy() for c in ("unit", "side", "mixed", "node", "copies"))
            values = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8).reshape(len(node), -1)
            blobs = table["shingles"]
            starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
            for low, high in zip(starts, np.r_[starts[1:], len(unit)]):
                likely = [
                    surviving(values[low:high], left, right, fewest)
                    for left, right in partner_pairs(unit[low:high], side[low:high], mixed[low:high])
                ]
                if not likely:
                    continue
                left, right = (np.concatenate(x) for x in zip(*likely))
                if not len(left):
                    continue
                sets = [np.frombuffer(blobs[int(k)].as_py(), np.uint64) for k in range(low, high)]
                size = np.array(list(map(len, sets)))
                common = common_counts(sets)[left, right]
                linked = common >= SIMILAR * (size[left] + size[right] - common) - 1e-6
                left, right = left[linked], right[linked]
                own = copies[low:high]
                links = np.bincount(left, own[right], high - low) + np.bincount(right, own[left], high - low)
                root = smallest_linked(high - low, left, right)
                names = node[low:high]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(names[root]), pa.array(links.astype(np.int64))], names=["node", "root", "links"]
                )

    dealt = units.select("unit", "side", "mixed", "node", "copies", "bytes", "shingles").repartition("unit")
    return dealt.sortWithinPartitions("unit", "side").mapInArrow(verify, "node long, root long, links long")


def _with_shingles(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Add each class's distinct shingles, read from the text of its first document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found, upto = shingles(*word_hashes(batch.column("text")))
            sets = [np.unique(found[a:b]).tobytes() for a, b in zip(upto[:-1], upto[1:])]
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sets, pa.binary())], names=[*kept, "shingles"])

    heads = members.withColumnsRenamed({"doc_id": "head_id", "text_hash": "head_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("text_hash") == F.col("head_hash"))
    joined = texts.join(heads, same).select("component", "node", "copies", "bytes", "text").dropDuplicates(["node"])
    return joined.mapInArrow(compute, "component long, node long, copies long, bytes binary, shingles binary")


def _compared(texts: DataFrame) -> DataFrame:
    """(row, doc_id, class_id, n_links, kept) for every row of ``texts``; see ``similar_documents``."""
    rows = stored(_fingerprints(texts), "fingerprints")
    # Nulls sort first; a row without a doc_id leads only where no row has one.
    unnamed = F.col("doc_id").isNull().alias("unnamed")
    classes = stored(
        rows.where("n_words > 0")
        .groupBy("node")
        .agg(F.min(F.struct(unnamed, "doc_id", "row", "text_hash")).alias("head"), F.count(F.lit(1)).alias("copies"), F.first("bytes").alias("bytes"), F.first("bands").alias("bands"))
        .select("node", "head.doc_id", "head.row", "head.text_hash", "copies", "bytes", "bands"),
        "classes",
    )
    members = _clusters(classes).join(classes.drop("row", "bands"), "node")
    checked = stored(_verified(_with_shingles(texts, members)), "links")
    reached = connected_components(checked.where("root != node").select(F.col("root").alias("src"), F.col("node").alias("dst")))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = (
        classes.select("node", "doc_id", "row", "copies")
        .join(reached, "node", "left")
        .join(links, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    heads = grouped.groupBy("component").agg(F.min(F.struct(unnamed, "doc_id", "row")).alias("first"))
    found = grouped.join(heads, "component").select(
        "node",
        F.col("first.doc_id").alias("class_id"),
        F.col("first.row").alias("first_row"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
    )
    worded = rows.select("row", "doc_id", F.when(F.col("n_words") > 0, F.col("node")).alias("node"))
    return worded.join(found, "node", "left").select(
        "row",
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("first_row") == F.col("row"), F.lit(True)).alias("kept"),
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links, kept) for every row of ``docs``.

    Two documents are linked when their sets of five-word shingles have a
    Jaccard similarity of at least 0.8.  ``class_id`` is the smallest doc_id that
    links reach, ``n_links`` the number of other rows linked directly, and
    ``kept`` marks one row of each class, one with the smallest doc_id.  A text
    without words (null, empty, signs only) links with nothing.  Repeated rows
    are copies of each other.  Rows without a doc_id are compared like all
    others; ``class_id`` is null only where no row of the class has one.
    """
    return _compared(_texts(docs, F.monotonically_increasing_id())).drop("row")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``similar_documents`` keeps, whatever doc_ids they share with others."""
    # Numbers given while a table is read can differ from one reading to the next, so they are stored with it.
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    dropped = _compared(_texts(numbered.select("row", "doc.doc_id", "doc.text"), F.col("row"))).where(~F.col("kept")).select("row")
    return numbered.join(dropped, "row", "left_anti").select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the whole ``documents`` table with itself on Jaccard similarity of five-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
