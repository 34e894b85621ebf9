"""Token files: ids bit-packed at the width the vocabulary needs, readable at random.

A token file is a folder of Parquet files.  Each row is one block of whole
documents in ascending ``doc_id`` order:

* ``shard``, ``block``: place of the block; shards follow each other by doc_id,
* ``block_start``: ids in the shard before the block,
* ``bits``: fixed width of an id, ceil(log2(vocabulary)),
* ``doc_ids``, ``ends``: the documents and where each ends, counted in ids,
* ``first_doc``, ``last_doc``: for skipping blocks by Parquet statistics,
* ``payload``: the ids, ``bits`` bits each, lowest bit first.

Id i begins at bit i * bits, so numpy unpacks any stretch without reading what
lies before it, and Spark's commit makes a lost executor's files appear whole
or not at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm.batches import portions, total_before
from loanmart.llm.wordpieces import encoder, word_tokenizer
from loanmart.sources.tables import work_dir

#: A block closes with the document that brings it to this many ids.
BLOCK_IDS = 1 << 16
DOCUMENT_END = 2
SCHEMA = (
    "shard int, block int, block_start long, n_ids long, bits int, first_doc long, last_doc long, "
    "doc_ids array<long>, ends array<long>, payload binary"
)


def packed_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a string of ``bits``-bit numbers, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(each.astype(np.uint8), bitorder="little").tobytes()


def unpacked_bits(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a payload, without touching the rest."""
    first = start * bits // 8
    part = payload[first : (stop * bits + 7) // 8] + bytes(8)
    words = np.ndarray((len(part) - 7,), "<u8", part, strides=(1,))
    at = np.arange(start, stop, dtype=np.int64) * bits - first * 8
    return ((words[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = DOCUMENT_END) -> None:
    """Encode every whole text and write the ids to ``path``.

    A null text is an empty document (its end id alone); a repeated doc_id keeps
    all its rows, in order of their texts; null doc_ids come first.  An empty
    table gives a file without blocks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, shard = encoder(tokenizer), TaskContext.get().partitionId()
        bits = max(1, int(max(tool.vocabulary - 1, end_id)).bit_length())
        number = before = held = 0
        docs_held: list[int | None] = []
        ids_held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            known = [x for x in docs_held if x is not None]
            row = {
                "shard": shard, "block": number, "block_start": before, "n_ids": held, "bits": bits,
                "first_doc": min(known, default=None), "last_doc": max(known, default=None), "doc_ids": docs_held,
                "ends": np.cumsum([len(x) for x in ids_held]).tolist(), "payload": packed_bits(np.concatenate(ids_held), bits),
            }
            return pa.RecordBatch.from_pylist([row], arrow_schema)

        for batch in portions(batches):
            ids, ends = tool.encode(batch.column("text"))
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                docs_held.append(doc)
                ids_held.append(np.append(ids[a:b], tool.kind.type(end_id)))
                held += b - a + 1
                if held >= BLOCK_IDS:
                    yield block()
                    number, before, held, docs_held, ids_held = number + 1, before + held, 0, [], []
        if docs_held:
            yield block()

    arrow_schema = pa.schema(
        [("shard", pa.int32()), ("block", pa.int32()), ("block_start", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32())]
        + [("first_doc", pa.int64()), ("last_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))]
        + [("payload", pa.binary())]
    )
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(blocks, SCHEMA).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document; ids are little-endian unsigned 32-bit numbers.

    ``start`` counts the ids of all documents before it in the whole file.
    """
    blocks = spark.read.schema(SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    placed = blocks.drop("n_ids", "first_doc", "last_doc").join(total_before(shards, "shard", "n_ids"), "shard")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch.column(name)[row].as_py() for name in ("block_start", "before", "bits", "doc_ids", "ends", "payload")}
                ids = unpacked_bits(x["payload"], x["bits"], 0, x["ends"][-1])
                starts = [0, *x["ends"][:-1]]
                base = x["before"] + x["block_start"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(x["doc_ids"], pa.int64()),
                        pa.array([base + a for a in starts], pa.int64()),
                        pa.array([b - a for a, b in zip(starts, x["ends"])], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, x["ends"])], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as a token file and read it back; a checksum stands for the ids."""
    path = work_dir(spark, "token-file")
    write_token_file(spark.read.parquet(f"{data_dir}/documents.parquet"), path, word_tokenizer())
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
