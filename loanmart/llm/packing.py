"""Pack documents into fixed training windows with a controlled mixture of sources.

Deficit round-robin over source queues: in every round each source earns a
quantum of tokens, its share of one window, and sends packets (pieces of
documents) from its queue as long as its credit covers them; what it could not
spend is carried on.  For queues that never run dry the round in which a packet
is sent depends only on the tokens queued up to its end,

    round = ceil(tokens up to the packet's end / quantum),

so the deficits that cross windows and partitions are plain prefix sums, and
no task has to replay the rounds before its own.  Packets in the order of
(round, source, queue) form one gapless stream, which is cut into windows;
only the last window can hold padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanmart.llm.batches import portions, stored, total_before
from loanmart.llm.wordpieces import encoder, word_tokenizer

WINDOW = 2048
#: Longest stretch of one document that a source sends at once.
PACKET = 512
DOCUMENT_END = 1


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(row, slice, doc_id, source, queued, doc_tokens, token_bytes, ids) for every row of ``docs``.

    ``ids`` ends with ``end_id``.  ``queued`` counts the tokens of the same source
    before the row in its ``slice`` (the task that read it); ``row`` is unique.
    A null text is empty, a null source is a source of its own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, part, row = encoder(tokenizer), TaskContext.get().partitionId(), 0
        queue: dict[str | None, int] = defaultdict(int)
        for batch in portions(batches):
            ids, ends = tool.encode(batch.column("text"))
            mark = np.array([end_id], tool.kind).tobytes()
            blobs = [ids[a:b].tobytes() + mark for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            lengths = (np.diff(ends) + 1).tolist()
            queued = []
            for source, length in zip(batch.column("source").to_pylist(), lengths):
                queued.append(queue[source])
                queue[source] += length
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + n) + (part << 40)),
                    pa.array(np.full(n, part)),
                    batch.column("doc_id"),
                    batch.column("source"),
                    pa.array(queued, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(np.full(n, tool.kind.itemsize)),
                    pa.array(blobs, pa.binary()),
                ],
                names=["row", "slice", "doc_id", "source", "queued", "doc_tokens", "token_bytes", "ids"],
            )
            row += n

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("source").cast("string")).mapInArrow(
        encode,
        "row long, slice long, doc_id long, source string, queued long, doc_tokens long, token_bytes long, ids binary",
    )


def _placed(tokens: DataFrame, window: int, packet: int, shares: Mapping[str | None, float] | None) -> DataFrame:
    """(row, start, length, position): where each packet begins in the common stream."""
    queues = tokens.groupBy(F.coalesce("source", F.lit("")).alias("queue"), F.col("source").isNull().alias("unnamed"), "slice").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    names = ["queue", "unnamed"]
    ahead = total_before(queues, "slice", "tokens", names)
    per_source = queues.groupBy(*names).agg(F.sum("tokens").alias("source_tokens"))
    if shares is None:
        total = per_source.agg(F.sum("source_tokens")).first()[0] or 0
        share = F.col("source_tokens") / F.lit(float(max(total, 1)))
    else:
        given = F.create_map(*[F.lit(x) for name, part in shares.items() if name is not None for x in (name, float(part))])
        unnamed = F.lit(float(shares.get(None, 0.0)))
        share = F.when(F.col("unnamed"), unnamed).otherwise(F.coalesce(given[F.col("queue")], F.lit(0.0)))
    # A source without a target share still has to be packed whole: it trickles in.
    quantum = per_source.select(*names, F.greatest(share * window, F.lit(1e-3)).alias("quantum"))

    light = tokens.select("row", "slice", F.coalesce("source", F.lit("")).alias("queue"), F.col("source").isNull().alias("unnamed"), "queued", "doc_tokens")
    cut = (
        light.join(ahead, [*names, "slice"])
        .join(quantum, names)
        .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(packet).cast("long"))))
        .withColumn("length", F.least(F.lit(packet).cast("long"), F.col("doc_tokens") - F.col("start")))
        .withColumn("sent", F.col("before") + F.col("queued") + F.col("start") + F.col("length"))
        .select(*names, "row", "start", "length", "sent", F.ceil(F.col("sent") / F.col("quantum")).cast("long").alias("round"))
    )
    rounds = total_before(cut.groupBy("round").agg(F.sum("length").alias("tokens")), "round", "tokens")
    turn = Window.partitionBy("round").orderBy("queue", "unnamed", "sent").rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.withColumn("inside", F.coalesce(F.sum("length").over(turn), F.lit(0)))
        .join(rounds, "round")
        .select("row", "start", "length", (F.col("before") + F.col("inside")).alias("position"))
    )


def pack(
    docs: DataFrame,
    tokenizer: str,
    window: int = WINDOW,
    packet: int = PACKET,
    end_id: int = DOCUMENT_END,
    shares: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Pieces of all documents with their place in the packed windows.

    Returns doc_id, source, start, length, doc_tokens, sequence_id, offset,
    token_bytes and ids (the piece's ids, little-endian unsigned of
    ``token_bytes`` bytes).  ``shares`` maps sources to target proportions; by
    default every window gets the proportions of the whole input, so that all
    queues end together.  When a source runs dry, the others fill its place.

    A null text is an empty document (its end id alone), null sources form one
    queue, repeated rows are packed as often as they occur, other columns are
    ignored, and an empty table gives no pieces.
    """
    tokens = stored(tokenized(docs, tokenizer, end_id), "tokens")
    first = F.floor(F.col("position") / window)
    last = F.floor((F.col("position") + F.col("length") - 1) / window)
    begin = F.greatest("position", F.col("sequence_id") * window)
    end = F.least(F.col("position") + F.col("length"), (F.col("sequence_id") + 1) * window)
    pieces = (
        _placed(tokens, window, packet, shares)
        .withColumn("sequence_id", F.explode(F.sequence(first, last)))
        .select(
            "row",
            "sequence_id",
            (begin - F.col("sequence_id") * window).alias("offset"),
            (F.col("start") + begin - F.col("position")).alias("start"),
            (end - begin).alias("length"),
        )
    )
    width = F.col("token_bytes")
    return tokens.select("row", "doc_id", "source", "doc_tokens", "token_bytes", "ids").join(pieces, "row").select(
        "doc_id",
        "source",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_bytes",
        F.substring("ids", (F.col("start") * width + 1).cast("int"), (F.col("length") * width).cast("int")).alias("ids"),
    )


def id_checksum(ids: bytes, width: int) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers, whatever width they are stored in."""
    return zlib.crc32(ids if width == 4 else np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table; one row per piece, with a checksum in place of its ids."""
    return checked_pieces(pack(spark.read.parquet(f"{data_dir}/documents.parquet"), word_tokenizer()))


def checked_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces with ``ids_crc32`` instead of their ids."""
    kept = ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2000):
            sums = [id_checksum(*x) for x in zip(batch.column("ids").to_pylist(), batch.column("token_bytes").to_pylist())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sums, pa.int64())], names=[*kept, "ids_crc32"])

    return pieces.mapInArrow(
        check,
        "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long",
    )
