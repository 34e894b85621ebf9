"""Format conversations for training, and read formatted conversations back.

The default format marks each turn with control strings that no text can
forge: a control string inside a role or a text gets a backslash after its first
character, and one more if it already has some, so that reading back restores
every character.  The loss mask covers exactly the assistants' texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm.templates import compile_template

BEGIN, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>"
TEMPLATE = (
    "{% for turn in turns %}<|turn|>{{ turn.role | escape }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)
#: Control strings of common chat formats, after their first character.
CONTROL = r"\|[^|<>\s]{1,40}\|>|/?s>|/?INST\]|</?SYS>>"
TO_ESCAPE = re.compile(rf"([<\[])(\\*)(?={CONTROL})")
TO_RESTORE = re.compile(rf"([<\[])\\(\\*)(?={CONTROL})")
TURN = re.compile(rf"{re.escape(BEGIN)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    return TO_ESCAPE.sub(r"\1\2\\", text)


def restore(text: str) -> str:
    return TO_RESTORE.sub(r"\1\2", text)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, formatted, loss_starts, loss_ends) per conversation of ``turns``.

    Turns stand in the order of ``turn``, nulls first; equal turns are ordered by
    role and text, and repeated rows are repeated turns.  Null roles and texts
    are empty.  Positions count code points.  A conversation becomes one text, so
    its turns meet in one task; other columns are ignored.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, {"escape": escape})
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                done = [write(turns=turns) for turns in part.column("turns").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("conv_id"),
                        pa.array([text for text, _ in done], pa.string()),
                        pa.array([[a for a, _ in spans] for _, spans in done], pa.list_(pa.int64())),
                        pa.array([[b for _, b in spans] for _, spans in done], pa.list_(pa.int64())),
                    ],
                    names=["conv_id", "formatted", "loss_starts", "loss_ends"],
                )

    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(render, "conv_id long, formatted string, loss_starts array<long>, loss_ends array<long>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in a text of the default format."""
    return [(restore(role), restore(text)) for role, text in TURN.findall(formatted)]


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and the text under the loss mask.

    ``turns_sha256`` covers role, newline, text, newline of each turn;
    ``loss_sha256`` the masked text with its escapes undone, nothing between.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                conv, text, starts, ends = (column[row].as_py() for column in batch.columns)
                turns = read_turns(text)
                learned = "".join(restore(text[a:b]) for a, b in zip(starts, ends))
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                digests = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (whole, learned)]
                rows.append((conv, len(turns), digests[0], len(learned), digests[1], len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(list(x)) for x in zip(*rows)], names=names)

    chosen = formatted.select("conv_id", "formatted", "loss_starts", "loss_ends")
    return chosen.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
