"""Rearrange documents so that a model learns to fill in their middles.

A document is cut at two places into prefix, middle and suffix, and written with
the middle last: suffix first (``spm``) or prefix first (``psm``).  Some
documents stay as they are (``plain``).  Cuts fall between words, never inside
one; which documents change, and where they are cut, follows from a hash of
seed and id, so a second run gives the same output in any partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm.batches import portions

#: A word with the white space before it, or white space that ends the text.
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
#: One match over the whole text keeps where each of its units ends; it never needs to backtrack.
UNITS = regex.compile(rf"((?>{UNIT}))*+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def rearrange(text: str, first: int, second: int) -> tuple[int, int, int]:
    """Units of ``text``, and the two places where it is cut: after ``first`` and ``second`` units, modulo their number plus one."""
    ends = UNITS.fullmatch(text).ends(1)
    low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    return len(ends), ends[low - 1] if low else 0, ends[high - 1] if high else 0


def fill_in_middles(docs: DataFrame, seed: int = 42, changed: int = 50, suffix_first: int = 80) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row of ``docs``.

    ``changed`` percent of the documents are rearranged, and ``suffix_first`` percent of
    these begin with the suffix.  ``n`` counts units; the lengths count code points and are
    null for plain documents.  A null text is empty.  Empty texts, and those that hold one
    of the three marks, stay plain.  Repeated rows give repeated results, a null id
    counts as an empty one, and other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substr(digest, F.lit(8 * k + 1), F.lit(8)), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        for batch in portions(batches):
            rows = []
            for text, h1, h2, h3, h4 in zip(*(column.to_pylist() for column in batch.columns[1:])):
                n, a, b = rearrange(text, h1, h2)
                if not text or h3 % 100 >= changed or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((n, "plain", None, None, text))
                elif h4 % 100 < suffix_first:
                    rows.append((n, "spm", a, b - a, f"{SUFFIX}{text[b:]}{PREFIX}{text[:a]}{MIDDLE}{text[a:b]}"))
                else:
                    rows.append((n, "psm", a, b - a, f"{PREFIX}{text[:a]}{SUFFIX}{text[b:]}{MIDDLE}{text[a:b]}"))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows), kinds)], names=names)

    chosen = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *draws)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(write, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text from which a rearranged document was made.

    No mark occurs in a rearranged text, and none can arise where parts meet, since
    only the first character of a mark is ``<`` and only the last ``>``.
    """
    head, middle = F.split_part(output, F.lit(MIDDLE), F.lit(1)), F.split_part(output, F.lit(MIDDLE), F.lit(2))

    def part(mark: str, until: str) -> Column:
        return F.split_part(F.split_part(head, F.lit(mark), F.lit(2)), F.lit(until), F.lit(1))

    whole = F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, PREFIX))
    return F.when(form == "plain", output).otherwise(whole)


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents; digests of each output and of the text restored from it."""
    done = fill_in_middles(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
