"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of all learning documents per language, combining
counts in each task and again across tasks.  The log-probability matrix
(buckets x languages, a bounded size) is broadcast, and each batch of texts is
scored with numpy by summing the matrix rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm.batches import learning_rows
from loanmart.llm.chargrams import hashed_ngrams, stretches

SIZES = (1, 2, 3)
BITS = 15
#: Added to every n-gram count, so that an unseen n-gram doesn't exclude a language.
SMOOTHING = 0.5
#: N-grams of a text that count as independent evidence; the rest only sharpen the mean.
EVIDENCE = 50.0
UNKNOWN = "und"


class LanguageModel:
    """Languages and the log-probability of each n-gram bucket in them; fits a broadcast."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights

    def scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language per text and its posterior between 0 and 1."""
        sums = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts))
        for owners, parts in stretches(texts, max(SIZES) - 1):
            ends, grams = hashed_ngrams(parts, SIZES, BITS)
            begins = np.r_[0, ends[:-1]]
            for buckets in grams:
                for k in range(len(self.languages)):
                    np.add.at(sums[:, k], owners, np.add.reduceat(self.weights[k][buckets], begins, dtype=np.float64))
            np.add.at(counts, owners, (ends - begins) * len(SIZES))
        # N-grams overlap and repeat, so a long text's raw posterior would always be 0 or 1.
        sums *= np.minimum(1.0, EVIDENCE / np.maximum(counts, 1))[:, None]
        likely = np.exp(sums - sums.max(axis=1, keepdims=True))
        best = sums.argmax(axis=1)
        return best, likely.max(axis=1) / likely.sum(axis=1)


def fit_languages(docs: DataFrame) -> LanguageModel | None:
    """Learn from every row with a ``lang``; None when there is none.

    The driver receives one count per language and bucket, at most
    2 ** BITS per language however many documents there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            for owners, parts in stretches(texts, max(SIZES) - 1):
                ends, grams = hashed_ngrams(parts, SIZES, BITS)
                names = [languages[k] for k in owners]
                for name in set(names):
                    chosen = np.repeat([x == name for x in names], np.diff(np.r_[0, ends]))
                    total = totals.setdefault(name, np.zeros((1 << BITS) + 1, np.int64))
                    for buckets in grams:
                        total += np.bincount(buckets[chosen], minlength=len(total))
        for name, total in totals.items():
            full = np.flatnonzero(total[:-1])
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(full)), pa.array(full), pa.array(total[full])], names=["lang", "bucket", "n"])

    learning = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    found = learning.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    if not len(found):
        return None
    languages = sorted(found.lang.unique())
    counts = np.zeros((len(languages), 1 << BITS))
    counts[np.searchsorted(languages, found.lang), found.bucket] = found.n
    counts += SMOOTHING
    weights = np.log(counts / counts.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.hstack([weights, np.zeros((len(languages), 1))]).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to ``docs``.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when there was nothing to learn from.  Equal scores go to the
    language that comes first by name.  Other columns pass through.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(shared.value.languages, object)
        for texts in batches:
            best, score = shared.value.scores(texts.tolist())
            yield pd.DataFrame({"lang_pred": names[best], "lang_score": score})

    # Declared non-deterministic so that Spark scores each text once, not once per use of the result.
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", identify.asNondeterministic()(F.col("text")))
    return found.withColumns(
        {
            "lang_pred": F.when(lettered, F.col("_found.lang_pred")).otherwise(UNKNOWN),
            "lang_score": F.when(lettered, F.col("_found.lang_score")).otherwise(0.0),
        }
    ).drop("_found")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.where(learning_rows(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (~learning_rows(F.col("doc_id"))).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
