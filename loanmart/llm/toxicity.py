"""Toxicity scores: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A document's features say which hashed character n-grams it holds.  Each is
scaled by the log ratio of its smoothed document frequencies among toxic and
other documents, and a logistic regression learns how far to trust each ratio.
Spark counts the frequencies and fits the regression; scoring looks n-grams up
in a small broadcast table.

Two things keep the scores of new documents as clear as those of learned ones.
A document's own label doesn't count in the ratios that the regression learns
it by.  And both classes weigh alike, so that a score of one half means a text
that would be as typical of toxic documents as of others, however rare those are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanmart.llm.batches import learning_rows, portions, stored
from loanmart.llm.chargrams import hashed_ngrams, stretches

SIZES = (4, 5)
BITS = 20
#: Most labelled documents to learn from (about; they are chosen by a hash of their id).
LEARN_FROM = 20_000
#: N-grams that tell the classes apart best; only they become features.  All of them together fit
#: the learned documents too closely: in cross-validation they found fewer toxic documents.
FEATURES = 2048
SMOOTHING = 1.0
PENALTY = 0.001
TOXIC = 0.7
EXAMPLES = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("weight", T.DoubleType()), T.StructField("features", VectorUDT())])


def held_features(texts: list[str | None], feature_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text index, feature) pairs of a batch; ``feature_of`` maps buckets to features, or to -1."""
    rows, features = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for owners, parts in stretches(texts, max(SIZES) - 1):
        ends, grams = hashed_ngrams(parts, SIZES, BITS)
        for buckets in grams:
            found = feature_of[buckets]
            at = np.flatnonzero(found >= 0)
            rows.append(np.array(owners, np.int64)[np.searchsorted(ends, at, "right")])
            features.append(found[at].astype(np.int64))
    width = int(feature_of.max(initial=0)) + 1
    both = np.unique(np.concatenate(rows) * width + np.concatenate(features))
    return both // width, both % width


class ToxicityModel:
    """Feature number per n-gram bucket (-1: none), weight per feature, intercept; a few MB at most."""

    def __init__(self, feature_of: np.ndarray, weights: np.ndarray, intercept: float):
        self.feature_of, self.weights, self.intercept = feature_of, weights, intercept

    def scores(self, texts: list[str | None]) -> np.ndarray:
        rows, features = held_features(texts, self.feature_of)
        sums = np.bincount(rows, self.weights[features], minlength=len(texts)) if len(rows) else np.zeros(len(texts))
        return 1 / (1 + np.exp(-(sums + self.intercept)))


def _document_frequencies(labelled: DataFrame) -> pd.DataFrame:
    """(bucket, toxic, clean): documents of each class that hold each n-gram; at most 2 ** BITS rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.arange((1 << BITS) + 1, dtype=np.int32)
        every[-1] = -1
        totals = np.zeros((2, 1 << BITS), np.int64)
        for batch in portions(batches, 200):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            rows, buckets = held_features(batch.column("text").to_pylist(), every)
            for label in (0, 1):
                totals[label] += np.bincount(buckets[toxic[rows] == label], minlength=1 << BITS)
        full = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(totals[1][full]), pa.array(totals[0][full])], names=["bucket", "toxic", "clean"])

    counted = labelled.mapInArrow(count, "bucket long, toxic long, clean long").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return counted.where(F.col("toxic") + F.col("clean") > 2).toPandas()


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: int = LEARN_FROM) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with ``toxic`` 0 or 1.

    Null labels don't count and a doc_id that carries both labels is toxic.  With
    no labels, or labels of one class only, every score is the smoothed share of
    toxic labels.
    """
    marks = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    clean, toxic = marks.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    prior = (toxic + 0.5) / (clean + toxic + 1)
    nothing = ToxicityModel(np.full((1 << BITS) + 1, -1, np.int16), np.zeros(1), float(np.log(prior / (1 - prior))))
    if not clean or not toxic:
        return nothing
    parts = 1_000_000
    kept = min(parts, parts * learn_from // (clean + toxic))
    # At most about ``learn_from`` rows of two numbers: small enough to broadcast at any input size.
    chosen = F.broadcast(marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < kept))
    labelled = stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").repartition(8), "labelled")

    seen = _document_frequencies(labelled)
    clean, toxic = labelled.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    if not clean or not toxic or not len(seen):
        return nothing
    p, q = (seen.toxic + SMOOTHING) / (toxic + 2 * SMOOTHING), (seen.clean + SMOOTHING) / (clean + 2 * SMOOTHING)
    ratio = np.log(p / q).to_numpy()
    gain = (np.abs(p - q) * np.abs(ratio)).to_numpy()
    best = np.lexsort((seen.bucket, -gain))[:FEATURES]
    feature_of = np.full((1 << BITS) + 1, -1, np.int16)
    feature_of[seen.bucket.to_numpy()[best]] = np.arange(len(best))
    ratio, held_by = ratio[best], seen[["clean", "toxic"]].to_numpy()[best]
    even = np.log((toxic + 2 * SMOOTHING) / (clean + 2 * SMOOTHING))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            label = batch.column("toxic").to_numpy(zero_copy_only=False)
            rows, features = held_features(batch.column("text").to_pylist(), feature_of)
            others = held_by[features]
            others[np.arange(len(rows)), label[rows]] -= 1
            values = np.log((others[:, 1] + SMOOTHING) / (others[:, 0] + SMOOTHING)) - even
            offsets = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
            sparse = {
                "type": pa.array(np.zeros(batch.num_rows, np.int8)),
                "size": pa.array(np.full(batch.num_rows, len(ratio), np.int32)),
                "indices": pa.ListArray.from_arrays(offsets, pa.array(features, pa.int32())),
                "values": pa.ListArray.from_arrays(offsets, pa.array(values)),
            }
            vectors = pa.StructArray.from_arrays(list(sparse.values()), list(sparse))
            weight = np.where(label == 1, clean / toxic, 1.0)
            yield pa.RecordBatch.from_arrays([pa.array(label.astype(float)), pa.array(weight), vectors], names=EXAMPLES.names)

    rows = stored(labelled.mapInArrow(examples, EXAMPLES), "examples")
    fitted = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=60, weightCol="weight").fit(rows)
    return ToxicityModel(feature_of, fitted.coefficients.toArray() * ratio, float(fitted.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``docs``; null and empty texts get the score of a text without features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.tolist()))

    # Declared non-deterministic so that a filter on the score doesn't compute it again.
    return docs.withColumn("toxicity", score.asNondeterministic()(F.col("text").cast("string")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the labels of two thirds of the ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(learning_rows(F.col("doc_id"))))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        (~learning_rows(F.col("doc_id"))).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
    )
