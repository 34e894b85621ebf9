"""Turn the ``documents`` table into packed training windows.

Each stage takes (spark, docs, data_dir), works on all documents that the stage
before it kept, and returns a DataFrame; ``run`` writes each result as Parquet
and hands the stored table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm.batches import stored
from loanmart.llm.jaccard import without_near_copies
from loanmart.llm.language import UNKNOWN, fit_languages, identify_languages
from loanmart.llm.packing import pack
from loanmart.llm.toxicity import TOXIC, fit_toxicity, score_toxicity
from loanmart.llm.wordpieces import word_tokenizer

#: A document whose likeliest language is less certain than this has no main language.
SURE = 0.4


def _whole(docs: DataFrame) -> DataFrame:
    """Texts with their whole row beside them, whose columns no stage can overwrite."""
    return docs.select("text", F.struct(*docs.columns).alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, null and empty texts among them; fill in ``lang`` where it is missing."""
    found = identify_languages(_whole(docs), fit_languages(docs))
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= SURE))
    lang = F.coalesce(F.col("document.lang"), F.col("lang_pred"))
    return kept.select(F.col("document").withField("lang", lang).alias("document")).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier, trained on ``labels``, finds toxic; null and empty texts stay."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(_whole(docs), model).where(F.col("toxicity") < TOXIC).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return without_near_copies(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training windows; one row per piece, with its token ids."""
    return pack(docs, word_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
