"""From raw documents to training tokens, one stored stage after another.

Each stage takes (spark, docs, source_dir), docs being what the stage before
it kept, and returns what it keeps in turn. Every stage but the last returns
the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, language, mixing, near_duplicates, token_files
from salesmart.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are in no recognisable language.

    Without labelled documents to learn from, these are the texts without a letter.
    """
    model = language.train(language.training_texts(docs))
    if model is None:
        return docs.where(language.has_letter(F.col("text")))
    found = language.identify_languages(docs, model, docs.columns)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def benchmark_removed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    return mixing.copied(docs)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the token files; one row for each document in them."""
    return token_files.tokens_of(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", near_duplicates_removed),
    ("benchmark", benchmark_removed),
    ("mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
