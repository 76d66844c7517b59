"""Prepare a text corpus for training: five stages from raw documents to token shards.

Every stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage before it
kept. ``sf_dir`` is the folder with the ``documents`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from libris.llm import decontamination, language_id, near_duplicates, source_mixing, token_shards
from libris.session import materialize, scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill in missing languages, learned from documents that name theirs; drop texts without letters."""
    return language_id.identified_documents(docs, language_id.train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-copies."""
    return near_duplicates.distinct_documents(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its share of words."""
    return source_mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards; return the place, length and checksum of every document in them."""
    path = scratch_path(spark, "corpus-tokens")
    token_shards.write_shards(docs, path)
    return token_shards.read_documents(spark, path)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("mixture", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Every result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
