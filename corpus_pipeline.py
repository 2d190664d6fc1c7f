"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  All but the last return the columns they got; the last returns the
place of every piece of every document in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenfleet.llm import language, mixing, near_duplicates, packing, secrets
from tokenfleet.tables import read_table, rewritten


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no language of the corpus."""
    return language.keep_known_languages(docs, language.train_languages(docs.select("text", "lang")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask the secrets in every text and count its characters anew."""
    return secrets.redact_secrets(docs, secrets.train_forest()).withColumn("n_chars", F.length("text").cast("bigint"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the source weights ask for."""
    return mixing.apply_mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("language identification", known_languages), ("near duplicates", without_near_duplicates), ("secrets", without_secrets),
          ("source mix", mixed_sources), ("packing", packed_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's result is a Parquet table that the next one reads."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = rewritten(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
