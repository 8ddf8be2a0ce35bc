"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a table; its result is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.language import UNKNOWN, fit_language_model, identify_language
from velocast.llm.mixing import mix_sources
from velocast.llm.near_duplicates import drop_near_duplicates
from velocast.llm.packing import pack_documents
from velocast.llm.storage import stored
from velocast.llm.toxicity import fit_toxicity, toxicity

TOXIC = 0.3
NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that probably hold a toxic sentence, as learned from the labels."""
    weights = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity(F.col("text"), weights)["score"] < TOXIC)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language; the languages are learned from the documents."""
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    return docs.where(identify_language(F.col("text"), model)["lang"] != UNKNOWN)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its word runs."""
    return drop_near_duplicates(docs, percent=NEAR_PERCENT)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that large sources weigh less and small ones more, and shuffle them."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents next to similar ones into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near-duplicates", keep_one_copy),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
