"""Training corpus from raw documents: known languages, no near copies, sources mixed to weight, packed.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the
last keep the columns of ``docs``. :func:`run` stores every stage's result in the
shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from topup_analytics.llm.language import keep_known_languages
from topup_analytics.llm.mixing import mixed_documents
from topup_analytics.llm.near_duplicates import drop_near_duplicates
from topup_analytics.llm.packing import pack_documents
from topup_analytics.llm.storage import read_table, written


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every labelled language."""
    return keep_known_languages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source reaches its share of words."""
    return mixed_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in windows of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
