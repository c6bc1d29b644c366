"""Turn raw documents into tokens for training, stage by stage.

Every stage takes the documents that the one before kept, and its result is
written to the cluster's shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import bpe, dedup, language, mixing, similarity
from wardflow.llm.common import read_table, staged


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.with_known_language(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return dedup.deduplicated(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return similarity.without_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin the sources to their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encoded(docs)


STAGES = [
    ("identify languages", keep_identified),
    ("drop exact copies", drop_copies),
    ("drop similar documents", drop_similar),
    ("mix sources", mix_sources),
    ("encode tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
