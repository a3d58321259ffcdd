"""The corpus pipeline: five stages from raw documents to documents with their pieces.

Each stage works on all that its predecessor kept.  run() writes the result of every stage
to the shared folder of the cluster and reads it again, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import decontamination, language, near_copies, personal_data, pieces
from clickloom.llm.frames import saved
from clickloom.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.keep_identified(docs, language.learn_dictionaries(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data and credentials masked in their texts."""
    masked = personal_data.mask_personal_data(docs, personal_data.train_classifier(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with the pieces of their texts and the next best segmentations."""
    return pieces.encode(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
