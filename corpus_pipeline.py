"""Cleaning of a document table and packing of what is left into training sequences.

Every stage takes all that the stage before it kept, and its decisions take effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerpoint.llm.near_duplicates import drop_near_duplicates
from ledgerpoint.llm.packing import pack_documents, tokenizer_ranks
from ledgerpoint.llm.quality import keep_accepted
from ledgerpoint.llm.secrets import redact_secrets
from ledgerpoint.llm.storage import saved
from ledgerpoint.llm.toxicity import drop_toxic
from ledgerpoint.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text the quality classifier accepts."""
    return keep_accepted(docs, read_table(spark, data_dir, "labels"))


def toxicity_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that share 80 % of their shingles."""
    return drop_near_duplicates(docs, similarity_percent=80)


def secrets_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced and ``n_chars`` counted anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents and their places in the training sequences."""
    return pack_documents(docs, tokenizer_ranks())


STAGES = [
    ("quality classifier", quality_stage),
    ("toxicity", toxicity_stage),
    ("near duplicates", near_duplicate_stage),
    ("secrets", secrets_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; what a stage returns is stored before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), "documents")
    return STAGES[-1][1](spark, docs, data_dir)
