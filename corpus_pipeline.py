"""Prepare a document table for language-model training.

Low-quality and toxic documents go, one of each group of near-duplicates stays,
documents that repeat benchmark text go, and the rest is packed into training
sequences.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailscope.llm.decontamination import drop_contaminated
from retailscope.llm.near_duplicates import keep_one_of_each
from retailscope.llm.packing import pack_documents
from retailscope.llm.quality import drop_low_quality
from retailscope.llm.queries import read
from retailscope.llm.store import written
from retailscope.llm.toxicity import drop_toxic


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read(spark, sf_dir, "labels"))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic sentences."""
    return drop_toxic(docs, read(spark, sf_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return keep_one_of_each(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near-duplicates", keep_distinct),
    ("benchmark-text", keep_unseen),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
