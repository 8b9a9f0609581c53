"""Bounded samples of labelled documents for fitting the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column | str, folds: int = FOLDS) -> Column:
    """True for the fold of documents that no classifier learns labels from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def sample_documents(documents: DataFrame, ids: DataFrame, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``max_rows`` documents named by ``ids(doc_id, label)``.

    The ids are taken in an order that a hash of them fixes, so the same tables
    give the same sample, and only that bounded list is sent to the scan.
    """
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def sample_texts(documents: DataFrame, ids: DataFrame, max_rows: int) -> list[tuple[str, int]]:
    """(text, label) of the sampled documents."""
    rows = sample_documents(documents, ids, max_rows).toPandas().sort_values("doc_id")
    return list(zip(rows["text"], rows["label"].astype(int)))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) outside the held-out fold; null labels are left out and
    of several labels for one document the largest counts."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
