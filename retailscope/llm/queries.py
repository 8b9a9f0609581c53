"""The corpus jobs over the tables of a data folder: each reads whole tables and returns a result row set."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm import (
    class_ngrams,
    decontamination,
    html_text,
    licences,
    near_duplicates,
    nearest_neighbours,
    packing,
    piece_tokens,
    quality,
    token_alignment,
    toxicity,
    vector_codes,
    web_archive,
)
from retailscope.llm.store import written


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the toxic labels."""
    return toxicity.score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from trusted good documents and unlabelled ones."""
    return quality.score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and packed into training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"))


def benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten or more words of a benchmark item."""
    return decontamination.find_benchmark_text(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def licence_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan_licences(read(spark, data_dir, "documents"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read(spark, data_dir, "documents")).drop("text_key")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(read(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as a web-archive record, written to packages and read back."""
    return web_archive.archive_pages(read(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth vector."""
    return nearest_neighbours.nearest_neighbours(read(spark, data_dir, "embeddings"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a class-based bigram model of the others."""
    return class_ngrams.score_held_out(read(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids in a piece vocabulary and of the text that they decode to."""
    digest = lambda text: F.sha2(text, 256)
    return piece_tokens.encode_texts(read(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of every document in two vocabularies share its bytes, and how usual these links are in all documents."""
    groups = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = token_alignment.align_texts(read(spark, data_dir, "documents")).withColumn("groups_sha256", groups).drop("groups")
    aligned = written(aligned, "token-alignment")
    return (
        aligned.drop("links")
        .join(token_alignment.link_scores(aligned), "row", "left")
        .fillna(0, ["n_best", "count_sum"])
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    )


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, that of its label, and a digest of the codebooks."""
    embeddings = read(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(embeddings)
    listed = "" if codebooks is None else ",".join(map(str, codebooks.ravel().tolist()))
    coded = written(vector_codes.compress_vectors(embeddings, codebooks), "vector-codes")
    return vector_codes.with_label_error(coded).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"),
    )
