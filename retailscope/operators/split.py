"""Reproducible train/test split by key hash.

``randomSplit`` depends on partitioning even with a seed; hashing the key
does not, so a customer lands in the same set on any cluster and any run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def split_bucket(key: str | Column = "customer_id", seed: int = 42) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned integer, mod 100."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def with_split(
    df: DataFrame, key: str = "customer_id", seed: int = 42, train_percent: int = 80, out: str = "split"
) -> DataFrame:
    return df.withColumn(
        out, F.when(split_bucket(key, seed) < train_percent, F.lit(TRAIN)).otherwise(F.lit(TEST))
    )


def split_counts(split: DataFrame, column_count: int, split_col: str = "split") -> DataFrame:
    """Rows per split, both splits present even when empty, with the table width."""
    spark = split.sparkSession
    names = spark.createDataFrame([(TRAIN,), (TEST,)], f"{split_col} string")
    counts = split.groupBy(split_col).agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(counts, split_col, "left").select(
        split_col,
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(column_count).cast("int").alias("column_count"),
    )
