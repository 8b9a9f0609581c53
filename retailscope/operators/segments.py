"""Spend and item totals per customer segment.

The same operators run on a bounded table and on a stream.  Spark plans them
as a partial hash aggregate before the shuffle and a final one after it, so a
hot city or tier is combined map-side and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.functions.labels import age_group
from retailscope.schema import CITY_KEYS, SEGMENT_KEYS


def with_age_group(df: DataFrame, age: str = "age") -> DataFrame:
    """Adds ``age_group`` next to the record fields."""
    return df.withColumn("age_group", age_group(age))


def segment_measures(df: DataFrame, keys: list[str], with_counts: bool = False) -> DataFrame:
    """Mean spend and summed items per group; NULL keys form their own group.

    ``with_counts`` also keeps the number of non-NULL spend values and of rows,
    which lets a reader combine segment means into weighted means later.
    """
    aggs = [
        F.avg("total_spend").alias("avg_total_spend"),
        F.sum(F.col("items_purchased").cast("bigint")).alias("total_items_purchased"),
    ]
    if with_counts:
        aggs += [
            F.count("total_spend").alias("spend_count"),
            F.count(F.lit(1)).alias("record_count"),
        ]
    return df.groupBy(*keys).agg(*aggs)


def customer_segments(df: DataFrame, with_counts: bool = False) -> DataFrame:
    """Measures per (membership_type, age_group, city)."""
    return segment_measures(with_age_group(df), SEGMENT_KEYS, with_counts)


def city_segments(df: DataFrame, with_counts: bool = False) -> DataFrame:
    """Measures per city."""
    return segment_measures(df, CITY_KEYS, with_counts)


def items_by_membership_city(df: DataFrame) -> DataFrame:
    """Items per city within each tier, the data of the tier-by-city chart."""
    return df.groupBy("membership_type", "city").agg(
        F.sum(F.col("items_purchased").cast("bigint")).alias("total_items_purchased")
    )


def weighted_spend_by(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Re-groups segment rows, weighting each mean by its count of spend values.

    Two cities with spends (100) and (200, 200, 200) give 175, the mean of all
    four spends, and not 150, the mean of the two means.
    """
    weight = F.col("spend_count")
    return segments.groupBy(*keys).agg(
        (
            F.sum(F.when(weight > 0, F.col("avg_total_spend") * weight))
            / F.sum(F.when(weight > 0, weight))
        ).alias("avg_total_spend")
    )
