"""Row filters and per-row columns over the customer record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.functions.labels import (
    UNSATISFIED,
    is_at_risk,
    is_missing,
    membership_code,
    satisfaction_from_rating,
)
from retailscope.schema import FLOAT_FIELDS, ID_COLUMN, NON_ID_FIELDS


def at_risk_customers(
    df: DataFrame, min_days: int = 30, level: str = UNSATISFIED
) -> DataFrame:
    """Rows inactive for more than ``min_days`` whose label is ``level`` exactly.

    A plain predicate, so Spark pushes it into a Parquet scan.
    """
    return df.where(is_at_risk(min_days=min_days, level_value=level))


def complete_records(df: DataFrame, fields: list[str] = NON_ID_FIELDS) -> DataFrame:
    """Rows with a value in every one of ``fields``: no NULL, no NaN in a float.

    The id is not among the fields, so it is carried along whatever it holds.
    """
    cond = None
    for f in fields:
        present = ~is_missing(f, floating=f in FLOAT_FIELDS)
        cond = present if cond is None else cond & present
    return df.where(cond)


def with_membership_code(df: DataFrame, out: str = "membership_code") -> DataFrame:
    """Adds the ordinal tier code (NULL for an unknown tier)."""
    return df.withColumn(out, membership_code("membership_type"))


def with_derived_level(df: DataFrame, out: str = "derived_level") -> DataFrame:
    """Adds the satisfaction level the rating rule gives; the supplied label is untouched."""
    return df.withColumn(out, satisfaction_from_rating("average_rating"))


def label_rule_agreement(df: DataFrame) -> DataFrame:
    """How often the supplied label equals the rating rule, in one aggregate."""
    derived = satisfaction_from_rating("average_rating")
    compared = F.col("satisfaction_level").isNotNull() & derived.isNotNull()
    out = df.agg(
        F.count_if(compared).cast("bigint").alias("rows_compared"),
        F.count_if(compared & (F.col("satisfaction_level") == derived))
        .cast("bigint")
        .alias("rows_agreeing"),
    )
    return out.withColumn(
        "agreement_share",
        F.when(
            F.col("rows_compared") > 0,
            F.col("rows_agreeing").cast("double") / F.col("rows_compared"),
        ),
    )


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a total order (a top-n sort, not a full one)."""
    return df.orderBy(*(order_by or [ID_COLUMN])).limit(n)


def with_row_id(df: DataFrame, out: str = "row_id") -> DataFrame:
    """Unique, non-consecutive 64-bit id; stable only within one evaluation."""
    return df.withColumn(out, F.monotonically_increasing_id())


def filter_by_label(df: DataFrame, column: str, value) -> DataFrame:
    """Rows of one cluster, one class or one anomaly flag."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a value in every one of ``columns``."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def attach_scores(df: DataFrame, scores: DataFrame, key: list[str]) -> DataFrame:
    """Inner equi-join of rows to scores stored separately, on a real key.

    Spark picks a broadcast or a sort-merge join from the sides' sizes; the
    key must identify a row on both sides (generated row ids do not).
    """
    return df.join(scores, key, "inner")
