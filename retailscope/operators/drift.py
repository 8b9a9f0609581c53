"""How far the values of new records have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.times import utc_month
from retailscope.schema import NON_ID_FIELDS

ORDERED_FIELDS = ["age", "total_spend", "items_purchased", "average_rating", "days_since_last_purchase"]


def _value_counts(df: DataFrame, *keys: str) -> DataFrame:
    """(keys, field, number, text, n): how often each value occurs; numbers and texts have their own columns."""
    value = lambda f: F.struct(
        F.lit(f).alias("field"),
        (F.col(f) if f in ORDERED_FIELDS else F.lit(None)).cast("double").alias("number"),
        (F.lit(None) if f in ORDERED_FIELDS else F.col(f)).cast("string").alias("text"),
    )
    each = df.select(*keys, F.explode(F.array(*[value(f) for f in NON_ID_FIELDS])).alias("v"))
    return each.groupBy(*keys, "v.field", "v.number", "v.text").agg(F.count("*").alias("n"))


def monthly_drift(trained_on: DataFrame, new_records: DataFrame, time_column: str = "timestamp") -> DataFrame:
    """(month, field, messages, drift) for every month of ``new_records`` and every field.

    For ordered fields drift is the largest distance between the two cumulative
    distributions, for others half the sum of the differences between the values'
    shares.  Both inputs are complete records.  Values are counted first, so what is
    ordered per month and field are distinct values and not records.  Months are those
    of UTC, whatever the session's time zone.
    """
    monthly = new_records.withColumn("month", utc_month(time_column))
    months = monthly.groupBy("month").agg(F.count("*").alias("messages"))
    known = [r["month"] for r in months.collect()]
    every_month = F.explode(F.array(*map(F.lit, known)).cast("array<date>"))
    before = _value_counts(trained_on).withColumn("month", every_month)
    zero = F.lit(0).cast("long")
    keys = ["month", "field", "number", "text"]
    both = (
        before.select(*keys, F.col("n").alias("old"), zero.alias("new"))
        .union(_value_counts(monthly, "month").select(*keys, zero.alias("old"), F.col("n").alias("new")))
        .groupBy(*keys)
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    whole = Window.partitionBy("month", "field")
    upto = whole.orderBy("number", "text")
    gap = lambda w: F.abs(F.sum("old").over(w) / F.sum("old").over(whole) - F.sum("new").over(w) / F.sum("new").over(whole))
    own = F.abs(F.col("old") / F.sum("old").over(whole) - F.col("new") / F.sum("new").over(whole))
    drift = both.select("month", "field", gap(upto).alias("apart"), own.alias("difference")).groupBy("month", "field")
    value = F.when(F.col("field").isin(ORDERED_FIELDS), F.max("apart")).otherwise(F.sum("difference") / 2)
    return drift.agg(value.alias("drift")).join(F.broadcast(months), "month").select("month", "field", "messages", "drift")
