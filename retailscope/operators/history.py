"""What the message history of each customer says: current records and at-risk episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.labels import is_at_risk
from retailscope.functions.times import utc_month
from retailscope.schema import ID_COLUMN, NON_ID_FIELDS

MESSAGE_ORDER = ["timestamp", "topic", "partition", "offset"]


def refreshed_customers(snapshot: DataFrame, parsed_messages: DataFrame) -> DataFrame:
    """One row per known or new customer with the latest value of every field.

    Fields are taken one by one, so a message that lacks a field never erases its
    value.  A customer's messages are combined before the shuffle, however many.
    """
    order = F.struct(*MESSAGE_ORDER)
    latest = (
        parsed_messages.where(F.col(ID_COLUMN).isNotNull())
        .groupBy(ID_COLUMN)
        .agg(
            F.max("timestamp").alias("last_message_at"),
            *[F.max_by(f, F.when(F.col(f).isNotNull(), order)).alias(f"latest_{f}") for f in NON_ID_FIELDS],
        )
    )
    return snapshot.join(latest, ID_COLUMN, "full").select(
        ID_COLUMN, *[F.coalesce(f"latest_{f}", f).alias(f) for f in NON_ID_FIELDS], "last_message_at"
    )


def at_risk_episodes(parsed_messages: DataFrame) -> DataFrame:
    """Unbroken runs of at-risk messages per customer, in message time.

    Messages without a customer, recency or satisfaction level say nothing about
    risk and are left out.
    """
    in_order = Window.partitionBy(ID_COLUMN).orderBy(*MESSAGE_ORDER)
    told = parsed_messages.where(
        F.col(ID_COLUMN).isNotNull() & F.col("days_since_last_purchase").isNotNull() & F.col("satisfaction_level").isNotNull()
    ).withColumn("at_risk", is_at_risk())
    starts = F.col("at_risk") & ~F.lag("at_risk", 1, False).over(in_order)
    recovered = F.when(~F.lead("at_risk").over(in_order), F.lead("timestamp").over(in_order))
    runs = told.select(
        ID_COLUMN, "timestamp", "at_risk", F.sum(starts.cast("int")).over(in_order).cast("int").alias("episode"), recovered.alias("recovered_at")
    )
    return (
        runs.where("at_risk")
        .groupBy(ID_COLUMN, "episode")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("last_seen_at"),
            F.count("*").alias("messages"),
            F.max("recovered_at").alias("recovered_at"),
        )
    )


def month_end_states(parsed_messages: DataFrame) -> DataFrame:
    """Whether each customer was at risk after its last telling message of each UTC month."""
    told = parsed_messages.dropna(subset=[ID_COLUMN, "days_since_last_purchase", "satisfaction_level"])
    return told.groupBy(ID_COLUMN, utc_month("timestamp").alias("month")).agg(F.max_by(is_at_risk(), F.struct(*MESSAGE_ORDER)).alias("at_risk"))


def forecast_at_risk(states: DataFrame) -> DataFrame:
    """Probability that each known customer ends the last month of ``states`` at risk, beside what happened.

    ``states`` are those of ``month_end_states``.  The forecast is how often customers in
    the same state at a month's start were at risk at its end, over all earlier months,
    with one imagined month of each outcome.  In a month without messages a state stays.
    """
    last = states.agg(F.max("month").alias("last_month"))
    in_order = Window.partitionBy(ID_COLUMN).orderBy("month")
    known = (
        states.withColumn("next_month", F.lead("month").over(in_order))
        .withColumn("next_at_risk", F.lead("at_risk").over(in_order))
        .join(F.broadcast(last), F.col("month") < F.col("last_month"))
    )
    changed = F.coalesce(F.col("next_month") < F.col("last_month"), F.lit(False))
    until = F.least("next_month", "last_month")  # skips null
    stayed = F.months_between(until, "month").cast("long") - 1
    rates = known.groupBy(F.col("at_risk").alias("was_at_risk")).agg(
        (
            (F.count_if(changed & F.col("next_at_risk")) + F.sum(F.when(F.col("at_risk"), stayed).otherwise(0)) + 1)
            / (F.count_if(changed) + F.sum(stayed) + 2)
        ).alias("probability")
    )
    latest = known.where(~changed).select(
        ID_COLUMN, F.col("at_risk").alias("was_at_risk"), F.coalesce("next_at_risk", "at_risk").alias("at_risk")
    )
    return latest.join(F.broadcast(rates), "was_at_risk").select(ID_COLUMN, "was_at_risk", "at_risk", "probability")
