"""The customer behaviour record derived from order tables.

Customers, nations, orders and line items carry no demographics or ratings,
so gender, age and rating are arithmetic stand-ins over the key: they make
the segment and model jobs runnable on order data, but mean nothing.

Plan: line items are pre-aggregated per order (a partial aggregate shrinks
them before any shuffle), joined one-to-one to orders on the order key, and
reduced per customer in one more aggregate, so line items never multiply
order totals.  The 25-row nation table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.functions.labels import NEUTRAL, SATISFIED, UNSATISFIED

# Account balance thresholds of the Gold and Silver tiers.
GOLD_BALANCE = 6000
SILVER_BALANCE = 2500
# One customer key in 173 (remainder 72) has no satisfaction label.
UNLABELLED_MODULUS = 173
UNLABELLED_REMAINDER = 72


def per_customer_orders(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    lines = lineitem.groupBy("l_orderkey").agg(
        F.sum("l_quantity").alias("qty"),
        F.sum(F.round(F.col("l_discount") * 100).cast("bigint")).alias("discount_cents"),
        F.count(F.lit(1)).alias("line_count"),
    )
    joined = orders.join(lines, orders["o_orderkey"] == lines["l_orderkey"], "left")
    return joined.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.round(F.col("o_totalprice") * 100).cast("bigint")).alias("spend_cents"),
        F.max("o_orderdate").alias("last_order"),
        F.sum("qty").alias("qty"),
        F.sum("discount_cents").alias("discount_cents"),
        F.sum("line_count").alias("line_count"),
    )


def customer_behavior_view(
    customer: DataFrame, nation: DataFrame, orders: DataFrame, lineitem: DataFrame
) -> DataFrame:
    """One 11-field record per customer with a nation, orders and line items."""
    latest_day = orders.agg(F.max(F.col("o_orderdate").cast("date"))).first()[0]
    per_cust = per_customer_orders(orders, lineitem).where(F.col("line_count") > 0)
    key = F.col("c_custkey")
    tenths = F.lit(30) + F.pmod(key * 13 + F.col("order_count"), F.lit(20))
    j = (
        customer.join(F.broadcast(nation), customer["c_nationkey"] == nation["n_nationkey"])
        .join(per_cust, key == per_cust["o_custkey"])
        .withColumn("tenths", tenths)
    )
    return j.select(
        key.cast("bigint").alias("customer_id"),
        F.when(F.pmod(key, F.lit(2)) == 0, F.lit("Female")).otherwise(F.lit("Male")).alias("gender"),
        (F.lit(18) + F.pmod(key * 7, F.lit(47))).cast("int").alias("age"),
        F.col("n_name").alias("city"),
        F.when(F.col("c_acctbal") >= GOLD_BALANCE, F.lit("Gold"))
        .when(F.col("c_acctbal") >= SILVER_BALANCE, F.lit("Silver"))
        .otherwise(F.lit("Bronze"))
        .alias("membership_type"),
        (F.col("spend_cents").cast("double") / 100).alias("total_spend"),
        F.col("qty").cast("bigint").cast("int").alias("items_purchased"),
        (F.col("tenths").cast("double") / 10).alias("average_rating"),
        (F.col("discount_cents") > F.col("line_count") * 5).alias("discount_applied"),
        F.datediff(F.lit(latest_day), F.col("last_order").cast("date"))
        .cast("int")
        .alias("days_since_last_purchase"),
        F.when(F.pmod(key, F.lit(UNLABELLED_MODULUS)) == UNLABELLED_REMAINDER, F.lit(None).cast("string"))
        .when(F.col("tenths") > 40, F.lit(SATISFIED))
        .when(F.col("tenths") == 40, F.lit(NEUTRAL))
        .otherwise(F.lit(UNSATISFIED))
        .alias("satisfaction_level"),
    )
