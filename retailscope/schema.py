"""The customer behaviour record and the shapes built around it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 fields of one customer observation, in export order.
RECORD_FIELDS = [
    "customer_id",
    "gender",
    "age",
    "city",
    "membership_type",
    "total_spend",
    "items_purchased",
    "average_rating",
    "discount_applied",
    "days_since_last_purchase",
    "satisfaction_level",
]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("membership_type", T.StringType(), True),
        T.StructField("total_spend", T.DoubleType(), True),
        T.StructField("items_purchased", T.IntegerType(), True),
        T.StructField("average_rating", T.DoubleType(), True),
        T.StructField("discount_applied", T.BooleanType(), True),
        T.StructField("days_since_last_purchase", T.IntegerType(), True),
        T.StructField("satisfaction_level", T.StringType(), True),
    ]
)

ID_COLUMN = "customer_id"
NON_ID_FIELDS = [f for f in RECORD_FIELDS if f != ID_COLUMN]
FLOAT_FIELDS = ["total_spend", "average_rating"]
CATEGORICAL_FIELDS = ["gender", "city", "membership_type", "satisfaction_level"]
NUMERIC_FIELDS = [
    "customer_id",
    "age",
    "total_spend",
    "items_purchased",
    "average_rating",
    "days_since_last_purchase",
]

# Broker message envelope, as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
    ]
)
MESSAGE_ID_COLUMNS = ["topic", "partition", "offset"]

# Columns of the segment results, as the stream jobs store them.
SEGMENT_KEYS = ["membership_type", "age_group", "city"]
CITY_KEYS = ["city"]
SEGMENT_MEASURES = ["avg_total_spend", "total_items_purchased"]
AT_RISK_STREAM_COLUMNS = [
    "customer_id",
    "city",
    "total_spend",
    "days_since_last_purchase",
    "satisfaction_level",
]
