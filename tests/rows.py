"""Builders for small hand-written customer records."""

from retailscope.schema import RECORD_FIELDS, RECORD_SCHEMA


def record(**fields):
    base = {
        "customer_id": 1, "gender": "Female", "age": 30, "city": "Lakehaven", "membership_type": "Gold",
        "total_spend": 100.0, "items_purchased": 1, "average_rating": 4.5, "discount_applied": True,
        "days_since_last_purchase": 10, "satisfaction_level": "Satisfied",
    }
    base.update(fields)
    return tuple(base[f] for f in RECORD_FIELDS)


def records_df(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)
