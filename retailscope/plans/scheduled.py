"""A dashboard fed by one run of the stream jobs per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.functions.times import utc_month
from retailscope.plans.streams import MESSAGES, PARSED_MESSAGES_SQL, CollectionSet, catch_up
from retailscope.schema import MESSAGE_SCHEMA
from retailscope.sources.tables import read_table, table_path
from retailscope.workspace import run_dir

TOPIC = ["topic", "partition"]
FIGURES = ["city", "avg_total_spend", "total_items_purchased", "at_risk_messages"]


def with_arrival_month(messages: DataFrame) -> DataFrame:
    """``messages`` with the month in which each one arrives.

    A message arrives in the latest month that any message of its topic partition up to
    its offset was created in, so a late one belongs to the month in which it came.  It is
    enough to know where each month first appears: a row per partition and month.
    """
    created = utc_month("timestamp")
    starts = messages.groupBy(*TOPIC, created.alias("month")).agg(F.min("offset").alias("start"))
    starts = starts.groupBy(*TOPIC).agg(F.collect_list(F.struct("month", "start")).alias("starts"))
    passed = F.filter("starts", lambda s: s["start"] <= F.col("offset"))
    return messages.join(F.broadcast(starts), TOPIC).withColumn("arrival_month", F.array_max(passed)["month"]).drop("starts")


def scheduled_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's stored figures after every monthly run of the stream jobs, each run continuing the last one.

    A month's messages are put into the folder that the jobs watch.  One run then reads what is new, adds to
    the collections and ends, and the month's rows are taken from the collections alone.
    """
    root = run_dir(spark, "scheduled_dashboard")
    arrivals = f"{root}/arrivals"
    with_arrival_month(read_table(spark, data_dir, MESSAGES)).write.partitionBy("arrival_month").parquet(arrivals)
    arrived = spark.read.schema(T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("arrival_month", T.DateType())])).parquet(arrivals)
    months = [r["arrival_month"] for r in arrived.select("arrival_month").distinct().orderBy("arrival_month").collect()]
    where = CollectionSet(f"{root}/service")
    for month in months:
        arrived.where(F.col("arrival_month") == month).drop("arrival_month").write.mode("append").parquet(table_path(root, MESSAGES))
        catch_up(spark, root, where)
        city_figures(spark, where).write.parquet(f"{root}/figures/month={month}")
    schema = "city string, avg_total_spend double, total_items_purchased long, at_risk_messages long, month date"
    if not months:
        return spark.createDataFrame([], schema).select("month", *FIGURES)
    return spark.read.schema(schema).parquet(f"{root}/figures").select("month", *FIGURES)


def city_figures(spark: SparkSession, where: CollectionSet) -> DataFrame:
    """Each city's stored spend and items, and its number of stored at-risk messages."""
    at_risk = where.at_risk_history(spark).groupBy(F.col("city").alias("risk_city")).agg(F.count("*").alias("at_risk_messages"))
    joined = where.city_latest(spark).join(at_risk, F.col("city").eqNullSafe(F.col("risk_city")), "left")
    return joined.fillna(0, ["at_risk_messages"]).select(*FIGURES)


#: What the job returns, as DuckDB SQL.
CITY_FIGURES_BY_MONTH_SQL = f"""
WITH parsed AS ({PARSED_MESSAGES_SQL}),
arrived AS (
  SELECT topic, "partition", "offset",
         CAST(date_trunc('month', max("timestamp" AT TIME ZONE 'UTC') OVER (
           PARTITION BY topic, "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING)) AS DATE) AS arrival
  FROM behavior_messages
),
months AS (SELECT DISTINCT arrival AS month FROM arrived)
SELECT month, city, avg(total_spend) AS avg_total_spend, CAST(sum(items_purchased) AS BIGINT) AS total_items_purchased,
       count(*) FILTER (days_since_last_purchase > 30 AND satisfaction_level = 'Unsatisfied') AS at_risk_messages
FROM months JOIN arrived ON arrival <= month JOIN parsed USING (topic, "partition", "offset")
GROUP BY month, city
"""
