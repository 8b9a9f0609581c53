"""Jobs about the customer base as a whole: clean names, scores for campaigns, and who stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.times import utc_month
from retailscope.operators.scores import relative_scores
from retailscope.operators.spellings import unify_spellings as unified
from retailscope.plans.streams import MESSAGES, PARSED_MESSAGES_SQL
from retailscope.schema import CATEGORICAL_FIELDS, RECORD_FIELDS
from retailscope.sources.messages import parse_messages
from retailscope.sources.tables import customer_snapshot, read_table
from retailscope.workspace import run_dir


def unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table with one spelling for each city, tier, gender and satisfaction level, written as a new table."""
    path = f"{run_dir(spark, 'unify_spellings')}/customers"
    unified(customer_snapshot(spark, data_dir), CATEGORICAL_FIELDS).select(*RECORD_FIELDS).write.parquet(path)
    return spark.read.parquet(path)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from 1 to 5 of every customer for recency, frequency and spend, relative to all others."""
    measures = ["days_since_last_purchase", "items_purchased", "total_spend"]
    usable = customer_snapshot(spark, data_dir).select("customer_id", *measures).dropna()  # NaN counts as missing too
    goods = {
        "recency_score": -F.col("days_since_last_purchase"),
        "frequency_score": F.col("items_purchased"),
        "monetary_score": F.col("total_spend"),
    }
    return relative_scores(usable, goods).select("customer_id", *goods)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers first seen in a month are active again in each later month."""
    parsed = parse_messages(read_table(spark, data_dir, MESSAGES), keep=["timestamp"], fields=["customer_id"])
    seen = parsed.where("customer_id IS NOT NULL").select("customer_id", utc_month("timestamp").alias("month"))
    months = seen.groupBy("customer_id").agg(F.collect_set("month").alias("months"))  # one entry per month at most
    active = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"))
    )
    latest = active.agg(F.max("month").alias("latest"))
    sizes = active.where("month = cohort_month").select("cohort_month", F.col("active_customers").alias("cohort_customers"))
    every = F.explode(F.expr("sequence(cohort_month, latest, INTERVAL 1 MONTH)"))
    grid = sizes.join(F.broadcast(latest), F.col("cohort_month") <= F.col("latest")).select("cohort_month", every.alias("month"), "cohort_customers")
    filled = grid.join(active, ["cohort_month", "month"], "left").fillna(0, ["active_customers"])
    return filled.withColumn("retention", F.col("active_customers") / F.col("cohort_customers"))


# DuckDB SQL stating what the jobs above return.
_SPACES = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _name_sql(column: str) -> str:
    tidy = f"regexp_replace(regexp_replace({column}, '^{_SPACES}|{_SPACES}$', '', 'g'), '{_SPACES}', ' ', 'g')"
    return (
        f"(SELECT value, first_value(spelling) OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling) AS name FROM "
        f"(SELECT DISTINCT {column} AS value, {tidy} AS spelling, count(*) OVER (PARTITION BY {tidy}) AS n "
        f"FROM customer_snapshot WHERE {column} IS NOT NULL)) {column}_names"
    )


UNIFIED_CUSTOMERS_SQL = (
    "SELECT c.* REPLACE ("
    + ", ".join(f"{c}_names.name AS {c}" for c in CATEGORICAL_FIELDS)
    + ") FROM customer_snapshot c "
    + " ".join(f"LEFT JOIN {_name_sql(c)} ON c.{c} = {c}_names.value" for c in CATEGORICAL_FIELDS)
)

RFM_SCORES_SQL = """
WITH usable AS (
  SELECT * FROM customer_snapshot
  WHERE days_since_last_purchase IS NOT NULL AND items_purchased IS NOT NULL AND total_spend IS NOT NULL AND NOT isnan(total_spend)
)
SELECT customer_id,
       CAST(1 + 5 * (rank() OVER (ORDER BY days_since_last_purchase DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY items_purchased) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM usable
"""

CUSTOMER_RETENTION_SQL = f"""
WITH seen AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', m."timestamp" AT TIME ZONE 'UTC') AS DATE) AS month
  FROM behavior_messages m JOIN ({PARSED_MESSAGES_SQL}) p USING (topic, "partition", "offset") WHERE customer_id IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM seen GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_customers,
         CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM seen), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sizes
)
SELECT g.cohort_month, g.month, g.cohort_customers, count(s.customer_id) AS active_customers,
       count(s.customer_id) / g.cohort_customers AS retention
FROM grid g LEFT JOIN (seen JOIN cohorts USING (customer_id)) s ON s.cohort_month = g.cohort_month AND s.month = g.month
GROUP BY g.cohort_month, g.month, g.cohort_customers
"""
