"""Jobs that bring the message stream's history together with the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import drift, history, records, split
from retailscope.plans.modelling import split_records
from retailscope.plans.streams import MESSAGES, PARSED_MESSAGES_SQL
from retailscope.schema import MESSAGE_ID_COLUMNS, NON_ID_FIELDS, RECORD_FIELDS
from retailscope.sources import messages
from retailscope.sources.tables import customer_snapshot, read_table
from retailscope.workspace import run_dir


def _timed_messages(spark: SparkSession, data_dir: str, fields: list[str] = RECORD_FIELDS) -> DataFrame:
    return messages.parse_messages(read_table(spark, data_dir, MESSAGES), [*MESSAGE_ID_COLUMNS, "timestamp"], fields=fields)


def refresh_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table with each field's latest value from the messages, written as a new table."""
    path = f"{run_dir(spark, 'refresh_customer_table')}/customer_snapshot.parquet"
    snapshot = customer_snapshot(spark, data_dir).select(*RECORD_FIELDS)
    history.refreshed_customers(snapshot, _timed_messages(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def at_risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each customer was at risk, for how long, and when they recovered."""
    fields = ["customer_id", "days_since_last_purchase", "satisfaction_level"]
    return history.at_risk_episodes(_timed_messages(spark, data_dir, fields))


def forecast_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of who is at risk at the end of the last month, from the months before, beside what happened."""
    path = f"{run_dir(spark, 'forecast_at_risk')}/month_end_states.parquet"
    fields = ["customer_id", "days_since_last_purchase", "satisfaction_level"]
    history.month_end_states(_timed_messages(spark, data_dir, fields)).write.parquet(path)
    return history.forecast_at_risk(spark.read.parquet(path))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distance of every field's distribution from the models' training rows."""
    train = split_records(spark, data_dir).where(F.col("split") == split.TRAIN)
    return drift.monthly_drift(train, records.complete_records(_timed_messages(spark, data_dir)))


_TIMED_MESSAGES_SQL = f"""
SELECT p.*, m.timestamp AT TIME ZONE 'UTC' AS sent_at, struct_pack(a := m.timestamp, b := topic, c := "partition", d := "offset") AS o
FROM ({PARSED_MESSAGES_SQL}) p JOIN behavior_messages m USING (topic, "partition", "offset")
"""

_LATEST_SQL = ", ".join(f"arg_max({f}, o) FILTER ({f} IS NOT NULL) AS {f}" for f in NON_ID_FIELDS)

# DuckDB SQL stating the refreshed customer table.
REFRESHED_CUSTOMERS_SQL = f"""
WITH l AS (SELECT customer_id, max(sent_at) AS last_message_at, {_LATEST_SQL}
           FROM ({_TIMED_MESSAGES_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, {", ".join(f"coalesce(l.{f}, s.{f}) AS {f}" for f in NON_ID_FIELDS)}, last_message_at
FROM customer_snapshot s FULL JOIN l USING (customer_id)
"""

# DuckDB SQL stating the at-risk episodes: a message's episode is told by how many
# not-at-risk messages of the customer came before it.
AT_RISK_EPISODES_SQL = f"""
WITH m AS (SELECT customer_id, sent_at, o, days_since_last_purchase > 30 AND satisfaction_level = 'Unsatisfied' AS risk
           FROM ({_TIMED_MESSAGES_SQL})
           WHERE customer_id IS NOT NULL AND days_since_last_purchase IS NOT NULL AND satisfaction_level IS NOT NULL),
n AS (SELECT *, count(*) FILTER (NOT risk) OVER (PARTITION BY customer_id ORDER BY o) AS calm FROM m),
e AS (SELECT customer_id, calm, min(sent_at) AS started_at, max(sent_at) AS last_seen_at, count(*) AS messages
      FROM n WHERE risk GROUP BY customer_id, calm)
SELECT e.customer_id, CAST(row_number() OVER (PARTITION BY e.customer_id ORDER BY e.calm) AS INTEGER) AS episode,
       started_at, last_seen_at, messages, r.sent_at AS recovered_at
FROM e LEFT JOIN (SELECT * FROM n WHERE NOT risk) r ON r.customer_id = e.customer_id AND r.calm = e.calm + 1
"""
