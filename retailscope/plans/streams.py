"""Stream jobs over the stored message topic, and the views read from their
result collections.

Each job subscribes to ``behavior_messages`` (a table with the columns of the
Kafka source) as a stream from its earliest message, runs until it has
consumed what is there (``availableNow``), and returns what its collection
then holds.  Given a name for its ``state``, a job continues where the last run under
that name stopped, and its collections grow; without one it starts anew.  Pointed at a live topic with a processing-time trigger instead,
the same queries run continuously.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import segments
from retailscope.schema import AT_RISK_STREAM_COLUMNS, CITY_KEYS, SEGMENT_KEYS
from retailscope.sources import collections, messages
from retailscope.sources.publish import encode_records, publish
from retailscope.sources.tables import customer_snapshot, read_table, table_path
from retailscope.streaming import queries as sq
from retailscope.workspace import owned, run_dir, state_dir

UNTIL_CAUGHT_UP = {"availableNow": True}
MESSAGES = "behavior_messages"

# A micro-batch takes at most this many files, so a first run over a long topic
# goes through it in steps.
FILES_PER_BATCH = 16

# The message fields that each query reads; only these are parsed.
FIELDS_READ = {
    "customer_segments": ["age", "city", "membership_type", "total_spend", "items_purchased"],
    "city_segments": ["city", "total_spend", "items_purchased"],
    "at_risk_customers": AT_RISK_STREAM_COLUMNS,
}

SEGMENT_COLUMNS = ["membership_type", "age_group", "city", "avg_total_spend", "total_items_purchased"]
CITY_COLUMNS = ["city", "avg_total_spend", "total_items_purchased"]


def message_stream(spark: SparkSession, data_dir: str, from_timestamp_ms: int | None = None) -> DataFrame:
    """The stored topic as a stream, a bounded number of files at a time.

    ``from_timestamp_ms`` is the starting position: only messages created then or
    later are read; without it, all are.  The one-character class makes the path a
    glob, which lets a file stream watch a single file as well as a folder.
    """
    path = table_path(data_dir, MESSAGES)
    stream = messages.stored_messages_stream(spark, f"{path[:-1]}[{path[-1]}]", FILES_PER_BATCH)
    if from_timestamp_ms is None:
        return stream
    return stream.where(F.col("timestamp") >= F.timestamp_millis(F.lit(from_timestamp_ms)))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's coordinates and its typed record (batch)."""
    return messages.parse_messages(read_table(spark, data_dir, MESSAGES))


def message_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload health per topic partition: null, not an object, wrong-kind fields."""
    return messages.payload_quality(read_table(spark, data_dir, MESSAGES))


def publish_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every snapshot row as a JSON message and publishes it.

    Without a broker the topic is a folder of text files in the job's run
    directory; the returned frame is what was sent.
    """
    encoded = encode_records(customer_snapshot(spark, data_dir))
    topic = f"{run_dir(spark, 'publish_customer_records')}/customer-activity"
    publish(encoded, topic, sink_format="text")
    return encoded


class CollectionSet:
    """Paths of the three result collections and their checkpoints in one run."""

    def __init__(self, root: str):
        self.root = root
        self.customer_segments = f"{root}/collections/customer_segments"
        self.city_segments = f"{root}/collections/city_segments"
        self.at_risk_customers = f"{root}/collections/at_risk_customers"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def segments_history(self, spark):
        return collections.read_history(spark, self.customer_segments, sq.SEGMENT_COLLECTION_SCHEMA)

    def segments_latest(self, spark):
        return collections.read_latest(spark, self.customer_segments, sq.SEGMENT_COLLECTION_SCHEMA, SEGMENT_KEYS)

    def city_history(self, spark):
        return collections.read_history(spark, self.city_segments, sq.CITY_COLLECTION_SCHEMA)

    def city_latest(self, spark):
        return collections.read_latest(spark, self.city_segments, sq.CITY_COLLECTION_SCHEMA, CITY_KEYS)

    def at_risk_history(self, spark):
        return collections.read_history(spark, self.at_risk_customers, sq.AT_RISK_COLLECTION_SCHEMA)


    def tidy(self, spark):
        """Merge old batches and store the latest rows, so that reading stays cheap."""
        keyed = [
            (self.customer_segments, sq.SEGMENT_COLLECTION_SCHEMA, SEGMENT_KEYS),
            (self.city_segments, sq.CITY_COLLECTION_SCHEMA, CITY_KEYS),
        ]
        for collection, schema, keys in keyed:
            collections.keep_latest(spark, collection, schema, keys)
            collections.merge_batches(spark, collection, schema)
        collections.merge_batches(spark, self.at_risk_customers, sq.AT_RISK_COLLECTION_SCHEMA)


def start_segment_service(
    spark: SparkSession, data_dir: str, where: CollectionSet, trigger: dict | None = UNTIL_CAUGHT_UP, which=None
):
    """Starts the segment, city and at-risk queries, each with its own source
    read and checkpoint so that each recovers on its own."""
    which = which or ("customer_segments", "city_segments", "at_risk_customers")
    starters = {
        "customer_segments": (sq.start_segment_query, where.customer_segments),
        "city_segments": (sq.start_city_query, where.city_segments),
        "at_risk_customers": (sq.start_at_risk_query, where.at_risk_customers),
    }
    started = []
    for name in which:
        start, collection = starters[name]
        stream = messages.records_of(message_stream(spark, data_dir), fields=FIELDS_READ[name])
        started.append(start(stream, collection, where.checkpoint(name), trigger))
    return started


def _run(spark: SparkSession, data_dir: str, job: str, which, state: str | None = None) -> CollectionSet:
    """Catch up with the topic; under the name ``state`` the run continues the last one and is the only one."""
    where = CollectionSet(state_dir(spark, state) if state else run_dir(spark, job))
    if state:
        return catch_up(spark, data_dir, where, which)
    sq.run_until_any_ends(start_segment_service(spark, data_dir, where, which=which))
    return where


def catch_up(spark: SparkSession, data_dir: str, where: CollectionSet, which=None) -> CollectionSet:
    """One run of the service from where the last one in the same place stopped; refused while another is running."""
    with owned(spark, where.root):
        sq.run_until_any_ends(start_segment_service(spark, data_dir, where, which=which))
        where.tidy(spark)
    return where


def stream_customer_segments(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Running tier/age/city measures; the latest stored row per group."""
    where = _run(spark, data_dir, "stream_customer_segments", ["customer_segments"], state)
    return where.segments_latest(spark).select(*SEGMENT_COLUMNS)


def stream_city_segments(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Running per-city measures; the latest stored row per city."""
    where = _run(spark, data_dir, "stream_city_segments", ["city_segments"], state)
    return where.city_latest(spark).select(*CITY_COLUMNS)


def stream_at_risk(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Every stored at-risk message."""
    where = _run(spark, data_dir, "stream_at_risk", ["at_risk_customers"], state)
    return where.at_risk_history(spark).select(*AT_RISK_STREAM_COLUMNS)


def console_at_risk_stream(
    spark: SparkSession, data_dir: str, from_timestamp_ms: int | None = None, state: str | None = None
) -> DataFrame:
    """Prints each micro-batch of at-risk messages, from a starting position on; returns all rows printed so far."""
    root = state_dir(spark, state) if state else run_dir(spark, "console_at_risk_stream")
    stream = sq.at_risk_alerts(
        messages.records_of(message_stream(spark, data_dir, from_timestamp_ms), fields=AT_RISK_STREAM_COLUMNS)
    )
    printed = f"{root}/printed"
    with owned(spark, root) if state else nullcontext():
        sq.start_console_query(stream, f"{root}/checkpoint", UNTIL_CAUGHT_UP, collection=printed).awaitTermination()
        collections.merge_batches(spark, printed, sq.AT_RISK_COLLECTION_SCHEMA)
    hist = collections.read_history(spark, printed, sq.AT_RISK_COLLECTION_SCHEMA)
    return hist.select(*AT_RISK_STREAM_COLUMNS)


def _collection_summary(spark: SparkSession, where: CollectionSet) -> DataFrame:
    parts = [
        ("customer_segments", where.segments_history(spark)),
        ("city_segments", where.city_history(spark)),
        ("at_risk_customers", where.at_risk_history(spark)),
    ]
    out = None
    for name, hist in parts:
        s = hist.agg(
            F.count(F.lit(1)).alias("stored_rows"),
            F.count_distinct(collections.BATCH_ID).alias("batches"),
        ).select(F.lit(name).alias("collection"), "stored_rows", "batches")
        out = s if out is None else out.unionByName(s)
    return out


def stream_segment_service(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Runs the three queries together until one ends; rows and batches stored."""
    where = _run(spark, data_dir, "stream_segment_service", None, state)
    return _collection_summary(spark, where)


def segment_changelog(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Every stored version of every running segment, with its batch id."""
    where = _run(spark, data_dir, "segment_changelog", ["customer_segments"], state)
    return where.segments_history(spark).select(*SEGMENT_COLUMNS, collections.BATCH_ID)


def collection_latest_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer_segments collection read as its latest row per group."""
    return stream_customer_segments(spark, data_dir)


def collection_history_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer_segments collection read as its full history."""
    return segment_changelog(spark, data_dir)


def daily_city_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, mean spend and items per city and day of creation, kept by a
    stream aggregate over days; the latest row per day and city."""
    root = run_dir(spark, "daily_city_activity")
    parsed = messages.parse_messages(message_stream(spark, data_dir), keep=["timestamp"], fields=FIELDS_READ["city_segments"])
    collection = f"{root}/collections/daily_city_activity"
    q = sq.start_activity_query(parsed, collection, f"{root}/checkpoints/daily_city_activity", UNTIL_CAUGHT_UP)
    q.awaitTermination()
    hist = collections.read_history(spark, collection, sq.ACTIVITY_COLLECTION_SCHEMA)
    return collections.latest_per_key(hist, ["day", "city"])


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer resends per topic partition: messages whose payload repeats an
    earlier message's payload exactly, found by a digest of the payload."""
    return messages.resent_copies(read_table(spark, data_dir, MESSAGES))


def spend_by_membership_age(latest_segments: DataFrame) -> DataFrame:
    return segments.weighted_spend_by(latest_segments, ["membership_type", "age_group"])


def report_spend_by_membership_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: spend per tier and age group, weighted by spend counts."""
    where = _run(spark, data_dir, "report_spend_by_membership_age", ["customer_segments"])
    return spend_by_membership_age(where.segments_latest(spark))


def report_items_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: items per city from the latest city rows."""
    where = _run(spark, data_dir, "report_items_by_city", ["city_segments"])
    return where.city_latest(spark).select("city", "total_items_purchased")


def report_at_risk_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: recency and spend of every stored at-risk message."""
    where = _run(spark, data_dir, "report_at_risk_points", ["at_risk_customers"])
    return where.at_risk_history(spark).select(
        "customer_id", "city", "total_spend", "days_since_last_purchase"
    )


def dashboard_views(spark: SparkSession, where: CollectionSet) -> DataFrame:
    """The three dashboard views in one long frame, tagged by view."""
    spend = spend_by_membership_age(where.segments_latest(spark))
    items = where.city_latest(spark).select("city", "total_items_purchased")
    points = where.at_risk_history(spark).select(
        "customer_id", "city", "total_spend", "days_since_last_purchase"
    )
    cols = {
        "membership_type": "string", "age_group": "string", "city": "string",
        "customer_id": "bigint", "avg_total_spend": "double", "total_items_purchased": "bigint",
        "total_spend": "double", "days_since_last_purchase": "int",
    }

    def shape(df: DataFrame, view: str) -> DataFrame:
        return df.select(
            F.lit(view).alias("view"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()],
        )

    return (
        shape(spend, "spend_by_membership_age")
        .unionByName(shape(items, "items_by_city"))
        .unionByName(shape(points, "at_risk_points"))
    )


def dashboard_refresh(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Runs the segment service to catch up with the topic, then rebuilds the
    three dashboard views from the collections."""
    return dashboard_views(spark, _run(spark, data_dir, "dashboard_refresh", None, state))


def stored_dashboard(spark: SparkSession, state: str) -> DataFrame:
    """The three dashboard views of a named service as last stored; no stream runs, and one that does is not disturbed."""
    return dashboard_views(spark, CollectionSet(state_dir(spark, state)))


# DuckDB SQL stating what the jobs above return.  A message's record, with the
# JSON kinds each field accepts.
_INT_KINDS = "('BIGINT', 'UBIGINT')"


def _json_field(name: str, dtype: str) -> str:
    path = f"'$.\"{name}\"'"
    kind = f"json_type(j, {path})"
    if dtype in ("BIGINT", "INTEGER"):
        lo, hi = (-(2**63), 2**63 - 1) if dtype == "BIGINT" else (-(2**31), 2**31 - 1)
        return (
            f"CASE WHEN {kind} IN {_INT_KINDS} AND TRY_CAST(json_extract_string(j, {path}) AS HUGEINT) "
            f"BETWEEN {lo} AND {hi} THEN CAST(json_extract_string(j, {path}) AS {dtype}) END AS {name}"
        )
    if dtype == "DOUBLE":
        return (
            f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string(j, {path}) AS DOUBLE) END AS {name}"
        )
    if dtype == "BOOLEAN":
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN CAST(json_extract_string(j, {path}) AS BOOLEAN) END AS {name}"
    return f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(j, {path}) END AS {name}"


_RECORD_TYPES = [
    ("customer_id", "BIGINT"), ("gender", "VARCHAR"), ("age", "INTEGER"), ("city", "VARCHAR"),
    ("membership_type", "VARCHAR"), ("total_spend", "DOUBLE"), ("items_purchased", "INTEGER"),
    ("average_rating", "DOUBLE"), ("discount_applied", "BOOLEAN"),
    ("days_since_last_purchase", "INTEGER"), ("satisfaction_level", "VARCHAR"),
]

PARSED_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", {", ".join(_json_field(n, t) for n, t in _RECORD_TYPES)}
FROM (
  SELECT topic, "partition", "offset",
         CASE WHEN json_valid(t) AND json_type(CAST(t AS JSON)) = 'OBJECT' THEN CAST(t AS JSON) END AS j
  FROM (SELECT topic, "partition", "offset", decode(value) AS t FROM behavior_messages)
)
"""

_AGE_GROUP = (
    "CASE WHEN age < 35 THEN 'Under 35' WHEN age >= 35 AND age <= 50 THEN 'Between 35-50' ELSE 'Over 50' END"
)

MESSAGE_SEGMENTS_SQL = f"""
SELECT membership_type, {_AGE_GROUP} AS age_group, city, avg(total_spend) AS avg_total_spend,
       CAST(sum(items_purchased) AS BIGINT) AS total_items_purchased
FROM ({PARSED_MESSAGES_SQL}) GROUP BY ALL
"""

MESSAGE_CITY_SEGMENTS_SQL = f"""
SELECT city, avg(total_spend) AS avg_total_spend,
       CAST(sum(items_purchased) AS BIGINT) AS total_items_purchased
FROM ({PARSED_MESSAGES_SQL}) GROUP BY city
"""

MESSAGE_AT_RISK_SQL = f"""
SELECT customer_id, city, total_spend, days_since_last_purchase, satisfaction_level
FROM ({PARSED_MESSAGES_SQL})
WHERE days_since_last_purchase > 30 AND satisfaction_level = 'Unsatisfied'
"""

MESSAGE_SPEND_BY_MEMBERSHIP_AGE_SQL = f"""
SELECT membership_type, {_AGE_GROUP} AS age_group, avg(total_spend) AS avg_total_spend
FROM ({PARSED_MESSAGES_SQL}) GROUP BY ALL
"""

MESSAGE_ITEMS_BY_CITY_SQL = f"""
SELECT city, CAST(sum(items_purchased) AS BIGINT) AS total_items_purchased
FROM ({PARSED_MESSAGES_SQL}) GROUP BY city
"""

MESSAGE_DAILY_CITY_ACTIVITY_SQL = f"""
SELECT date_trunc('day', timezone('UTC', m."timestamp")) AS day, p.city, count(*) AS messages,
       avg(p.total_spend) AS avg_total_spend, CAST(sum(p.items_purchased) AS BIGINT) AS total_items_purchased
FROM behavior_messages m JOIN ({PARSED_MESSAGES_SQL}) p USING (topic, "partition", "offset")
GROUP BY ALL
"""

MESSAGE_AT_RISK_POINTS_SQL = f"""
SELECT customer_id, city, total_spend, days_since_last_purchase
FROM ({PARSED_MESSAGES_SQL})
WHERE days_since_last_purchase > 30 AND satisfaction_level = 'Unsatisfied'
"""

_OBJECT_SQL = "CASE WHEN json_valid(t) AND json_type(CAST(t AS JSON)) = 'OBJECT' THEN CAST(t AS JSON) END"


def _wrong_kind_sql(name: str, dtype: str) -> str:
    typed = _json_field(name, dtype).rsplit(" AS ", 1)[0]
    kind = f"json_type(j, '$.\"{name}\"')"
    return f"({kind} IS NOT NULL AND {kind} <> 'NULL' AND ({typed}) IS NULL)"


def _complete_sql() -> str:
    parts = []
    for n, t in _RECORD_TYPES[1:]:
        v = _json_field(n, t).rsplit(" AS ", 1)[0]
        parts.append(f"({v}) IS NOT NULL" + (f" AND NOT isnan({v})" if t == "DOUBLE" else ""))
    return " AND ".join(parts)


MESSAGE_QUALITY_SQL = f"""
SELECT topic, "partition", count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS null_payloads,
       count(*) FILTER (WHERE value IS NOT NULL AND j IS NULL) AS not_json_objects,
       count(*) FILTER (WHERE j IS NOT NULL AND ({" OR ".join(_wrong_kind_sql(n, t) for n, t in _RECORD_TYPES)})) AS wrong_kind_messages,
       count(*) FILTER (WHERE j IS NOT NULL AND {_complete_sql()}) AS complete_records
FROM (SELECT topic, "partition", value, {_OBJECT_SQL} AS j
      FROM (SELECT topic, "partition", value, decode(value) AS t FROM behavior_messages))
GROUP BY topic, "partition"
"""

RESENT_MESSAGES_SQL = """
SELECT topic, "partition", CAST(sum(copies) AS BIGINT) AS messages_with_payload,
       count(*) AS distinct_payloads, CAST(sum(copies - 1) AS BIGINT) AS resent_copies
FROM (SELECT topic, "partition", value, count(*) AS copies FROM behavior_messages
      WHERE value IS NOT NULL GROUP BY topic, "partition", value)
GROUP BY topic, "partition"
"""

DASHBOARD_VIEWS_SQL = f"""
SELECT 'spend_by_membership_age' AS view, membership_type, age_group, NULL::VARCHAR AS city,
       NULL::BIGINT AS customer_id, avg_total_spend, NULL::BIGINT AS total_items_purchased,
       NULL::DOUBLE AS total_spend, NULL::INTEGER AS days_since_last_purchase
FROM ({MESSAGE_SPEND_BY_MEMBERSHIP_AGE_SQL})
UNION ALL
SELECT 'items_by_city', NULL, NULL, city, NULL, NULL, total_items_purchased, NULL, NULL
FROM ({MESSAGE_ITEMS_BY_CITY_SQL})
UNION ALL
SELECT 'at_risk_points', NULL, NULL, city, customer_id, NULL, NULL, total_spend, days_since_last_purchase
FROM ({MESSAGE_AT_RISK_POINTS_SQL})
"""
