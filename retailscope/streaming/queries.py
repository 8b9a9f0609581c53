"""Running segment aggregates and at-risk alerts over the message stream.

Each query has its own checkpoint, so a restart resumes from its own offsets
and state.  Aggregates run in ``update`` mode: a micro-batch emits only the
groups it changed, with their all-time values, and the collection keeps every
version tagged with its batch id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailscope.operators import records, segments
from retailscope.schema import AT_RISK_STREAM_COLUMNS, CITY_KEYS, RECORD_SCHEMA, SEGMENT_KEYS
from retailscope.sources.collections import collection_writer

SEGMENT_COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField("membership_type", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("avg_total_spend", T.DoubleType()),
        T.StructField("total_items_purchased", T.LongType()),
        T.StructField("spend_count", T.LongType()),
        T.StructField("record_count", T.LongType()),
    ]
)
CITY_COLLECTION_SCHEMA = T.StructType(
    [f for f in SEGMENT_COLLECTION_SCHEMA.fields if f.name not in ("membership_type", "age_group")]
)
AT_RISK_COLLECTION_SCHEMA = T.StructType(
    [f for f in RECORD_SCHEMA.fields if f.name in AT_RISK_STREAM_COLUMNS]
)


def segment_updates(record_stream: DataFrame) -> DataFrame:
    """Running measures per (tier, age group, city), with the counts that
    weighted re-grouping needs.  State holds one row per group."""
    return segments.customer_segments(record_stream, with_counts=True)


def city_updates(record_stream: DataFrame) -> DataFrame:
    return segments.city_segments(record_stream, with_counts=True)


def at_risk_alerts(record_stream: DataFrame, min_days: int = 30) -> DataFrame:
    """Stateless: every at-risk message, repeats and resends included."""
    return records.at_risk_customers(record_stream, min_days).select(*AT_RISK_STREAM_COLUMNS)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def start_into_collection(
    df: DataFrame,
    name: str,
    collection: str,
    checkpoint: str,
    output_mode: str,
    trigger: dict | None = None,
    sink_format: str = "parquet",
    sink_options: dict[str, str] | None = None,
    keys: list[str] | None = None,
) -> StreamingQuery:
    """Starts ``df`` with each micro-batch stored in ``collection``; ``keys`` identify a row of a batch."""
    w = (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(collection_writer(collection, sink_format, sink_options, keys))
    )
    return _trigger(w, trigger).start()


def start_segment_query(record_stream, collection, checkpoint, trigger=None, **sink) -> StreamingQuery:
    return start_into_collection(
        segment_updates(record_stream), "customer_segments", collection, checkpoint, "update", trigger, keys=SEGMENT_KEYS, **sink
    )


def start_city_query(record_stream, collection, checkpoint, trigger=None, **sink) -> StreamingQuery:
    return start_into_collection(
        city_updates(record_stream), "city_segments", collection, checkpoint, "update", trigger, keys=CITY_KEYS, **sink
    )


def start_at_risk_query(record_stream, collection, checkpoint, trigger=None, **sink) -> StreamingQuery:
    return start_into_collection(
        at_risk_alerts(record_stream), "at_risk_customers", collection, checkpoint, "append", trigger, **sink
    )


#: So many lines are compressed together.
LINES_AT_ONCE = 20_000


def packed_lines(batch: DataFrame) -> RDD[bytes]:
    """Every row as a line of text, values untruncated; many lines compressed together."""

    def pack(rows: Iterator[Row]) -> Iterator[bytes]:
        lines = (" | ".join("NULL" if v is None else str(v) for v in row) for row in rows)
        while block := list(islice(lines, LINES_AT_ONCE)):
            yield zlib.compress("\n".join(block).encode())

    return batch.rdd.mapPartitions(pack)


def print_batch(batch: DataFrame, batch_id: int) -> None:
    """Prints a whole micro-batch, values untruncated, one row per line.

    Lines are made by the tasks and reach the driver compressed, one partition at a
    time, so a large batch never has to fit in driver memory at once.
    """
    n = batch.count()
    if not n:
        return
    print(f"-- batch {batch_id}: {n} rows")
    print(" | ".join(batch.columns))
    for block in packed_lines(batch).toLocalIterator(prefetchPartitions=False):
        print(zlib.decompress(block).decode())


def start_console_query(
    alerts: DataFrame,
    checkpoint: str,
    trigger: dict | None = None,
    collection: str | None = None,
) -> StreamingQuery:
    """Prints every micro-batch in full; optionally also stores what it printed."""
    store = collection_writer(collection) if collection else None

    def show_and_store(batch: DataFrame, batch_id: int) -> None:
        if store is None:
            print_batch(batch, batch_id)
            return
        batch.persist()
        try:
            print_batch(batch, batch_id)
            store(batch, batch_id)
        finally:
            batch.unpersist()

    w = (
        alerts.writeStream.queryName("console_at_risk")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(show_and_store)
    )
    return _trigger(w, trigger).start()


def run_until_any_ends(queries: list[StreamingQuery], stop_others: bool = False) -> list[StreamingQuery]:
    """Blocks until one of ``queries`` ends; a failure in it is raised.

    A service (``stop_others=True``) then stops the rest, as one process
    ending all its queries would.  A bounded run (``availableNow``) waits for
    the rest to finish their own input.  Other queries of the session, running or
    ended, play no part.
    """
    while queries and all(q.isActive for q in queries):
        queries[0].awaitTermination(1)
    if stop_others:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        q.awaitTermination()
    return queries


def start_console_sink(df: DataFrame, checkpoint: str, output_mode: str = "append",
                       trigger: dict | None = None, rows_per_batch: int = 2**31 - 1) -> StreamingQuery:
    """Spark's console sink, untruncated, with its own checkpoint."""
    w = (
        df.writeStream.outputMode(output_mode)
        .format("console")
        .option("truncate", "false")
        .option("numRows", str(rows_per_batch))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(w, trigger).start()


def print_frame(df: DataFrame, rows: int = 2**31 - 1) -> None:
    """Prints a bounded frame (one batch of anomalies, a report) untruncated."""
    df.write.format("console").option("truncate", "false").option("numRows", str(rows)).save()


ACTIVITY_COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField("day", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("messages", T.LongType()),
        T.StructField("avg_total_spend", T.DoubleType()),
        T.StructField("total_items_purchased", T.LongType()),
    ]
)


def daily_city_activity(parsed_stream: DataFrame) -> DataFrame:
    """Messages, mean spend and items per city and UTC day of creation.

    A message counts for its day however late it comes, so the result does not
    depend on how messages fall into batches.  State is one small row per day and
    city.
    """
    day = F.window("timestamp", "1 day")["start"].alias("day")
    return parsed_stream.groupBy(day, "city").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("total_spend").alias("avg_total_spend"),
        F.sum(F.col("items_purchased").cast("bigint")).alias("total_items_purchased"),
    )


def start_activity_query(parsed_stream, collection, checkpoint, trigger=None, **sink) -> StreamingQuery:
    return start_into_collection(
        daily_city_activity(parsed_stream), "daily_city_activity", collection, checkpoint, "update", trigger, keys=["day", "city"], **sink
    )
