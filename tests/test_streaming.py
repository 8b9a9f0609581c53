"""Streams equal batch results across micro-batches, restarts and replays."""

import datetime as dt
import os
import threading
import time

from pyspark.sql import functions as F

from retailscope.operators import segments
from retailscope.plans import streams
from retailscope.schema import MESSAGE_SCHEMA, SEGMENT_KEYS
from retailscope.sources import collections, messages
from retailscope.sources.tables import read_table
from retailscope.streaming import queries as sq
from tests.compare import assert_same_rows
from tests.rows import record, records_df


def stage_file(df, path):
    """Writes ``df`` as one Parquet file at ``path``."""
    out = f"{path}._write"
    df.coalesce(1).write.parquet(out)
    written = [f for f in os.listdir(out) if f.endswith(".parquet")]
    os.rename(f"{out}/{written[0]}", path)


def write_message_files(spark, data_dir, target, parts):
    """Splits the stored topic into ``parts`` files, oldest first."""
    msgs = read_table(spark, data_dir, "behavior_messages")
    os.makedirs(target, exist_ok=True)
    tagged = msgs.withColumn("_part", F.pmod(F.col("offset"), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = f"{target}/part_{p}.parquet"
        stage_file(tagged.where(F.col("_part") == p).drop("_part"), path)
        paths.append(path)
        time.sleep(0.05)
    return paths


def run(spark, source_dir, collection, checkpoint, start):
    stream = messages.records_of(messages.stored_messages_stream(spark, source_dir, max_files_per_trigger=1))
    q = start(stream, collection, checkpoint, {"availableNow": True})
    q.awaitTermination()


def test_segments_stream_equals_batch_across_restart(spark, odd, scratch):
    staged = write_message_files(spark, odd, f"{scratch}/staged", 4)
    source = f"{scratch}/source"
    os.makedirs(source)
    collection, checkpoint = f"{scratch}/segments", f"{scratch}/cp"
    for p in staged[:2]:
        os.rename(p, f"{source}/{os.path.basename(p)}")
    run(spark, source, collection, checkpoint, sq.start_segment_query)
    first_batches = collections.read_history(spark, collection, sq.SEGMENT_COLLECTION_SCHEMA).select("batch_id").distinct().count()
    assert first_batches == 2
    for p in staged[2:]:
        os.rename(p, f"{source}/{os.path.basename(p)}")
    run(spark, source, collection, checkpoint, sq.start_segment_query)

    latest = collections.read_latest(spark, collection, sq.SEGMENT_COLLECTION_SCHEMA, SEGMENT_KEYS)
    batch = segments.customer_segments(messages.records_of(read_table(spark, odd, "behavior_messages")), with_counts=True)
    got = {tuple(r[k] for k in SEGMENT_KEYS): r for r in latest.collect()}
    want = {tuple(r[k] for k in SEGMENT_KEYS): r for r in batch.collect()}
    assert set(got) == set(want)
    for k, r in want.items():
        assert got[k]["total_items_purchased"] == r["total_items_purchased"]
        assert got[k]["spend_count"] == r["spend_count"]
        if r["avg_total_spend"] is None:
            assert got[k]["avg_total_spend"] is None
        else:
            assert abs(got[k]["avg_total_spend"] - r["avg_total_spend"]) < 1e-6
    history = collections.read_history(spark, collection, sq.SEGMENT_COLLECTION_SCHEMA)
    assert history.select("batch_id").distinct().count() == 4


def test_at_risk_stream_equals_batch(spark, odd, scratch):
    staged = write_message_files(spark, odd, f"{scratch}/source", 3)
    assert len(staged) == 3
    collection = f"{scratch}/at_risk"
    run(spark, f"{scratch}/source", collection, f"{scratch}/cp", sq.start_at_risk_query)
    from retailscope.plans.streams import MESSAGE_AT_RISK_SQL

    hist = collections.read_history(spark, collection, sq.AT_RISK_COLLECTION_SCHEMA).drop("batch_id")
    assert_same_rows(hist, odd, MESSAGE_AT_RISK_SQL)


def test_replayed_batch_keeps_one_copy(spark, scratch):
    df = records_df(spark, [record(customer_id=1), record(customer_id=2)]).select("customer_id", "city")
    path = f"{scratch}/coll"
    collections.write_batch(df, 3, path)
    collections.write_batch(df, 3, path)
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("city", T.StringType())])
    assert collections.read_history(spark, path, schema).count() == 2


def test_updates_history_and_latest(spark, scratch):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("city", T.StringType()), T.StructField("total_items_purchased", T.LongType())])
    path = f"{scratch}/updates"
    source = f"{scratch}/in"
    os.makedirs(source)
    for i, items in enumerate([1, 2]):
        stage_file(records_df(spark, [record(customer_id=i, city=None, items_purchased=items)]), f"{source}/f{i}.parquet")
        time.sleep(0.05)
    stream = spark.readStream.schema(records_df(spark, []).schema).option("maxFilesPerTrigger", 1).parquet(source)
    agg = segments.city_segments(stream).select("city", "total_items_purchased")
    q = sq.start_into_collection(agg, "updates", path, f"{scratch}/cp", "update", {"availableNow": True})
    q.awaitTermination()
    hist = collections.read_history(spark, path, schema).orderBy("batch_id").collect()
    assert [r["total_items_purchased"] for r in hist] == [1, 3]
    latest = collections.latest_per_key(collections.read_history(spark, path, schema), ["city"]).collect()
    assert len(latest) == 1 and latest[0]["city"] is None and latest[0]["total_items_purchased"] == 3


def test_empty_batch_writes_nothing(spark, scratch):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("city", T.StringType())])
    empty = spark.createDataFrame([], schema)
    collections.write_batch(empty, 0, f"{scratch}/empty")
    assert collections.read_history(spark, f"{scratch}/empty", schema).count() == 0


def test_printed_lines_reach_the_driver_compressed(spark, capsys):
    columns = ["id", "CASE WHEN id % 3 > 0 THEN 'Städtchen' END AS city", "id / 8 AS spend"]
    batch = spark.range(0, 50_000, 1, 2).selectExpr(*columns)
    lines = [f"{i} | {'Städtchen' if i % 3 else 'NULL'} | {i / 8}" for i in range(50_000)]
    sq.print_batch(batch, 7)
    assert capsys.readouterr().out.splitlines() == ["-- batch 7: 50000 rows", "id | city | spend", *lines]
    blocks = sq.packed_lines(batch).collect()
    assert len(blocks) == 4 and sum(map(len, blocks)) < len("\n".join(lines)) / 3


def test_console_prints_every_batch(spark, odd, scratch, capsys):
    write_message_files(spark, odd, f"{scratch}/source", 2)
    stream = sq.at_risk_alerts(messages.records_of(
        messages.stored_messages_stream(spark, f"{scratch}/source", max_files_per_trigger=1)))
    q = sq.start_console_query(stream, f"{scratch}/cp", {"availableNow": True}, collection=f"{scratch}/printed")
    q.awaitTermination()
    printed = collections.read_history(spark, f"{scratch}/printed", sq.AT_RISK_COLLECTION_SCHEMA)
    assert printed.select("batch_id").distinct().count() == 2


def test_service_stops_the_rest_when_one_ends(spark, odd, scratch):
    write_message_files(spark, odd, f"{scratch}/source", 2)
    stream = lambda: messages.records_of(messages.stored_messages_stream(spark, f"{scratch}/source", 1))
    endless = {"processingTime": "1 second"}
    earlier = sq.start_at_risk_query(stream(), f"{scratch}/e", f"{scratch}/cp_e", {"availableNow": True})
    earlier.awaitTermination()
    first = sq.start_at_risk_query(stream(), f"{scratch}/a", f"{scratch}/cp_a", endless)
    second = sq.start_city_query(stream(), f"{scratch}/c", f"{scratch}/cp_c", endless)
    service = threading.Thread(target=sq.run_until_any_ends, args=([first, second], True))
    service.start()
    service.join(5)
    assert service.is_alive() and first.isActive and second.isActive
    first.stop()
    service.join(60)
    assert not service.is_alive() and not second.isActive


def message(offset, day, city):
    """A made-up message for the test."""
    body = '{"customer_id": %d, "city": "%s", "total_spend": 10.0, "items_purchased": 1}' % (offset, city)
    return (None, bytearray(body.encode()), "t", 0, offset, dt.datetime(2026, 10, day, 12), 0)


def test_messages_count_however_late(spark, scratch):
    os.makedirs(f"{scratch}/source")
    for i, rows in enumerate([[message(1, 20, "A")], [message(2, 21, "A")], [message(3, 10, "A"), message(4, 21, "A")]]):
        stage_file(spark.createDataFrame(rows, MESSAGE_SCHEMA), f"{scratch}/source/b{i}.parquet")
        time.sleep(0.05)
    parsed = messages.parse_messages(messages.stored_messages_stream(spark, f"{scratch}/source", 1), keep=["timestamp"])
    q = sq.start_activity_query(parsed, f"{scratch}/activity", f"{scratch}/cp", {"availableNow": True})
    q.awaitTermination()
    hist = collections.read_history(spark, f"{scratch}/activity", sq.ACTIVITY_COLLECTION_SCHEMA)
    latest = {(r["day"].day, r["city"]): r["messages"] for r in collections.latest_per_key(hist, ["day", "city"]).collect()}
    assert latest == {(20, "A"): 1, (21, "A"): 2, (10, "A"): 1}


def test_jobs_read_a_topic_in_steps_and_from_a_position(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 2)
    for i in range(5):
        spark.createDataFrame([message(i, 10 + i, "A")], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/behavior_messages.parquet")
    batches = {r["batch_id"]: r["total_items_purchased"] for r in streams.segment_changelog(spark, scratch).collect()}
    assert batches == {0: 2, 1: 4, 2: 5}
    start = int(dt.datetime(2026, 10, 13, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert streams.message_stream(spark, scratch, start).isStreaming
    everything = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/behavior_messages.parquet")
    monkeypatch.setattr(messages, "stored_messages_stream", lambda *_: everything)
    assert {r["offset"] for r in streams.message_stream(spark, scratch, start).collect()} == {3, 4}


def test_document_ids_tell_equal_rows_apart_and_survive_a_replay(spark):
    rows = [(1, "Oslo", None), (1, "Oslo", None), (2, "Bree", 1.5)]
    batch = spark.createDataFrame(rows, "customer_id long, city string, total_spend double")
    ids = lambda df, *a: sorted(r["_id"] for r in collections.with_document_ids(df, *a).collect())
    assert len(set(ids(batch, 7))) == 3 and ids(batch, 7) == ids(batch.repartition(3), 7)
    assert not set(ids(batch, 7)) & set(ids(batch, 8))
    changed = batch.withColumn("total_spend", F.col("total_spend") + 1e-12)
    assert ids(batch, 7, ["customer_id", "city"]) == ids(changed, 7, ["customer_id", "city"])


def test_batch_replayed_after_a_crash_is_stored_once(spark, odd, scratch):
    from retailscope.plans.streams import MESSAGE_AT_RISK_SQL

    write_message_files(spark, odd, f"{scratch}/source", 2)
    collection, cp = f"{scratch}/at_risk", f"{scratch}/cp"
    run(spark, f"{scratch}/source", collection, cp, sq.start_at_risk_query)
    # Losing the last commit record is what a crash between the write and the
    # commit leaves behind; the restarted query runs that batch again.
    os.remove(f"{cp}/commits/1")
    if os.path.exists(f"{cp}/commits/.1.crc"):
        os.remove(f"{cp}/commits/.1.crc")
    run(spark, f"{scratch}/source", collection, cp, sq.start_at_risk_query)
    hist = collections.read_history(spark, collection, sq.AT_RISK_COLLECTION_SCHEMA)
    assert sorted(r["batch_id"] for r in hist.select("batch_id").distinct().collect()) == [0, 1]
    assert_same_rows(hist.drop("batch_id"), odd, MESSAGE_AT_RISK_SQL)


def test_snapshot_reader_equals_full_read(spark, scratch):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("city", T.StringType()), T.StructField("total_items_purchased", T.LongType())])
    path = f"{scratch}/coll"
    versions = [[("A", 1), (None, 5)], [("A", 3)], [("B", 2), (None, 6)]]
    for batch_id, rows in enumerate(versions[:2]):
        collections.write_batch(spark.createDataFrame(rows, schema), batch_id, path)
    upto = collections.write_snapshot(spark, path, schema, ["city"], f"{scratch}/snap")
    assert upto == 1
    collections.write_batch(spark.createDataFrame(versions[2], schema), 2, path)
    fast = collections.read_latest_from_snapshot(spark, path, schema, ["city"], f"{scratch}/snap", upto)
    full = collections.read_latest(spark, path, schema, ["city"])
    def rows(df):
        return sorted((r["city"] or "", r["total_items_purchased"]) for r in df.collect())

    assert rows(fast) == rows(full) == [("", 6), ("A", 3), ("B", 2)]
    recent = collections.read_history(spark, path, schema).where(F.col("batch_id") > upto)
    assert "PartitionFilters: [isnotnull(batch_id" in recent._jdf.queryExecution().simpleString()
