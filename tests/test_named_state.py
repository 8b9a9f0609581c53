"""Stream jobs that continue under a name, merged collections and the monthly dashboard."""

import os

import pytest
from pyspark.sql import functions as F

from retailscope.plans import scheduled, streams
from retailscope.sources import collections
from retailscope.sources.tables import read_table
from retailscope.workspace import StateInUse, owned, state_dir
from tests.compare import assert_same_rows


def add_messages(spark, source, folder, remainder):
    part = read_table(spark, source, "behavior_messages").where(F.col("offset") % 2 == remainder)
    part.write.mode("append").parquet(f"{folder}/behavior_messages.parquet")


def test_named_job_prints_each_message_once(spark, sf001, scratch, capsys):
    add_messages(spark, sf001, scratch, 0)
    name = os.path.basename(scratch)
    run = lambda: streams.console_at_risk_stream(spark, scratch, state=name)
    rows = lambda text: [line for line in text.splitlines() if line.count(" | ") == 4 and "customer_id" not in line]
    first = run().count()
    assert len(rows(capsys.readouterr().out)) == first > 0
    add_messages(spark, sf001, scratch, 1)
    both = run()
    assert len(rows(capsys.readouterr().out)) == both.count() - first > 0
    assert_same_rows(both, sf001, streams.MESSAGE_AT_RISK_SQL)
    assert run().count() == both.count() and not rows(capsys.readouterr().out)


def test_named_service_continues_and_is_read_without_a_stream(spark, sf001, scratch):
    name = os.path.basename(scratch)
    for remainder in (0, 1):
        add_messages(spark, sf001, scratch, remainder)
        views = streams.dashboard_refresh(spark, scratch, state=name)
    assert_same_rows(views, sf001, streams.DASHBOARD_VIEWS_SQL)
    with owned(spark, state_dir(spark, name)):
        with pytest.raises(StateInUse):
            streams.dashboard_refresh(spark, scratch, state=name)
        assert_same_rows(streams.stored_dashboard(spark, name), sf001, streams.DASHBOARD_VIEWS_SQL)
    with owned(spark, state_dir(spark, name)):
        with owned(spark, state_dir(spark, name), take_over=True):
            pass


def test_names_of_state(spark):
    for name in ("", "../x", "a/b", ".hidden"):
        with pytest.raises(ValueError):
            state_dir(spark, name)


def test_merged_batches_keep_history_and_latest_rows(spark, scratch):
    path = f"{scratch}/c"
    schema = spark.createDataFrame([], "city string, n long").schema
    ids = [b for b in range(30) if b not in (4, 9, 10, 11)]  # empty batches store nothing
    expected = []
    for b in ids:
        rows = [("a", b), (None, -b)] if b % 2 else [("a", b)]
        expected += [(*r, b) for r in rows]
        collections.write_batch(spark.createDataFrame(rows, schema), b, path)
        if b in (5, 13, 29):
            collections.keep_latest(spark, path, schema, ["city"])
            collections.merge_batches(spark, path, schema, width=3)
            history = collections.read_history(spark, path, schema)
            assert sorted(map(repr, map(tuple, history.collect()))) == sorted(map(repr, expected))
            latest = {r.city: r.n for r in collections.read_latest(spark, path, schema, ["city"]).collect()}
            assert latest == {"a": b, None: -(b if b % 2 else b - 1)}
    history, latest = collections.read_history(spark, path, schema), collections.read_latest(spark, path, schema, ["city"])
    folders = lambda df: {os.path.dirname(f) for f in df.inputFiles()}
    assert len(folders(history)) <= 2 * 3 + 1 and len(folders(latest)) <= 2
    assert collections.merge_batches(spark, path, schema, width=3) == 0
    unread = collections.merged_batches(spark, path)
    assert len(unread) >= 23 and not {f.removeprefix("file:") for f in folders(history)} & set(unread)
    assert collections.read_history(spark, f"{scratch}/none", schema).count() == 0
    assert collections.merge_batches(spark, f"{scratch}/none", schema) == 0


@pytest.mark.parametrize("data", ["odd", "sf001"])
def test_monthly_dashboard_equals_sql(spark, data, request):
    folder = request.getfixturevalue(data)
    assert assert_same_rows(scheduled.scheduled_dashboard(spark, folder), folder, scheduled.CITY_FIGURES_BY_MONTH_SQL) > 0
