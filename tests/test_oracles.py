"""Batch queries against DuckDB SQL stating their results on the small and the odd tables."""

import pytest

from retailscope.plans import  exports, streams


def test_dashboard_views_cover_the_three_reports(spark, sf001):
    views = streams.dashboard_refresh(spark, sf001)
    counts = {r["view"]: r["count"] for r in views.groupBy("view").count().collect()}
    assert counts["spend_by_membership_age"] == streams.report_spend_by_membership_age(spark, sf001).count()
    assert counts["items_by_city"] == streams.report_items_by_city(spark, sf001).count()
    assert counts["at_risk_points"] == streams.report_at_risk_points(spark, sf001).count()


def test_load_customer_exports_stores_every_data_line(spark, odd):
    stored = exports.load_customer_exports(spark, odd)
    assert stored.count() == exports.export_rows(spark, odd).count()
    assert stored.select("file_name", "line_no").distinct().count() == stored.count()


def test_resent_messages_against_python(spark, odd):
    from collections import Counter

    from retailscope.sources.tables import read_table

    rows = read_table(spark, odd, "behavior_messages").select("topic", "partition", "value").collect()
    per = {}
    for r in rows:
        if r["value"] is not None:
            per.setdefault((r["topic"], r["partition"]), Counter())[bytes(r["value"])] += 1
    got = {(r["topic"], r["partition"]): r for r in streams.resent_messages(spark, odd).collect()}
    assert set(got) == set(per)
    for k, c in per.items():
        assert got[k]["messages_with_payload"] == sum(c.values())
        assert got[k]["distinct_payloads"] == len(c)
        assert got[k]["resent_copies"] == sum(v - 1 for v in c.values())
