"""Hand-written boundary cases of the per-row rules."""

import math

from retailscope.functions.labels import age_group, membership_code, satisfaction_from_rating
from retailscope.operators import records, segments
from tests.rows import record, records_df


def test_age_boundaries(spark):
    df = spark.createDataFrame([(34,), (35,), (50,), (51,), (None,), (0,), (131,)], "age int")
    got = [r[0] for r in df.select(age_group("age")).collect()]
    assert got == ["Under 35", "Between 35-50", "Between 35-50", "Over 50", "Over 50", "Under 35", "Over 50"]


def test_risk_boundaries(spark):
    rows = [
        record(customer_id=1, days_since_last_purchase=30, satisfaction_level="Unsatisfied"),
        record(customer_id=2, days_since_last_purchase=31, satisfaction_level="Unsatisfied"),
        record(customer_id=3, days_since_last_purchase=31, satisfaction_level="Neutral"),
        record(customer_id=4, days_since_last_purchase=31, satisfaction_level=None),
        record(customer_id=5, days_since_last_purchase=None, satisfaction_level="Unsatisfied"),
        record(customer_id=6, days_since_last_purchase=90, satisfaction_level="unsatisfied"),
        record(customer_id=7, days_since_last_purchase=90, satisfaction_level="Unsatisfied "),
    ]
    out = records.at_risk_customers(records_df(spark, rows))
    assert [r["customer_id"] for r in out.collect()] == [2]
    assert out.columns == records_df(spark, rows).columns


def test_rating_rule(spark):
    df = spark.createDataFrame([(3.9,), (4.0,), (4.1,), (None,), (float("nan"),)], "r double")
    got = [r[0] for r in df.select(satisfaction_from_rating("r")).collect()]
    assert got == ["Unsatisfied", "Neutral", "Satisfied", None, None]


def test_unknown_tier_is_null(spark):
    df = spark.createDataFrame([("Bronze",), ("Silver",), ("Gold",), ("Platinum",), ("gold",), (None,)], "t string")
    assert [r[0] for r in df.select(membership_code("t")).collect()] == [0, 1, 2, None, None, None]


def test_segment_nan_and_nulls(spark):
    rows = [
        record(customer_id=1, city="A", total_spend=10.0, items_purchased=1),
        record(customer_id=2, city="A", total_spend=float("nan"), items_purchased=None),
        record(customer_id=3, city="B", total_spend=None, items_purchased=None),
        record(customer_id=4, city=None, total_spend=5.0, items_purchased=2),
        record(customer_id=5, city="a", total_spend=7.0, items_purchased=3),
    ]
    out = {r["city"]: r for r in segments.city_segments(records_df(spark, rows)).collect()}
    assert math.isnan(out["A"]["avg_total_spend"]) and out["A"]["total_items_purchased"] == 1
    assert out["B"]["avg_total_spend"] is None and out["B"]["total_items_purchased"] is None
    assert out[None]["avg_total_spend"] == 5.0
    assert out["a"]["total_items_purchased"] == 3


def test_weighted_mean_over_cities(spark):
    rows = [record(customer_id=1, city="X", total_spend=100.0)] + [
        record(customer_id=i, city="Y", total_spend=200.0) for i in (2, 3, 4)
    ]
    segs = segments.customer_segments(records_df(spark, rows), with_counts=True)
    out = segments.weighted_spend_by(segs, ["membership_type", "age_group"]).collect()
    assert len(out) == 1 and out[0]["avg_total_spend"] == 175.0


def test_label_rule_agreement_empty(spark):
    df = records_df(spark, [record(satisfaction_level=None)])
    r = records.label_rule_agreement(df).first()
    assert r["rows_compared"] == 0 and r["agreement_share"] is None


def test_preview_fewer_rows_than_n(spark):
    df = records_df(spark, [record(customer_id=3), record(customer_id=1)])
    assert [r["customer_id"] for r in records.preview(df, 20).collect()] == [1, 3]


def test_complete_records_keep_odd_values(spark):
    rows = [
        record(customer_id=None, membership_type="Platinum", age=0, city=" Lakehaven"),
        record(customer_id=2, average_rating=float("nan")),
        record(customer_id=3, gender=None),
    ]
    out = records.complete_records(records_df(spark, rows)).collect()
    assert len(out) == 1 and out[0]["customer_id"] is None


def test_rules_match_plain_python_on_random_values(spark):
    import random

    rng = random.Random(13)
    tiers = ["Bronze", "Silver", "Gold", "gold", "Platinum", " Gold", "", None]
    rows = []
    for i in range(500):
        age = rng.choice([None, rng.randint(-5, 140), 34, 35, 50, 51])
        rating = rng.choice([None, float("nan"), 4.0, round(rng.uniform(0.5, 5.5), 1)])
        rows.append((i, age, rng.choice(tiers), rating))
    df = spark.createDataFrame(rows, "i long, age int, tier string, rating double")
    out = df.select(
        "i", age_group("age").alias("g"), membership_code("tier").alias("c"), satisfaction_from_rating("rating").alias("s")
    ).orderBy("i").collect()

    def band(a):
        if a is not None and a < 35:
            return "Under 35"
        if a is not None and 35 <= a <= 50:
            return "Between 35-50"
        return "Over 50"

    def level(r):
        if r is None or math.isnan(r):
            return None
        return "Satisfied" if r > 4.0 else "Neutral" if r == 4.0 else "Unsatisfied"

    for (i, age, tier, rating), r in zip(rows, out):
        assert r["g"] == band(age)
        assert r["c"] == {"Bronze": 0, "Silver": 1, "Gold": 2}.get(tier)
        assert r["s"] == level(rating)
