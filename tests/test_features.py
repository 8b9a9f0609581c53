"""Feature preprocessing, the split and the projection."""

import numpy as np
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from retailscope.operators import features, label_index, split
from retailscope.plans import modelling
from tests.rows import record, records_df


def test_index_order_and_unseen(spark):
    rows = [record(customer_id=i, city=c) for i, c in enumerate(["b", "a", "c", "c"])]
    model = features.fit_preprocessing(records_df(spark, rows))
    probe = [record(customer_id=10 + i, city=c) for i, c in enumerate(["c", "a", "b", "z", None])]
    out = model.stages[0].transform(records_df(spark, probe)).orderBy("customer_id")
    assert [r["city_index"] for r in out.collect()] == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_scaling_without_centring(spark):
    df = spark.createDataFrame([(10.0, 5.0), (12.0, 5.0), (14.0, 5.0)], "a double, b double")
    from pyspark.ml.feature import VectorAssembler

    v = VectorAssembler(inputCols=["a", "b"], outputCol="f").transform(df)
    out = features.as_arrays(features.standardize_without_centring(v, "f", "s"), "s").orderBy("a")
    assert [[round(x, 9) for x in r["s"]] for r in out.collect()] == [[5.0, 0.0], [6.0, 0.0], [7.0, 0.0]]


def test_save_load_transforms_the_same(spark, odd, scratch):
    rows = modelling.split_records(spark, odd)
    model = features.fit_preprocessing(rows.where(F.col("split") == "train"))
    features.save_model(model, f"{scratch}/pre")
    loaded = features.load_preprocessing(f"{scratch}/pre")
    a = {r["customer_id"]: r["scaled_features"] for r in features.as_arrays(model.transform(rows), "scaled_features").collect()}
    b = {r["customer_id"]: r["scaled_features"] for r in features.as_arrays(loaded.transform(rows), "scaled_features").collect()}
    assert a == b


def test_saved_fit_is_not_replaced_unless_asked(spark, sf001, scratch):
    import pytest

    rows = modelling.split_records(spark, sf001)
    model = features.fit_preprocessing(rows)
    features.save_model(model, f"{scratch}/pre")
    with pytest.raises(Exception):
        features.save_model(model, f"{scratch}/pre")
    features.save_model(model, f"{scratch}/pre", overwrite=True)


def test_split_ignores_partitioning(spark, odd):
    a = {r["customer_id"]: r["split"] for r in modelling.train_test_split(spark, odd).collect()}
    df = modelling.split_records(spark, odd).repartition(7)
    b = {r["customer_id"]: r["split"] for r in split.with_split(df.drop("split")).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.7 < share < 0.9


def test_ties_between_labels_go_by_bytes(spark):
    # U+FFFD sorts after the emoji in UTF-16 and before it in UTF-8.
    values = ["\U0001f600", "�", "a"]
    model = StringIndexer(inputCol="v", outputCol="i", stringOrderType="frequencyDesc").fit(spark.createDataFrame([(v,) for v in values], "v string"))
    assert model.labels == sorted(values, key=str.encode)


def test_labels_are_ranked_across_partitions(spark):
    # Made-up labels for the test: 30,000 distinct ones, of which some are more frequent.
    rows = spark.range(60_000).selectExpr("concat('c', id % 30000) AS city", "if(id % 3 = 0, NULL, if(id % 3 = 1, 'é', 'Z')) AS gender")
    more = spark.createDataFrame([("c7", "é"), ("c12", "é"), ("c12", None)], "city string, gender string")
    ranks = label_index.rank_labels(rows.union(more), ["city", "gender"])
    got = {(r["column"], r["label"]): r["index"] for r in ranks.collect()}
    order = ["c12", "c7", *sorted(f"c{i}" for i in range(30000) if i not in (7, 12))]
    assert got == {("city", c): float(i) for i, c in enumerate(order)} | {("gender", "é"): 0.0, ("gender", "Z"): 1.0}
    new = spark.createDataFrame([("c7", None), ("?", "Z")], "city string, gender string")
    assert {(r.city_index, r.gender_index) for r in label_index.index_labels(new, ranks, ["city", "gender"]).collect()} == {(1.0, 2.0), (30000.0, 1.0)}
