"""CSV files, console sinks and small row operators."""

import math
import os
import random

from pyspark.sql import functions as F

from retailscope.operators import records
from retailscope.schema import RECORD_FIELDS
from retailscope.sources.csv_files import read_customer_csv, read_lines, write_customer_csv
from retailscope.sources.tables import customer_snapshot
from retailscope.streaming import queries as sq
from tests.rows import record, records_df


def test_csv_round_trip_keeps_nulls(spark, odd, scratch):
    snap = customer_snapshot(spark, odd).select(*RECORD_FIELDS)
    write_customer_csv(snap, f"{scratch}/csv")
    back = {r["customer_id"]: r.asDict() for r in read_customer_csv(spark, f"{scratch}/csv").collect()}
    for r in snap.collect():
        got = back[r["customer_id"]]
        for f in RECORD_FIELDS:
            want = r[f]
            if isinstance(want, float) and math.isnan(want):
                assert math.isnan(got[f])
            elif want == "":
                assert got[f] is None
            else:
                assert got[f] == want, (f, got[f], want)


def test_csv_inferred_types(spark, scratch):
    df = records_df(spark, [record(customer_id=1), record(customer_id=2, age=None)])
    write_customer_csv(df, f"{scratch}/csv")
    inferred = dict(read_customer_csv(spark, f"{scratch}/csv", infer_schema=True).dtypes)
    assert inferred["age"] == "int" and inferred["discount_applied"] == "boolean"


def test_label_and_not_null_filters(spark):
    df = spark.createDataFrame([(1, 0, 1.0), (2, 1, None), (3, 1, 2.0)], "id long, cluster int, label double")
    assert [r["id"] for r in records.filter_by_label(df, "cluster", 1).collect()] == [2, 3]
    assert [r["id"] for r in records.filter_not_null(df, ["cluster", "label"]).collect()] == [1, 3]


def test_attach_scores_on_a_real_key(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "customer_id long, city string")
    scores = spark.createDataFrame([(3, -1), (1, 1)], "customer_id long, anomaly int").repartition(3)
    out = records.attach_scores(rows.repartition(2), scores, ["customer_id"])
    assert sorted((r["customer_id"], r["anomaly"]) for r in out.collect()) == [(1, 1), (3, -1)]


def test_console_sinks_take_every_row(spark, scratch, capsys):
    df = spark.range(30).select(F.col("id"), F.repeat(F.lit("x"), 40).alias("wide"))
    sq.print_frame(df)
    src = f"{scratch}/in"
    df.write.parquet(src)
    stream = spark.readStream.schema(df.schema).parquet(src)
    q = sq.start_console_sink(stream, f"{scratch}/cp", trigger={"availableNow": True})
    q.awaitTermination()
    assert sum(p["numInputRows"] for p in q.recentProgress) == 30
    sq.print_batch(df, 7)
    out = capsys.readouterr().out
    assert "-- batch 7: 30 rows" in out and out.count("x" * 40) == 30


def test_csv_round_trip_of_any_text(spark, scratch):
    # Made-up texts for the test.
    rng = random.Random(1)
    pieces = ['"', '""', ",", "\\", "\n", "\r\n", "\r", " ", "\t", "null", "NaN", "é漢😀", "#", "a", "'", ";", '\\"']
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 6))) for _ in range(800)] + ["null", "NaN", "city", "", None, " ", "x" * 200_000]
    rows = [record(customer_id=i, city=t, gender=texts[-1 - i], total_spend=rng.choice([0.1 + i, float("nan"), None, 1e300])) for i, t in enumerate(texts)]
    df = records_df(spark, rows).repartition(3)
    write_customer_csv(df, f"{scratch}/csv")
    back = {r["customer_id"]: tuple(r) for r in read_customer_csv(spark, f"{scratch}/csv").collect()}
    expected = {r[0]: tuple(None if v == "" else v for v in r) for r in rows}
    assert {k: repr(v) for k, v in back.items()} == {k: repr(v) for k, v in expected.items()}


def test_csv_file_is_split_among_tasks(spark, scratch):
    # Made-up texts for the test: many records cross the blocks of the one file.
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "\n", '"', ",", "b\r\n", " "], k=rng.choice([1, 5, 400]))) for _ in range(300)]
    rows = [record(customer_id=i, city=t, satisfaction_level=None) for i, t in enumerate(texts)]
    write_customer_csv(records_df(spark, rows).coalesce(1), f"{scratch}/csv")
    expected = sorted(map(repr, rows))
    for size in ("128m", "7000", "150"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            read = read_customer_csv(spark, f"{scratch}/csv")
            tasks = read_lines(spark, f"{scratch}/csv").rdd.getNumPartitions()
            assert tasks > 1
            assert sorted(repr(tuple(r)) for r in read.collect()) == expected
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")


def test_csv_headers_name_the_fields(spark, scratch):
    # Made-up files for the test: reordered, quoted, with carriage returns and with a field missing.
    files = {
        "a.csv": 'gender,customer_id,city\nFemale,7,"Lake\nhaven"\n',
        "b.csv": '"customer_id","gender","total_spend"\r\n8,"Ma""le",Infinity\r\n',
        "c.csv": "city,age\n",
        "d.csv": 'customer_id,city\n9,"left open\n10,x\n',
        "e.csv": "",
    }
    os.makedirs(f"{scratch}/csv")
    for name, text in files.items():
        with open(f"{scratch}/csv/{name}", "w", newline="") as f:
            f.write(text)
    got = {r.customer_id: (r.gender, r.city, r.total_spend, r.age) for r in read_customer_csv(spark, f"{scratch}/csv").collect()}
    assert got == {7: ("Female", "Lake\nhaven", None, None), 8: ('Ma"le', None, math.inf, None), 9: (None, "left open\n10,x\n", None, None)} or got == {
        7: ("Female", "Lake\nhaven", None, None), 8: ('Ma"le', None, math.inf, None), 9: (None, "left open\n10,x", None, None)}
