"""Message parsing and the publish round trip."""

import math

from pyspark.sql import functions as F

from retailscope.schema import RECORD_FIELDS
from retailscope.sources import messages
from retailscope.sources.publish import encode_records, publish
from retailscope.sources.tables import customer_snapshot


def parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "offset long, value string")
    df = df.withColumn("value", F.col("value").cast("binary"))
    return [r.asDict() for r in messages.parse_messages(df, keep=["offset"]).orderBy("offset").collect()]


def test_bad_messages(spark):
    # Made-up payloads for the test: not JSON, a wrong-typed field, a missing
    # field, an extra field, a truncated object and a null value.
    rows = parse(spark, [
        "ping",
        '{"customer_id": 5, "age": "42", "discount_applied": "yes", "city": "Miami"}',
        '{"customer_id": 6, "gender": "Male"}',
        '{"customer_id": 7, "note": "' + "x" * 5000 + '", "city": "\\u00c5sgard"}',
        '{"customer_id": 8, "age": 4',
        None,
        '{"customer_id": 9, "age": 41.5, "total_spend": 12}',
    ])
    assert all(rows[0][f] is None for f in RECORD_FIELDS)
    assert rows[1]["customer_id"] == 5 and rows[1]["age"] is None and rows[1]["discount_applied"] is None
    assert rows[1]["city"] == "Miami"
    assert rows[2]["gender"] == "Male" and rows[2]["age"] is None
    assert rows[3]["city"] == "Åsgard"
    assert all(rows[4][f] is None for f in RECORD_FIELDS)
    assert all(rows[5][f] is None for f in RECORD_FIELDS)
    assert rows[6]["age"] is None and rows[6]["total_spend"] == 12.0


def test_text_must_be_one_json_object(spark):
    # Made-up payloads for the test.
    whole = ['{"customer_id": 1, "total_spend": 2.5}\n', '\t {"customer_id": 1}', '{"customer_id": 1, "city": "],[{}"}', '{"customer_id": 1} \r\n']
    broken = [
        '{"customer_id": 3}{"customer_id": 4}', '{"customer_id": 5} junk }', "{'customer_id': 6}", '{"customer_id": 7},{"customer_id": 8}',
        '{"customer_id": 9}],[{"customer_id": 9}', '{"customer_id": 9},{"a": 1}],[{"customer_id": 9}', '[{"customer_id": 1}]', '{"customer_id": 1}]',
        '{"customer_id": 1},', '{"customer_id": 1', "", " ", "1", "null", '"{}"', '{"customer_id": 1}, 2', '{"total_spend": NaN}',
    ]
    assert [r["customer_id"] for r in parse(spark, whole)] == [1] * len(whole)
    assert all(v is None for r in parse(spark, broken) for f, v in r.items() if f != "offset")
    (r,) = parse(spark, ['{"customer_id": 2, "total_spend": "NaN", "average_rating": "Infinity", "age": 30}'])
    assert (r["customer_id"], r["total_spend"], r["average_rating"], r["age"]) == (2, None, None, 30)


def test_publish_round_trip(spark, odd, scratch):
    snap = customer_snapshot(spark, odd)
    encoded = encode_records(snap)
    topic = f"{scratch}/topic"
    publish(encoded, topic, sink_format="text")
    sent = spark.read.text(topic).select(F.col("value").cast("binary").alias("value"))
    back = messages.records_of(sent)
    want = {r["customer_id"]: r.asDict() for r in snap.collect()}
    got = {r["customer_id"]: r.asDict() for r in back.collect()}
    assert set(got) == set(want)
    for k, rec in want.items():
        for f in RECORD_FIELDS:
            v = rec[f]
            if isinstance(v, float) and math.isnan(v):
                v = None
            assert got[k][f] == v, (k, f)


def test_publish_from_a_stream(spark, odd, scratch):
    snap = customer_snapshot(spark, odd)
    snap.write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(snap.schema).parquet(f"{scratch}/in")
    q = publish(encode_records(stream), f"{scratch}/topic", sink_format="text", checkpoint=f"{scratch}/cp")
    q.processAllAvailable()
    q.stop()
    sent = spark.read.text(f"{scratch}/topic").select(F.col("value").cast("binary").alias("value"))
    assert sorted(r["customer_id"] for r in messages.records_of(sent).collect()) == sorted(
        r["customer_id"] for r in snap.collect()
    )


def test_malformed_messages_can_be_dropped(spark):
    # Made-up payloads for the test.
    df = spark.createDataFrame([(0, "ping"), (1, '{"customer_id": 4}'), (2, None)], "offset long, value string")
    df = df.withColumn("value", F.col("value").cast("binary"))
    kept = messages.parse_messages(df, keep=["offset"], drop_malformed=True).collect()
    assert [r["offset"] for r in kept] == [1]
    assert messages.parse_messages(df, keep=["offset"]).count() == 3


def test_random_payloads_match_python_json(spark):
    import json
    import random

    from retailscope.schema import RECORD_SCHEMA

    rng = random.Random(21)
    kinds = [
        lambda: rng.randint(-10, 10**6), lambda: rng.randint(2**31, 2**40), lambda: round(rng.uniform(-5, 5), 2),
        lambda: str(rng.randint(0, 99)), lambda: rng.choice([True, False]), lambda: None,
        lambda: "Åsa " + str(rng.randint(0, 9)), lambda: [1, 2], lambda: {"x": 1},
    ]
    texts = []
    for _ in range(400):
        obj = {f.name: rng.choice(kinds)() for f in RECORD_SCHEMA.fields if rng.random() < 0.8}
        text = json.dumps(obj, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.05:
            text = text[: rng.randint(0, len(text) - 1)]  # cut short, made up for the test
        texts.append(text)
    got = parse(spark, texts)

    def expect(text):
        try:
            obj = json.loads(text)
        except ValueError:
            return None
        return obj if isinstance(obj, dict) else None

    for text, row in zip(texts, got):
        obj = expect(text)
        for f in RECORD_SCHEMA.fields:
            kind = f.dataType.simpleString()
            v = None if obj is None else obj.get(f.name)
            if kind in ("bigint", "int"):
                limit = 2**63 if kind == "bigint" else 2**31
                want = v if isinstance(v, int) and not isinstance(v, bool) and -limit <= v < limit else None
            elif kind == "double":
                want = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            elif kind == "boolean":
                want = v if isinstance(v, bool) else None
            else:
                if v is not None and not isinstance(v, str):
                    continue
                want = v
            assert row[f.name] == want, (text, f.name, row[f.name], want)
