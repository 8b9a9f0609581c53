from pyspark.sql import functions as F

from retailscope.llm.store import likely_among


def test_rows_without_a_partner_mostly_go_before_a_join(spark):
    rows = spark.range(-20_000, 20_000).withColumn("twice", F.col("id") * 2)
    keys = spark.range(-60_000, 60_000, 300).select(F.col("id").alias("key")).union(spark.createDataFrame([(2,), (2,)], "key long"))
    kept = likely_among(rows, "twice", keys, "key")
    assert kept.columns == rows.columns
    got = [r.twice for r in kept.collect()]
    partners = {2, *(n for n in range(-60_000, 60_000, 300) if -40_000 <= n < 40_000)}
    assert partners <= set(got) and len(partners) <= len(got) <= len(partners) + 10
    assert likely_among(rows, "twice", keys.limit(0), "key").isEmpty()
