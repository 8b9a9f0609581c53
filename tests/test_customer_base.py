"""Unified spellings, relative scores and retention against SQL and small made-up rows."""

import math

import pytest
from pyspark.sql import functions as F

from retailscope.operators.scores import relative_scores
from retailscope.operators.spellings import unify_spellings
from retailscope.plans import customer_base as jobs
from tests.compare import assert_same_rows


@pytest.mark.parametrize("data", ["odd", "sf01"])
@pytest.mark.parametrize("job, sql", [
    (jobs.unify_spellings, jobs.UNIFIED_CUSTOMERS_SQL), (jobs.rfm_scores, jobs.RFM_SCORES_SQL), (jobs.customer_retention, jobs.CUSTOMER_RETENTION_SQL),
])
def test_jobs_equal_sql(spark, data, job, sql, request):
    folder = request.getfixturevalue(data)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_most_frequent_spelling_wins(spark):
    # Made-up names for the test, with several kinds of white space.
    values = ["Oslo"] * 3 + [" oslo", "OSLO ", "new  York", "New York", "New York ", "b", "B", None, "", " ", "É", "é", "é"]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "city string, i int").repartition(4)
    once = unify_spellings(df, ["city"])
    got = [r.city for r in once.orderBy("i").collect()]
    assert got == ["Oslo"] * 5 + ["New York"] * 3 + ["B", "B", None, "", "", "é", "é", "é"]
    assert [r.city for r in unify_spellings(once, ["city"]).orderBy("i").collect()] == got


@pytest.mark.parametrize("values", [[1.0], [2.0, 2.0], [3.0, 1.0, 2.0, 2.0, 5.0, 4.0], list(range(10)), [0.1 * (i * 37 % 101) for i in range(1003)], []])
def test_scores_count_the_worse_rows(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = sorted((r.v, r.s) for r in relative_scores(df, {"s": F.col("v")}).collect())
    assert got == sorted((float(v), 1 + math.floor(5 * sum(w < v for w in values) / len(values))) for v in values)
