"""Jobs that combine others, against the jobs and models they are made of."""

import json

import numpy as np
import pytest
from retailscope.operators.features import load_preprocessing
from retailscope.plans import  exports
from retailscope.plans.exports import CUSTOMER_CSV_ROWS_SQL
from tests.compare import assert_same_rows


def rows(df):
    return sorted(json.dumps(r.asDict(recursive=True), sort_keys=True, default=str) for r in df.collect())


def test_csv_files_hold_the_customer_table(spark, odd):
    assert assert_same_rows(exports.customer_csv_files(spark, odd), odd, CUSTOMER_CSV_ROWS_SQL) > 0
