"""Scores that place each row among all others."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.operators.quantiles import exact_quantiles


def relative_scores(df: DataFrame, goods: dict[str, Column], most: int = 5) -> DataFrame:
    """``df`` with a column per entry of ``goods``, from 1 (worst) to ``most``, where larger values are better.

    A score is 1 + floor(most * w / n), with w of all n rows strictly worse; equal values
    have equal scores.  That takes no order of the rows: a row reaches a score if it beats
    the last of the rows that must be worse, so a few values per column decide.  Values must not be NULL or NaN.
    """
    n = df.count()
    if not n:
        return df.select("*", *[F.lit(1).alias(name) for name in goods])
    beaten = [math.ceil(k * n / most) - 1 for k in range(1, most)]  # ranks from 0
    limits = exact_quantiles(df, goods, [rank / max(1, n - 1) for rank in beaten])
    score = lambda name: sum((F.when(goods[name].cast("double") > F.lit(limit), 1).otherwise(0) for limit in limits[name]), F.lit(1))
    return df.select("*", *[score(name).cast("int").alias(name) for name in goods])
