"""One spelling for each name that a text column holds in several."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"


def tidied(text: Column) -> Column:
    """Text without white space at its ends and with single spaces inside."""
    inner = F.regexp_replace(text, rf"\A{_SPACE}+|{_SPACE}+\z", "")
    return F.regexp_replace(inner, rf"{_SPACE}+", " ")


def unify_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with one spelling for all values of a column that differ in case or white space alone.

    The most frequent tidied spelling wins, ties go to the smallest in byte order; NULL stays
    NULL.  Values are counted first, so a name that most rows share is one row of the work,
    and only values that change are joined back.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    values = df.select(each.alias("v")).where("v.value IS NOT NULL").groupBy("v.column", "v.value").agg(F.count("*").alias("n"))
    values = values.withColumn("spelling", tidied(F.col("value")))
    spellings = values.groupBy("column", "spelling").agg(F.sum("n").alias("n"))
    best = F.min_by("spelling", F.struct(-F.col("n"), "spelling"))
    names = spellings.groupBy("column", F.lower("spelling").alias("name")).agg(best.alias("chosen"))
    changed = (
        values.withColumn("name", F.lower("spelling")).join(names, ["column", "name"]).where("value != chosen").select("column", "value", "chosen")
    )
    for c in columns:
        of_column = changed.where(F.col("column") == c).select(F.col("value").alias(c), "chosen")
        df = df.join(of_column, c, "left").withColumn(c, F.coalesce("chosen", c)).drop("chosen")
    return df
