"""Numeric indexes of text labels, most frequent first, for any number of distinct labels.

Labels are counted, put in order across partitions and numbered by where they lie:
the number of labels in the partitions before, plus the place in the own partition.
Neither labels nor rows go to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.workspace import shared_root

_IN_PARTITION = (1 << 33) - 1  # the lower bits of Spark's row ids count the rows of a partition


def rank_labels(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(column, label, index) of the distinct values of text columns.

    The most frequent value of a column has index 0, ties go by the bytes of the text.  NULL is no label.
    """
    shared_root(rows.sparkSession)  # names the folder of the checkpoint below
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in columns]))
    counts = rows.select(each.alias("v")).where("v.label IS NOT NULL").groupBy("v.column", "v.label").agg(F.count("*").alias("n"))
    # written once, so that each label stays in its partition
    ordered = counts.orderBy("column", F.desc("n"), "label").select("column", "label").checkpoint()
    row = F.monotonically_increasing_id()
    placed = ordered.select("column", "label", F.shiftright(row, 33).alias("part"), row.bitwiseAND(F.lit(_IN_PARTITION)).alias("at"))
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"))  # a row per partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    numbered = placed.join(F.broadcast(offsets), "part").withColumn("number", F.col("before") + F.col("at"))
    first = numbered.groupBy("column").agg(F.min("number").alias("first"))  # a row per column
    return numbered.join(F.broadcast(first), "column").select("column", "label", (F.col("number") - F.col("first")).cast("double").alias("index"))


def index_labels(rows: DataFrame, ranks: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``<column>_index`` for each column; a value without a rank, NULL included, gets the number of labels."""
    sizes = {r["column"]: r["labels"] for r in ranks.groupBy("column").agg(F.count("*").alias("labels")).collect()}
    for c in columns:
        of_column = ranks.where(F.col("column") == c).select(F.col("label").alias(c), F.col("index").alias(f"{c}_index"))
        rows = rows.join(of_column, c, "left").fillna(float(sizes.get(c, 0)), [f"{c}_index"])
    return rows
