"""Intermediate tables of the corpus jobs, in the directory that every executor reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.workspace import run_dir

#: Keys are marked in a bitmap of so many bits, 8 MB.
MARKS = 2**26


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    The result starts from files: later stages reuse it without computing it
    again, and a lost executor costs no more than the tasks it was running.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Ask for a broadcast join only if ``df`` has no more than ``max_rows`` rows.

    Meant for narrow rows.  A larger side is left to Spark, which shuffles both.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def likely_among(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is a ``key`` of ``keys``, and a few others.

    Put before a join, it keeps most rows without a partner out of the shuffle.  The keys'
    hashes are marked in a bitmap that is broadcast; its size does not depend on their number.
    """
    mark = lambda name: F.pmod(F.xxhash64(name), F.lit(MARKS)) + 1
    marks = keys.select(mark(key).alias("mark"))
    bitmaps = marks.groupBy(F.bitmap_bucket_number("mark").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    position = F.bitmap_bit_position(mark(column))
    byte = F.conv(F.hex(F.substring(bitmaps["bits"], (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (position % 8).cast("int"))
    return df.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(mark(column)) == bitmaps["part"]) & (marked == 1), "left_semi")
