"""Customer CSV files read directly: a header row, empty fields as NULL.

Text may hold anything, line breaks included, and a file may still be read by many
tasks.  Each task reads the lines of a block.  Whether a line break ends a record
depends on the quotes before it: inside a quoted field their number is odd.  So the
quotes of each block are counted first, the counts of the blocks before it say whether a
block starts inside a quoted field, and the few records that cross blocks are put
together from their pieces.

The declared record schema is the default.  Type inference is available, but
it costs an extra pass over the files and can disagree between files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.schema import RECORD_FIELDS
from retailscope.sources.exports import FLOAT_OR_INFINITE_PATTERN, split_export_lines, typed_export_rows
from retailscope.workspace import shared_root

PIECES = "file_name string, block long, opens boolean, closes boolean, line string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, block, line, odd) of each physical line; ``odd`` tells whether it holds an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
        (quotes % 2 == 1).alias("odd"),
    )


def describe_files(lines: DataFrame) -> DataFrame:
    """(file_name, header, broken) per file: its first line, and whether some line holds an odd number of quotes."""
    placed = lines.withColumn("at", F.struct("block", F.monotonically_increasing_id()))
    first = F.regexp_replace(F.min_by("line", "at"), r"\r\z", "")
    return placed.groupBy("file_name").agg(first.alias("header"), F.bool_or("odd").alias("broken"))


def blocks_inside_quotes(lines: DataFrame) -> DataFrame:
    """(file_name, block) of the blocks that start inside a quoted field."""
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.groupBy("file_name", "block").agg(F.count_if("odd").alias("odd"))
    return counted.withColumn("before", F.sum("odd").over(before)).where("before % 2 = 1").select("file_name", "block")


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each block from its lines in order; ``opens`` and ``closes`` say which ends lie in the block.

    Reads (file_name, block, line, odd, inside) and returns PIECES.
    """
    names = ["file_name", "block", "opens", "closes", "line"]
    place, held, opens, open_quote = None, [], True, False
    for batch in batches:
        rows: list[tuple] = []
        for file_name, block, line, odd, inside in zip(*(column.to_pylist() for column in batch.columns)):
            if (file_name, block) != place:
                if held:
                    rows.append((*place, opens, False, "\n".join(held)))
                place, held, opens, open_quote = (file_name, block), [], not inside, inside
            held.append(line)
            open_quote ^= odd
            if not open_quote:
                rows.append((file_name, block, opens, True, held[0] if len(held) == 1 else "\n".join(held)))
                held, opens = [], True
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=_PIECES)
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (*place, opens, False, "\n".join(held))))], schema=_PIECES)


_PIECES = pa.schema([("file_name", pa.string()), ("block", pa.int64()), ("opens", pa.bool_()), ("closes", pa.bool_()), ("line", pa.string())])


def join_pieces(pieces: DataFrame) -> DataFrame:
    """(file_name, line) of the records that cross blocks, from their pieces."""
    in_order = Window.partitionBy("file_name").orderBy("block", "opens")
    numbered = pieces.withColumn("record", F.count_if("opens").over(in_order))
    parts = F.array_sort(F.collect_list(F.struct("block", "line")))
    return numbered.groupBy("file_name", "record").agg(F.array_join(parts["line"], "\n").alias("line")).select("file_name", "line")


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(file_name, line) of every record, with the line breaks in its quoted fields, and (file_name, header) of every file.

    Quotes inside a field must be doubled and the field quoted, or a later record of
    the file may be cut at the wrong place.  A field left open runs to the end of the file.
    """
    shared_root(spark)  # names the folder of the checkpoints below
    lines = read_lines(spark, path)
    files = describe_files(lines).checkpoint()
    headers = files.select("file_name", "header")
    if files.where("broken").isEmpty():
        return lines.select("file_name", "line"), headers
    # Spark may cut files elsewhere when it reads them again, so the lines are kept with their blocks
    lines = lines.checkpoint()
    # eight bytes for a block, so about a ten-millionth of the input at most
    place = F.xxhash64("file_name", "block")
    inside = blocks_inside_quotes(lines).select(place.alias("place"), F.lit(True).alias("inside"))
    marked = lines.withColumn("place", place).join(F.broadcast(inside), "place", "left")
    pieces = marked.select("file_name", "block", "line", "odd", F.coalesce("inside", F.lit(False)).alias("inside")).mapInArrow(join_lines, PIECES)
    crossing = join_pieces(pieces.where("NOT (opens AND closes)"))
    return pieces.where("opens AND closes").select("file_name", "line").union(crossing), headers


def read_customer_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Typed records of all CSV files of ``path``; each file's header names its fields, in any order."""
    if infer_schema:
        reader = spark.read.options(header=True, inferSchema=True, escape='"', multiLine=True, maxCharsPerColumn=-1)
        return reader.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    records, headers = read_records(spark, path)
    split = split_export_lines(records.withColumn("line_no", F.lit(None).cast("long")), headers)
    return typed_export_rows(split, FLOAT_OR_INFINITE_PATTERN).select(*RECORD_FIELDS)


def write_customer_csv(df: DataFrame, path: str) -> None:
    """Writes records as CSV files with a header; NULL and empty text become an
    empty field, and all other text is kept as it is."""
    (
        df.write.option("header", "true")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .mode("errorifexists")
        .csv(path)
    )
