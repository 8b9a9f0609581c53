"""Raw CSV export files, stored one physical line per row, to typed records.

Each file's header names its fields, so a file may order them differently.
Lines are split by a field pattern matched left to right and each field is cast
with ``try_cast``-style rules, all inside whole-stage codegen; no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.schema import RECORD_FIELDS, RECORD_SCHEMA

# One field after its leading comma: a quoted field (a doubled quote inside
# stands for one), a quoted field left open to the end of the line, or an
# unquoted field.  Matching left to right splits at commas outside quotes.  The
# possessive repeats never step back, so a field may be of any length.
FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"|\z)|(?:[^,"][^,]*+)?)'

STANDARD_HEADER = ",".join(RECORD_FIELDS)

# The whole texts that count as numbers; a cast alone would also take forms like 1.5d.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
FLOAT_PATTERN = r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
#: The same with infinite values, as Spark writes them.
FLOAT_OR_INFINITE_PATTERN = FLOAT_PATTERN.replace("NaN", "NaN|-?Infinity")


def _text(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _split(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def _unquote(raw: Column) -> Column:
    """Removes the quotes around a field (only the opening one if it was left
    open) and turns each doubled quote inside into one."""
    closed = raw.endswith('"') & (F.length(raw) >= 2)
    inner = raw.substr(F.lit(2), F.length(raw) - F.when(closed, 2).otherwise(1))
    return F.when(raw.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(raw)


def _typed(v: Column, dtype: str, float_pattern: str) -> Column:
    if dtype == "boolean":
        low = F.lower(v)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if dtype == "string":
        return v
    pattern = float_pattern if dtype == "double" else INTEGER_PATTERN
    return F.when(F.trim(v).rlike(pattern), v.try_cast(dtype))


def file_headers(lines: DataFrame) -> DataFrame:
    """(file_name, header): the first non-empty line of each file.

    Only line numbers are aggregated; the texts of those lines are fetched after.
    """
    text = _text(F.col("line"))
    first = lines.where(text != "").groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return lines.join(first, ["file_name", "line_no"]).select("file_name", text.alias("header")).distinct()


def _with_headers(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, bool]:
    """Attaches each file's header when some file has a non-standard one.

    Files with the standard header need no join.  The flag says whether any
    other file exists.
    """
    odd = headers.where(F.col("header") != STANDARD_HEADER)
    if odd.isEmpty():
        return lines, False
    joined = lines.join(odd, "file_name", "left").withColumn("header", F.coalesce("header", F.lit(STANDARD_HEADER)))
    return joined, True


def split_export_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines with their raw fields and the header's field names.

    A line that is empty, or equal to its file's header once a trailing
    carriage return is removed, is dropped; every other line is kept,
    repeats included.  ``headers`` may give the (file_name, header) of every file;
    otherwise they are taken from the lines.
    """
    df, per_file = _with_headers(lines, file_headers(lines) if headers is None else headers)
    header = F.col("header") if per_file else F.lit(STANDARD_HEADER)
    df = df.withColumn("text", _text(F.col("line")))
    df = df.where((F.col("text") != "") & (F.col("text") != header))
    # The one-element explode keeps later filters on typed fields above the
    # split, so each line is split once however many fields a filter reads.
    carried = ["header"] if per_file else []
    fenced = df.select("file_name", "line_no", *carried, F.explode(F.array(_split(F.col("text")))).alias("fields"))
    # With only standard headers the names are a literal, so every field's
    # position folds to a constant.
    names = F.transform(_split(header), _unquote) if per_file else _split(header)
    return fenced.select("file_name", "line_no", "fields", names.alias("names"))


def _raw(name: str) -> Column:
    """The text at the header position of ``name``; NULL when the line is short."""
    pos = F.array_position(F.col("names"), name).cast("int")
    return F.when((pos > 0) & (pos <= F.size("fields")), F.element_at("fields", pos))


def raw_export_fields(split: DataFrame) -> DataFrame:
    """Each data line's unquoted field texts by record field (NULL when empty
    or absent), with its field counts.

    Extraction and unquoting are separate steps, each behind a one-element
    explode, so every step's expressions read plain columns: the generated
    code stays small and each text is extracted once, even where the typed
    value and a parse check both read it.
    """
    names = [f.name for f in RECORD_SCHEMA.fields]
    located = split.select(
        "file_name",
        "line_no",
        F.size("fields").alias("field_count"),
        F.size("names").alias("expected_count"),
        F.explode(F.array(F.struct(*[_raw(n).alias(n) for n in names]))).alias("located"),
    )
    cleaned = F.struct(*[F.nullif(_unquote(F.col(f"located.{n}")), F.lit("")).alias(n) for n in names])
    return located.select(
        "file_name", "line_no", "field_count", "expected_count", F.explode(F.array(cleaned)).alias("raw")
    )


PROBLEM_COLUMNS = ["field_count", "expected_count", "unparseable_fields"]


def checked_export_rows(split: DataFrame, float_pattern: str = FLOAT_PATTERN) -> DataFrame:
    """Typed records and their parse checks in one pass: the record fields,
    the line's field count and the header's, and ``unparseable_fields``, the
    fields (in record order) whose text is present but does not parse."""
    raw = raw_export_fields(split)
    typed = [
        _typed(F.col(f"raw.{f.name}"), f.dataType.simpleString(), float_pattern).alias(f.name) for f in RECORD_SCHEMA.fields
    ]
    bad = [
        F.when(F.col(f"raw.{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f.name))
        for f in RECORD_SCHEMA.fields
    ]
    with_typed = raw.select("file_name", "line_no", "field_count", "expected_count", "raw", *typed)
    names = F.concat_ws(",", *bad)
    return with_typed.select(
        "file_name",
        "line_no",
        *[f.name for f in RECORD_SCHEMA.fields],
        "field_count",
        "expected_count",
        F.when(names == "", F.array().cast("array<string>")).otherwise(F.split(names, ",")).alias("unparseable_fields"),
    )


def is_problem(df: DataFrame):
    return (F.col("field_count") != F.col("expected_count")) | (F.size("unparseable_fields") > 0)


def typed_export_rows(split: DataFrame, float_pattern: str = FLOAT_PATTERN) -> DataFrame:
    """One typed record per data line; empty, absent or unparseable fields are NULL."""
    return checked_export_rows(split, float_pattern).select("file_name", "line_no", *[f.name for f in RECORD_SCHEMA.fields])


def problems_of(checked: DataFrame) -> DataFrame:
    """The lines of checked rows with a wrong field count or an unparseable value."""
    return checked.where(is_problem(checked)).select("file_name", "line_no", *PROBLEM_COLUMNS)


def export_problems(split: DataFrame) -> DataFrame:
    """Lines with a wrong field count or a value that does not parse as its type."""
    return problems_of(checked_export_rows(split))


def read_customer_exports(lines: DataFrame) -> DataFrame:
    """Typed rows of every data line of every export file."""
    return typed_export_rows(split_export_lines(lines))
