"""Jobs over the raw CSV export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailscope.operators import records, segments
from retailscope.schema import RECORD_FIELDS
from retailscope.sources import exports
from retailscope.sources.csv_files import read_customer_csv, write_customer_csv
from retailscope.sources.tables import customer_snapshot, read_table
from retailscope.workspace import run_dir

EXPORT_LINES = "export_lines"


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every data line (not stored)."""
    return exports.read_customer_exports(read_table(spark, data_dir, EXPORT_LINES))


def load_customer_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses every export file once, stores the typed rows with their parse
    checks as a table, writes the report of bad lines (wrong field count or
    unparseable values) from that table, and returns the stored rows.

    The report reads only the small check columns of the stored table, so
    nothing is parsed twice and nothing is cached."""
    root = run_dir(spark, "load_customer_exports")
    split = exports.split_export_lines(read_table(spark, data_dir, EXPORT_LINES))
    exports.checked_export_rows(split).write.parquet(f"{root}/customer_exports")
    stored = spark.read.parquet(f"{root}/customer_exports")
    exports.problems_of(stored).write.parquet(f"{root}/export_problems")
    return stored.select("file_name", "line_no", *RECORD_FIELDS)


def customer_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the customer table as CSV files with a header and reads them back as typed rows."""
    path = f"{run_dir(spark, 'customer_csv_files')}/customers"
    write_customer_csv(customer_snapshot(spark, data_dir).select(*RECORD_FIELDS), path)
    return read_customer_csv(spark, path)


def export_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the export files that do not parse cleanly, with file and line."""
    split = exports.split_export_lines(read_table(spark, data_dir, EXPORT_LINES))
    return exports.export_problems(split)


def export_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment measures straight from the exports; every line counts."""
    return segments.customer_segments(export_rows(spark, data_dir))


def export_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-risk lines of the exports, with file and line number."""
    return records.at_risk_customers(export_rows(spark, data_dir))


# DuckDB SQL stating what the jobs above return, with the same field pattern.
# The reader's field pattern in the regular expressions that DuckDB knows.
_FIELD_PATTERN_SQL = r',("(?:[^"]|"")*(?:"|$)|(?:[^,"][^,]*)?)'


def _unquoted_sql(x: str) -> str:
    return (
        f"NULLIF(CASE WHEN {x} LIKE '\"%' THEN replace(substr({x}, 2, length({x}) - "
        f"CASE WHEN length({x}) >= 2 AND {x} LIKE '%\"' THEN 2 ELSE 1 END), '\"\"', '\"') ELSE {x} END, '')"
    )


def _typed_sql(name: str, dtype: str) -> str:
    v = _unquoted_sql(f"fields[list_position(names, '{name}')]")
    if dtype in ("BIGINT", "INTEGER"):
        return f"CASE WHEN regexp_matches(trim({v}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({v}) AS {dtype}) END AS {name}"
    if dtype == "DOUBLE":
        return f"TRY_CAST({v} AS DOUBLE) AS {name}"
    if dtype == "BOOLEAN":
        return f"CASE lower({v}) WHEN 'true' THEN true WHEN 'false' THEN false END AS {name}"
    return f"{v} AS {name}"


_EXPORT_TYPES = [
    ("customer_id", "BIGINT"), ("gender", "VARCHAR"), ("age", "INTEGER"), ("city", "VARCHAR"),
    ("membership_type", "VARCHAR"), ("total_spend", "DOUBLE"), ("items_purchased", "INTEGER"),
    ("average_rating", "DOUBLE"), ("discount_applied", "BOOLEAN"),
    ("days_since_last_purchase", "INTEGER"), ("satisfaction_level", "VARCHAR"),
]

CUSTOMER_EXPORT_ROWS_SQL = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM export_lines),
h AS (SELECT file_name, arg_min(text, line_no) AS header FROM l WHERE text <> '' GROUP BY file_name),
d AS (
  SELECT l.file_name, l.line_no,
         regexp_extract_all(',' || l.text, '{_FIELD_PATTERN_SQL}', 1) AS fields,
         regexp_extract_all(',' || h.header, '{_FIELD_PATTERN_SQL}', 1) AS names
  FROM l JOIN h USING (file_name) WHERE l.text <> '' AND l.text <> h.header
)
SELECT file_name, line_no, {", ".join(_typed_sql(n, t) for n, t in _EXPORT_TYPES)} FROM d
"""

EXPORT_SEGMENTS_SQL = f"""
SELECT membership_type,
       CASE WHEN age < 35 THEN 'Under 35' WHEN age >= 35 AND age <= 50 THEN 'Between 35-50' ELSE 'Over 50' END
         AS age_group,
       city, avg(total_spend) AS avg_total_spend, CAST(sum(items_purchased) AS BIGINT) AS total_items_purchased
FROM ({CUSTOMER_EXPORT_ROWS_SQL}) GROUP BY ALL
"""

EXPORT_AT_RISK_SQL = f"""
SELECT * FROM ({CUSTOMER_EXPORT_ROWS_SQL})
WHERE days_since_last_purchase > 30 AND satisfaction_level = 'Unsatisfied'
"""

# DuckDB SQL stating the rows that the CSV files hold: empty text is a missing value.
CUSTOMER_CSV_ROWS_SQL = """
SELECT customer_id, nullif(gender, '') AS gender, age, nullif(city, '') AS city, nullif(membership_type, '') AS membership_type,
       total_spend, items_purchased, average_rating, discount_applied, days_since_last_purchase,
       nullif(satisfaction_level, '') AS satisfaction_level
FROM customer_snapshot
"""
