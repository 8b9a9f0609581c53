"""Named Parquet tables in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed customer table, one row per customer."""
    return read_table(spark, data_dir, "customer_snapshot")
