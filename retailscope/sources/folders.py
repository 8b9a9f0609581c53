"""Folders and small files through Spark's file systems, and which folders hold a collection's batches."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it knows it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, p = file_system(spark, path)
    return fs.exists(p)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if it does not exist."""
    fs, p = file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def stored_batches(spark: SparkSession, collection: str) -> list[int]:
    """Ids of the batches in a collection, in order."""
    return sorted(int(n.partition("=")[2]) for n in names_in(spark, collection) if n.startswith("batch_id="))


def finished(spark: SparkSession, folder: str) -> dict[tuple[int, int], str]:
    """Complete tables in ``folder`` by the batches (first, last) that they hold.

    Names are ``first-last-token``.  A table counts once Spark has marked it as
    complete, so readers never see one that is being written or was left half done.
    """
    found = {}
    for name in sorted(names_in(spark, folder)):
        first, last, _ = name.split("-")
        if (int(first), int(last)) not in found and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            found[int(first), int(last)] = f"{folder}/{name}"
    return found


def new_table(folder: str, first: int, last: int) -> str:
    """A path for a table of the batches from ``first`` to ``last`` that nothing else writes to."""
    return f"{folder}/{first}-{last}-{uuid.uuid4().hex}"


def cover(batches: list[int], merged: dict[tuple[int, int], str], low: int, high: int) -> tuple[list[str], list[int]]:
    """The fewest merged tables, and the batches besides, that hold each batch from ``low`` to ``high`` once."""
    tables, alone, covered = [], [], low - 1
    for (first, last), path in sorted(merged.items(), key=lambda m: (m[0][0], -m[0][1])):
        if first > covered and last <= high:
            alone += [b for b in batches if covered < b < first]
            tables.append(path)
            covered = last
    return tables, alone + [b for b in batches if covered < b <= high]
