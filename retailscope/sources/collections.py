"""Result collections: one directory per micro-batch, written idempotently.

``foreachBatch`` delivers a batch at least once, so each batch overwrites its
own ``batch_id=N`` directory: a replayed batch id leaves exactly one copy.
Readers see either the full history (every stored version with its batch id)
or the latest row per group key, which is the current value of a running
aggregate.  A document store can be used instead through ``sink_format``.

A collection that is fed for long gathers many small folders.  ``merge_batches``
writes full runs of them as one table each, and ``keep_latest`` stores the latest row
per key.  Both only add tables beside the collection, so the writer and readers go on
meanwhile, and readers take the tables in place of the folders as soon as they are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.sources.folders import cover, finished, new_table, stored_batches

BATCH_ID = "batch_id"


def write_batch(
    batch: DataFrame,
    batch_id: int,
    collection: str,
    sink_format: str = "parquet",
    options: dict[str, str] | None = None,
    keys: list[str] | None = None,
) -> None:
    """Stores one micro-batch under its batch id; an empty batch stores nothing.

    ``keys`` are the columns that identify a row within its batch, if any do.

    The batch is persisted first, so the emptiness check and the write read
    the micro-batch (and run any stateful operator) once.
    """
    batch.persist()
    try:
        if batch.isEmpty():
            return
        if sink_format == "parquet":
            batch.write.mode("overwrite").parquet(f"{collection}/{BATCH_ID}={batch_id}")
            return
        keyed = with_document_ids(batch, batch_id, keys)
        opts = {"operationType": "replace", "upsertDocument": "true", "idFieldList": "_id"}
        opts.update(options or {})
        keyed.write.format(sink_format).mode("append").options(**opts).save()
    finally:
        batch.unpersist()


def with_document_ids(batch: DataFrame, batch_id: int, keys: list[str] | None = None) -> DataFrame:
    """Adds the batch id and a document id, so that a replayed batch replaces its own documents.

    The id comes from the batch and the ``keys``.  Without keys it comes from the
    whole row and, as equal rows are documents of their own, from their number.
    """
    columns = keys or batch.columns
    content = F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)
    keyed = batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).withColumn("_id", content)
    copy = F.lit(1) if keys else F.row_number().over(Window.partitionBy("_id").orderBy("_id"))
    return keyed.withColumn("copy", copy).withColumn("_id", F.concat_ws("-", BATCH_ID, "_id", "copy")).drop("copy")


def collection_writer(
    collection: str, sink_format: str = "parquet", options: dict[str, str] | None = None, keys: list[str] | None = None
):
    """A ``foreachBatch`` function storing each micro-batch in ``collection``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, collection, sink_format, options, keys)

    return store


def read_history(
    spark: SparkSession,
    collection: str,
    schema: T.StructType,
    sink_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Every stored row with its batch id; empty when nothing was stored.

    For a document store, ``collection`` is unused and ``options`` name the
    database and collection; the documents' ``_id`` is left out.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_ID, T.LongType(), True)])
    if sink_format != "parquet":
        return spark.read.format(sink_format).options(**(options or {})).schema(full).load()
    return _read_batches(spark, collection, full)


def _read_batches(spark: SparkSession, collection: str, full: T.StructType, low: int = 0, high: int | None = None) -> DataFrame:
    """The rows of the batches from ``low`` to ``high``, from merged tables where there are any."""
    batches = stored_batches(spark, collection)
    high = max(batches, default=-1) if high is None else high
    tables, alone = cover(batches, finished(spark, f"{collection}-merged"), low, high)
    rows = spark.createDataFrame([], full)
    if alone:
        folders = [f"{collection}/{BATCH_ID}={b}" for b in alone]
        rows = spark.read.schema(full).option("basePath", collection).parquet(*folders)
    return spark.read.schema(full).parquet(*tables).unionByName(rows) if tables else rows


def merge_batches(spark: SparkSession, collection: str, schema: T.StructType, width: int = 100) -> int:
    """Writes each full run of ``width`` batches as one table, and each full run of ``width`` such tables again.

    So a reader opens fewer than ``width`` tables of each length, however long the
    collection grows, and a row is copied once for each length.  The newest batch may still be
    replayed and is left alone.  Returns the number of tables written.  Folders of merged batches
    are kept; ``merged_batches`` names them for whoever wants to delete them.
    """
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType(), True)])
    batches = stored_batches(spark, collection)
    written, length = 0, width
    while batches and length <= batches[-1]:
        merged = finished(spark, f"{collection}-merged")
        for first in range(0, batches[-1] - length + 1, length):
            last = first + length - 1
            if not any(a <= first and last <= b for a, b in merged):
                _read_batches(spark, collection, full, first, last).write.parquet(new_table(f"{collection}-merged", first, last))
                written += 1
        length *= width
    return written


def merged_batches(spark: SparkSession, collection: str) -> list[str]:
    """Batch folders that readers no longer open."""
    batches = stored_batches(spark, collection)
    _, alone = cover(batches, finished(spark, f"{collection}-merged"), 0, max(batches, default=-1))
    return [f"{collection}/{BATCH_ID}={b}" for b in sorted(set(batches) - set(alone))]


def keep_latest(spark: SparkSession, collection: str, schema: T.StructType, keys: list[str]) -> None:
    """Stores the latest row per key of all batches but the newest, which may still be replayed."""
    batches = stored_batches(spark, collection)[:-1]
    if batches and (0, batches[-1]) not in finished(spark, f"{collection}-latest"):
        latest = _latest_versions(_since_snapshot(spark, collection, schema, batches[-1]), keys)
        latest.write.parquet(new_table(f"{collection}-latest", 0, batches[-1]))


def _since_snapshot(spark: SparkSession, collection: str, schema: T.StructType, high: int | None = None) -> DataFrame:
    """The newest stored snapshot up to batch ``high``, and all rows stored after it."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType(), True)])
    snapshots = finished(spark, f"{collection}-latest")
    upto = max((last for _, last in snapshots if high is None or last <= high), default=None)
    if upto is None:
        return _read_batches(spark, collection, full, high=high)
    return spark.read.schema(full).parquet(snapshots[0, upto]).unionByName(_read_batches(spark, collection, full, upto + 1, high))


def _latest_versions(history: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch id per key, with that id."""
    values = [c for c in history.columns if c not in keys]
    latest = history.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def latest_per_key(history: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch id per key; NULL keys form groups too.

    A partial aggregate per key: each task keeps one candidate row per key.
    """
    values = [c for c in history.columns if c not in keys and c != BATCH_ID]
    latest = history.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def read_latest(
    spark: SparkSession,
    collection: str,
    schema: T.StructType,
    keys: list[str],
    sink_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The latest stored row per key, from files or a document store.

    Files are read from the newest stored snapshot on; older folders are not opened.
    """
    if sink_format == "parquet":
        return latest_per_key(_since_snapshot(spark, collection, schema), keys)
    return latest_per_key(read_history(spark, collection, schema, sink_format, options), keys)


def write_snapshot(
    spark: SparkSession, collection: str, schema: T.StructType, keys: list[str], snapshot: str
) -> int | None:
    """Writes the latest row per key, with its batch id, to a new folder
    ``snapshot``; returns the highest batch id it covers (None if empty).

    A long-running collection keeps every version.  A reader that starts
    from a snapshot reads only the batches stored after it, so its cost
    stays bounded by the number of groups plus the recent batches.
    """
    history = read_history(spark, collection, schema)
    upto = history.agg(F.max(BATCH_ID)).first()[0]
    if upto is None:
        return None
    _latest_versions(history.where(F.col(BATCH_ID) <= upto), keys).write.parquet(snapshot)
    return int(upto)


def read_latest_from_snapshot(
    spark: SparkSession, collection: str, schema: T.StructType, keys: list[str], snapshot: str, upto: int
) -> DataFrame:
    """The latest row per key from a snapshot and the batches stored after it.

    The batch id filter prunes the older ``batch_id=N`` folders before they
    are listed or read.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_ID, T.LongType(), True)])
    base = spark.read.schema(full).parquet(snapshot)
    recent = read_history(spark, collection, schema).where(F.col(BATCH_ID) > upto)
    return latest_per_key(base.unionByName(recent), keys)
