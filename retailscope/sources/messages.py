"""Broker messages: subscribe, decode and parse the JSON payload.

A Kafka topic and a directory of message files (a table with the Kafka
source's columns) give the same streaming DataFrame, so every job runs the
same way against a live broker and against stored messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.schema import MESSAGE_ID_COLUMNS, MESSAGE_SCHEMA, RECORD_FIELDS, RECORD_SCHEMA


def subscribe(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Streaming DataFrame over one Kafka topic (needs the Kafka connector).

    ``max_offsets_per_trigger`` bounds a micro-batch, so catching up after a
    long stop runs as several batches instead of one huge one.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def stored_messages_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming DataFrame over message files with the Kafka source's columns."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def decode_payload(value: str | Column = "value") -> Column:
    """Message bytes as UTF-8 text."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


# A field that no message has; it marks an object put after the payload.
_AFTER = "\u0000after the payload"

# Only what JSON itself allows, so that "NaN" in quotes is text and not a number.
_STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def parse_payload(text: Column, fields: list[str] = RECORD_FIELDS, as_text: bool = False) -> Column:
    """JSON text to a record of ``fields``, typed or ``as_text``.

    A field that is missing, JSON null or of the wrong kind is NULL and the
    others are kept.  NULL, or text that is not one complete JSON object, gives
    a NULL record.  Spark stops reading after the first value, so the text is
    parsed as an array of itself and a marker: only if the array has exactly
    these two was the text one object and nothing else.
    """
    record = [T.StructField(f, T.StringType() if as_text else RECORD_SCHEMA[f].dataType) for f in fields]
    schema = T.ArrayType(T.StructType([*record, T.StructField(_AFTER, T.BooleanType())]))
    framed = F.concat(F.lit("["), text, F.lit(',{"\\u0000after the payload":true}]'))
    is_object = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    parsed = F.array(F.when(is_object, F.from_json(framed, schema, _STRICT_JSON)))
    whole = lambda a: (F.size(a) == 2) & F.get(a, F.lit(1))[_AFTER]
    return F.get(F.transform(parsed, lambda a: F.when(whole(a), F.get(a, F.lit(0)).dropFields(f"`{_AFTER}`"))), F.lit(0))


def parse_messages(
    messages: DataFrame,
    keep: list[str] = MESSAGE_ID_COLUMNS,
    drop_malformed: bool = False,
    fields: list[str] = RECORD_FIELDS,
) -> DataFrame:
    """One typed record per message, carrying the message's coordinates.

    A null or malformed payload gives a record of NULLs, which still counts
    in the aggregates; ``drop_malformed=True`` leaves such messages out.  Only
    the given ``fields`` are parsed.

    The parsed struct passes through a one-element ``explode``: a filter on
    the record's fields (such as the completeness test) then stays above the
    parse, instead of being pushed below it with one re-parse of the text per
    field it reads.
    """
    parsed = messages.select(*keep, F.explode(F.array(parse_payload(decode_payload("value"), fields))).alias("data"))
    if drop_malformed:
        parsed = parsed.where(F.col("data").isNotNull())
    return parsed.select(*keep, *[F.col(f"data.{f}").alias(f) for f in fields])


def records_of(messages: DataFrame, drop_malformed: bool = False, fields: list[str] = RECORD_FIELDS) -> DataFrame:
    """Just the record fields of every message, or those of them that are needed."""
    return parse_messages(messages, keep=[], drop_malformed=drop_malformed, fields=fields)


def payload_quality(messages_df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per group of messages: null payloads, payloads that are not one JSON
    object, messages with a field of the wrong kind, and complete records.

    A field is of the wrong kind when it is present and not JSON null, but
    does not parse as its declared type (a quoted number, "yes" for a boolean).
    """
    keys = keys if keys is not None else ["topic", "partition"]
    text = decode_payload("value")
    both = F.struct(parse_payload(text).alias("t"), parse_payload(text, as_text=True).alias("r"))
    df = messages_df.select(*keys, F.col("value").isNull().alias("null_payload"), F.explode(F.array(both)).alias("p"))
    df = df.select(*keys, "null_payload", "p.t", "p.r")
    wrong = None
    for f in RECORD_FIELDS:
        c = F.col(f"r.{f}").isNotNull() & F.col(f"t.{f}").isNull()
        wrong = c if wrong is None else wrong | c
    complete = None
    for f in RECORD_FIELDS[1:]:
        c = F.col(f"t.{f}").isNotNull()
        if f in ("total_spend", "average_rating"):
            c = c & ~F.isnan(F.col(f"t.{f}"))
        complete = c if complete is None else complete & c
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("null_payload")).alias("null_payloads"),
        F.count_if(~F.col("null_payload") & F.col("t").isNull()).alias("not_json_objects"),
        F.count_if(F.col("t").isNotNull() & wrong).alias("wrong_kind_messages"),
        F.count_if(F.col("t").isNotNull() & complete).alias("complete_records"),
    )


def resent_copies(messages_df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per group: messages, distinct non-null payloads and resent copies.

    Payloads are compared by a SHA-256 digest, so the shuffle moves 32 bytes
    per message rather than the payload, and a partial aggregate per digest
    combines the copies before the shuffle.
    """
    keys = keys if keys is not None else ["topic", "partition"]
    digest = F.sha2(F.col("value"), 256)
    per_payload = (
        messages_df.where(F.col("value").isNotNull())
        .groupBy(*keys, digest.alias("digest"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return per_payload.groupBy(*keys).agg(
        F.sum("copies").alias("messages_with_payload"),
        F.count(F.lit(1)).alias("distinct_payloads"),
        F.sum(F.col("copies") - 1).alias("resent_copies"),
    )
