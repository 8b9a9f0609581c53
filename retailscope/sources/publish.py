"""Publishing records as keyless JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailscope.schema import RECORD_FIELDS


def encode_records(df: DataFrame, fields: list[str] = RECORD_FIELDS) -> DataFrame:
    """(customer_id, value): each record as one JSON object with every field.

    NULL and NaN become JSON null; no field is left out.
    """
    types = dict(df.dtypes)
    cols = []
    for f in fields:
        c = F.col(f)
        if types[f] in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f))
    value = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return df.select("customer_id", value.alias("value"))


def publish(
    encoded: DataFrame,
    topic: str,
    sink_format: str = "kafka",
    options: dict[str, str] | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery | None:
    """Sends ``value`` as keyless messages; a stream gives a running query.

    With ``sink_format="kafka"`` every send waits for all in-sync replicas
    (``acks=all``).  Any other format writes the values as text files under
    ``topic``, a stand-in topic for places without a broker.
    """
    opts = dict(options or {})
    if sink_format == "kafka":
        out = encoded.select(F.col("value").cast(T.BinaryType()).alias("value"))
        opts.setdefault("kafka.acks", "all")
        opts["topic"] = topic
    else:
        out = encoded.select("value")
    if encoded.isStreaming:
        w = out.writeStream.format(sink_format).options(**opts)
        if checkpoint is None:
            raise ValueError("a streaming publish needs its own checkpoint directory")
        w = w.option("checkpointLocation", checkpoint)
        return w.start() if sink_format == "kafka" else w.start(topic)
    w = out.write.format(sink_format).options(**opts)
    if sink_format == "kafka":
        w.save()
    else:
        w.mode("append").save(topic)
    return None
