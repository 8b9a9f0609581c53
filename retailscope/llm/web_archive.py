"""Web pages as WARC records in ZIP packages, and back.

Each task writes a package with its records in ``archive/data.warc`` and their byte
ranges in ``indexes/index.cdxj``, both stored uncompressed.  Readers take the ranges
from the index and read just those, so a package is shared among tasks without
being extracted.  Pages whose payload another page already has are revisit records
that refer to it.

Packages are files in a folder that all executors reach, given as a path or as a URI
that pyarrow knows.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.store import broadcast_if_small, written
from retailscope.llm.zip_ranges import members, read_range
from retailscope.workspace import run_dir

RECORDS, INDEX = "archive/data.warc", "indexes/index.cdxj"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_BROADCAST_ROWS = 200_000
#: Ranges are read one after another, so a task can take many.
MAX_READERS = 20_000
RESULT = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_PAGE = "urn:page:"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder under any of the names that Spark accepts for it."""
    if folder.startswith("dbfs:/"):
        folder = "/dbfs/" + folder.removeprefix("dbfs:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if it ``refers_to`` another page."""
    name = lambda i: f"<{_PAGE}{'' if i is None else i}>"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": IDENTICAL}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if line)


def parse_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page, payload size, payload digest, record type and the page it refers to.

    The digest of a payload that is present is computed from it and must equal the
    one in the record.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page = lambda field: int(n) if (n := fields.get(field, "").strip("<>").removeprefix(_PAGE)) else None
    return page("WARC-Record-ID"), int(_fields(http)["Content-Length"]), digest, fields["WARC-Type"], page("WARC-Refers-To")


def write_packages(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages(page_id, url, html)`` and return the packages (path, records).

    Among equal payloads of ``least_bytes`` or more, the largest page_id is the
    response.  A task that runs again writes a package of its own, and only the
    packages of tasks that succeeded are in the result.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = (
        rows.filter(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
        .filter("n > 1 AND response IS NOT NULL")
        .select("digest", "response")
    )
    repeated = broadcast_if_small(written(repeated, "web-archive-repeats"), MAX_BROADCAST_ROWS)
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        store, root = open_store(folder)
        store.create_dir(root)
        path = f"{root}/{uuid.uuid4().hex}.wacz"
        index, at = [], 0
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as data:
                while batch is not None:
                    for page_id, url, payload, refers in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "refers_to"))):
                        record = warc_record(page_id, url, payload, refers, date)
                        data.write(record)
                        index.append(json.dumps({"url": url, "offset": at, "length": len(record)}))
                        at += len(record)
                    batch = next(batches, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]})

    ready = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))
    return written(ready.mapInArrow(write, "path string, records long"), "web-archive-packages")


def read_packages(packages: DataFrame, folder: str, range_bytes: int = 16 << 20) -> DataFrame:
    """The records of all packages, read in ranges of about ``range_bytes``; a row for each."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            with store.open_input_file(path) as file:
                found = {m.name: m for m in members(file, file.size()) if m.stored}
                data, index = found[RECORDS], found[INDEX]
                entries = [json.loads(line) for line in read_range(file, index.offset, index.length).splitlines()]
            lengths: list[list[int]] = []
            starts, taken = [], range_bytes
            for entry in entries:
                if taken >= range_bytes:
                    starts.append(data.offset + entry["offset"])
                    lengths.append([])
                    taken = 0
                lengths[-1].append(entry["length"])
                taken += entry["length"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(starts)), pa.array(starts, pa.int64()), pa.array(lengths, pa.list_(pa.int64()))], ["path", "start", "lengths"]
            )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        names = [f.split()[0] for f in RESULT.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for path, at, lengths in zip(*(batch[c].to_pylist() for c in ("path", "start", "lengths"))):
                rows = []
                with store.open_input_file(path) as file:
                    data = memoryview(read_range(file, at, sum(lengths)))
                start = 0
                for length in lengths:
                    rows.append(parse_record(bytes(data[start : start + length])))
                    start += length
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    found = written(packages.mapInArrow(ranges, "path string, start long, lengths array<long>"), "web-archive-ranges")
    # Their rows are small and their files are not, so Spark would put too many into one task.
    return found.repartition(min(max(1, found.count()), MAX_READERS), "path", "start").mapInArrow(read, RESULT)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to packages in the shared folder and read every record back.

    One row per page.  A null page is an empty payload; a null page_id stays null.
    """
    folder = run_dir(pages.sparkSession, "web-archive")
    return read_packages(write_packages(pages, folder), folder)
