"""Web archives (WARC) in which every payload is stored once.

Record headers are shuffled by payload digest. The first record of a payload
stays a response; the others become revisit records that refer to it and hold
no payload. Archives are written by Spark's text writer with fresh headers,
and read back record by record by their Content-Length.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.llm.staging import staged
from buslake.llm.tokens import texts_of
from buslake.session import scratch_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "url string, payload string")


def payload_headers(pages: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest) of every row of ``pages`` (page_id, html); NULL html is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = texts_of(batch.column("html"))
            digests = [base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(map(len, payloads), pa.int64()),
                                              pa.array(digests, pa.string())],
                                             names=["page_id", "payload_bytes", "payload_digest"])
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "html").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string")


def resolve_revisits(headers: DataFrame, least: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with the same payload, or NULL for that page itself.

    Payloads of fewer than ``least`` bytes are never shared.
    """
    same = ["payload_digest", "payload_bytes"]
    first = headers.filter(F.col("payload_bytes") >= least).groupBy(*same).agg(F.min("page_id").alias("original"))
    return (headers.join(first, same, "left")
            .select("page_id", *same, F.expr("if(original < page_id, original, null)").alias("refers_to")))


def write_archives(pages: DataFrame, path: str, date: str, least: int = 0) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to gzipped files under ``path``.

    ``date`` is the WARC-Date of all records. Page ids must be unique; rows
    without one are left out, as nothing could refer to them. A NULL url has
    no target header; control characters in a url are percent-encoded. Other
    columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").filter("page_id is not null")
    resolved = staged(resolve_revisits(payload_headers(pages), least), "headers")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    uri = F.expr(r"regexp_replace(regexp_replace(regexp_replace(url, '\r', '%0D'), '\n', '%0A'), '[\\x00-\\x20]', '%20')")
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id("page_id")), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", uri), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.coalesce(line("WARC-Refers-To", record_id("refers_to")), F.lit("")),
        F.when(revisit, line("WARC-Profile", F.lit(PROFILE))).otherwise(""),
        line("X-Payload-Length", F.col("payload_bytes")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("payload_bytes"))), F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))))
    (pages.join(resolved, "page_id").select(record.alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``; a revisit has no payload, but its full length and digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("content"):
                yield from _records(file.as_buffer())

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORDS)


def _records(packed: pa.Buffer, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Unpack a gzipped archive piece by piece and parse its records by their Content-Length."""
    source, unpack, data, rows, held = memoryview(packed), zlib.decompressobj(31), bytearray(), [], 0
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.int64() if " long" in c else pa.string() for c in RECORDS.split(", ")]
    batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    for lo in range(0, len(source), size):
        data += unpack.decompress(source[lo:lo + size])
        at = 0
        while (end := data.find(b"\r\n\r\n", at)) >= 0:
            head = dict(x.split(": ", 1) for x in data[at:end].decode().split("\r\n")[1:])
            stop = end + 4 + int(head["Content-Length"])
            if len(data) < stop + 4:
                break
            page = lambda name: int(head[name][10:-1]) if name in head else None
            rows.append((page("WARC-Record-ID"), int(head["X-Payload-Length"]), head["WARC-Payload-Digest"][5:],
                         head["WARC-Type"], page("WARC-Refers-To"), head.get("WARC-Target-URI"),
                         data[end + 4:stop].decode() if head["WARC-Type"] == "response" else None))
            held += stop - at
            at = stop + 4
            if held > 16 * size:
                yield batch()
                rows, held = [], 0
        del data[:at]
    if rows:
        yield batch()


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what kind of record each page became."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path, "2026-01-01T00:00:00Z")
    return read_archives(spark, path).drop("payload")
