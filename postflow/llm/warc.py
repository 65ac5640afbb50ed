"""Web archives: write captures as WARC records, read archives back, assemble transactions.

A capture is three records, as a crawler leaves them: the response (or a revisit
that refers to an equal payload archived before), the request and a metadata
record; the latter two name the response in ``WARC-Concurrent-To``.

Archives are written by Spark's text sink, whose separator is the blank lines
that end a WARC record, so they land on any file system with Spark's commit
protocol and no half-written file survives a lost executor.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.session import ship_library

CRLF = "\r\n"
RECORD_END = CRLF * 2
RECORDS_PER_FILE = 20_000
RECORD_SCHEMA = ("record_type string, record_id string, concurrent_to string, target_uri string, warc_date string, "
                 "payload_digest string, fields map<string,string>, payload binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base 32, as WARC headers state it."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column | str, record_id: Column, block: Column, content_type: str, *headers: Column) -> Column:
    """One record as text. Headers that are null are left out."""
    return F.concat(
        F.concat_ws(CRLF, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
                    F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), record_id, F.lit(">")),
                    F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                    *headers, F.lit(f"Content-Type: {content_type}"),
                    F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))),
        F.lit(RECORD_END), block)


def write_archives(captures: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write ``page_id, url, html`` as gzipped WARC files into the new folder ``path``.

    Of captures with equal payloads of at least ``min_revisit_bytes`` bytes, that with
    the smallest page id is archived in full and the others as revisits of it. A
    null payload is empty. Rows that share the smallest id are all archived in
    full. A null address leaves out the address header; line ends in an address are
    percent-encoded.
    """
    rows = captures.select("page_id", F.coalesce("html", F.lit("")).alias("payload"), F.regexp_replace(
        F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload")))
    # Copies of one payload meet by their ids only; the payloads themselves are dealt out by page.
    ids = rows.select("page_id", "digest")
    first = ids.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = (ids.join(first, "digest").where("first_id IS NOT NULL AND NOT page_id <=> first_id")
             .select(F.col("page_id").alias("later_id"), F.col("digest").alias("later_digest"), "first_id").distinct())
    same = F.col("page_id").eqNullSafe(F.col("later_id")) & (F.col("digest") == F.col("later_digest"))
    rows = rows.join(later, same, "left").withColumn(
        "revisit", F.col("first_id").isNotNull() & (F.octet_length("payload") >= min_revisit_bytes))
    rows = rows.select("*", *[F.expr("uuid()").alias(c) for c in ("response_id", "request_id", "metadata_id")])

    uri = F.concat(F.lit("WARC-Target-URI: "), "url")
    with_response = F.concat(F.lit("WARC-Concurrent-To: <urn:uuid:"), "response_id", F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=UTF-8{CRLF}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(RECORD_END))
    profile = F.when(F.col("revisit"), F.lit(
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    asked = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)([^#]*)", 2)
    request = F.concat(F.lit("GET "), F.when(asked.startswith("/"), asked).otherwise(F.concat(F.lit("/"), asked)),
                       F.lit(f" HTTP/1.1{CRLF}Host: "),
                       F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1),
                       F.lit(RECORD_END))
    metadata = F.concat_ws(CRLF, F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
                           F.when(F.col("revisit"), F.concat(F.lit("refers-to-page-id: "),
                                                             F.col("first_id").cast("string"))), F.lit(""))
    records = F.array(
        _record(F.when(F.col("revisit"), "revisit").otherwise("response"), F.col("response_id"),
                F.when(F.col("revisit"), http).otherwise(F.concat(http, "payload")),
                "application/http;msgtype=response", uri, profile,
                F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest")),
        _record(F.lit("request"), F.col("request_id"), request, "application/http;msgtype=request", uri,
                with_response),
        _record(F.lit("metadata"), F.col("metadata_id"), metadata, "application/warc-fields", uri, with_response))
    (rows.select(F.explode(records).alias("value")).write
     .option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(path))


class _Inflated(io.RawIOBase):
    """A gzip file as a stream of bytes: one member or, as crawlers write it, one for each record."""

    def __init__(self, content: bytes) -> None:
        self.left, self.member = memoryview(content), zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        while True:
            if self.member.eof:
                self.left, self.member = memoryview(self.member.unused_data + bytes(self.left)), zlib.decompressobj(31)
            feed = self.member.unconsumed_tail
            if not feed:
                feed, self.left = self.left[:1 << 16], self.left[1 << 16:]
            if not feed:
                return 0
            if out := self.member.decompress(feed, len(into)):
                into[:len(out)] = out
                return len(out)


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines if b":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of one archive, in the columns of ``RECORD_SCHEMA``.

    ``fields`` are the HTTP headers, or the lines of a metadata record; ``payload`` is
    what follows them. Blocks are cut by their stated length, so payloads may hold anything.
    """
    while first := stream.readline():
        if not first.strip():
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {first[:40]!r}")
        head = _headers(list(iter(lambda: stream.readline().rstrip(b"\r\n"), b"")))
        block = stream.read(int(head["content-length"]))
        if len(block) < int(head["content-length"]):
            raise ValueError(f"record {head.get('warc-record-id')} is cut short")
        lines, payload = block, b""
        if head.get("content-type", "").startswith("application/http"):
            lines, _, payload = block.partition(b"\r\n\r\n")
        elif not head.get("content-type", "").startswith("application/warc-fields"):
            lines, payload = b"", block
        yield {"record_type": head.get("warc-type"), "record_id": head.get("warc-record-id"),
               "concurrent_to": head.get("warc-concurrent-to"), "target_uri": head.get("warc-target-uri"),
               "warc_date": head.get("warc-date"),
               "payload_digest": re.sub("^sha1:", "", head.get("warc-payload-digest", "")) or None,
               "fields": _headers(lines.split(b"\r\n")), "payload": payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in ``path``, gzipped or plain, in ``RECORD_SCHEMA``."""
    ship_library(spark)

    def records(batches):
        import pyarrow as pa

        names = ["record_type", "record_id", "concurrent_to", "target_uri", "warc_date", "payload_digest"]
        kinds = pa.schema([(n, pa.string()) for n in names]
                          + [("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
        held, size = [], 0
        for batch in batches:
            for content in batch.column(0):
                content = content.as_py()
                raw = _Inflated(content) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
                for record in parse_records(io.BufferedReader(raw, 1 << 20)):
                    held.append(record | {"fields": list(record["fields"].items())})
                    size += len(record["payload"]) + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, kinds)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, kinds)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(records, RECORD_SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row for each capture: ``target_uri, response, request, metadata``.

    Requests and metadata records join the response or revisit that they name in
    ``concurrent_to``; a capture without one of them has null there. Each part
    holds all columns of ``records``.
    """
    def part(name: str, *kinds: str) -> DataFrame:
        return records.where(F.col("record_type").isin(*kinds)).select(
            F.col("record_id" if name == "response" else "concurrent_to").alias("capture"), F.struct("*").alias(name))

    return (part("response", "response", "revisit").join(part("request", "request"), "capture", "left")
            .join(part("metadata", "metadata"), "capture", "left")
            .select("response.target_uri", "response", "request", "metadata"))
