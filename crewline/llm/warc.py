"""Web archives (WARC 1.1) in which pages with equal payloads are stored once.

Narrow headers (page id, payload digest, size) are grouped by digest to find each payload's original,
and joined back to name the pages that merely revisit it. Only then are the pages themselves read and
joined with that list, by page, so that thousands of equal pages don't meet in one task.

Each record is a gzip member of its own, so that archive tools can jump to it. A task joins members up to
a number of bytes, and Spark's text writer stores each such run as a file. They are read back file by file
and record by record, by the length that each header states.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.string())])


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a text in UTF-8: five hex digits make four base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload.cast("binary")), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages that repeat an original's payload: ``of_page, of_digest, refers_to``.

    The original of a payload is its page with the largest id; a null id counts as the smallest. Rows
    that share the original's id are originals too. Payloads of under ``least_bytes`` have no revisits.
    """
    headers = headers.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest").distinct()
    originals = headers.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"))
    return (headers.join(originals, "payload_digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
            .select(F.col("page_id").alias("of_page"), F.col("payload_digest").alias("of_digest"), "refers_to"))


def record_uri(page: Column) -> Column:
    return F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(page.cast("string"), F.lit("unknown")), F.lit(">"))


def members(records: Iterator[bytes], file_bytes: int) -> Iterator[bytes]:
    """Records as gzip members, in runs that end as soon as they have ``file_bytes``.

    The text writer puts a separator behind every run. It is the byte zero, and the last byte of the run is left
    out for it: a member ends with the size of its content, whose last byte is zero below 16 MB. A run that ends
    with a larger record gets an empty member at its end.
    """
    run, size, last = [], 0, 0
    for record in records:
        run.append(gzip.compress(record, 6, mtime=0))
        size, last = size + len(run[-1]), len(record)
        if size >= file_bytes:
            yield closed(run, last)
            run, size = [], 0
    if run:
        yield closed(run, last)


def closed(run: list[bytes], last: int) -> bytes:
    return b"".join([*run, gzip.compress(b"", mtime=0)] if last >> 24 else run)[:-1]


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, file_bytes: int = 32 << 20) -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) to gzip-compressed files in ``path``.

    A file is closed once it has ``file_bytes``, so no reader needs more memory than that and one record.

    A null html is an empty payload. A null url is written as ``urn:unknown``; white space and control
    characters in a url are escaped, as a header is one line.
    """
    payload = F.coalesce("html", F.lit(""))
    source = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("payload_digest"),
                          F.octet_length(payload).cast("bigint").alias("payload_bytes"))
    repeats = revisits(source.select("page_id", "payload_digest", "payload_bytes"), least_bytes)
    same = F.col("page_id").eqNullSafe(F.col("of_page")) & (F.col("payload_digest") == F.col("of_digest"))
    rows = source.join(repeats, same, "left")
    revisit = F.col("refers_to").isNotNull()
    url = F.regexp_replace(F.coalesce("url", F.lit("urn:unknown")), r"[\x00-\x20\x7F]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "payload_bytes",
                    F.lit("\r\n\r\n"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_uri(F.col("page_id")),
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), url, F.lit("\r\nWARC-Payload-Digest: sha1:"), "payload_digest",
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), record_uri(F.col("refers_to")),
                                 F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), length.cast("string"),
        F.lit("\r\n\r\n"), http, F.when(revisit, "").otherwise(F.col("payload")))
    ended = F.concat(record, F.lit("\r\n\r\n")).cast("binary")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (r.as_buffer() for batch in batches for r in batch.column(0))
        for run in members(records, file_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([run], pa.binary())], ["records"])

    (rows.select(ended.alias("record")).mapInArrow(joined, "records binary").select(F.col("records").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


def parse_archive(file: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive as rows of ``RECORDS``.

    A stored payload must have the size and digest that its headers state; a revisit's are taken from
    its headers, and its payload is null.
    """
    def fields() -> dict[str, str]:
        lines = iter(lambda: file.readline().rstrip(b"\r\n").decode(), "")
        return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}

    def page(uri: str | None) -> int | None:
        value = (uri or "").strip("<>").removeprefix(ID_PREFIX)
        return None if value in ("", "unknown") else int(value)

    while version := file.readline():
        if version != b"WARC/1.1\r\n":
            raise ValueError(f"no record starts at {version[:40]!r}")
        head = fields()
        end = file.tell() + int(head["content-length"])
        file.readline()
        size, digest = int(fields()["content-length"]), head["warc-payload-digest"].removeprefix("sha1:")
        content = file.read(end - file.tell())
        stored = head["warc-type"] == "response"
        if stored and (len(content) != size or base64.b32encode(hashlib.sha1(content).digest()).decode() != digest):
            raise ValueError(f"the payload of {head['warc-record-id']} isn't what its headers state")
        if file.read(4) != b"\r\n\r\n":
            raise ValueError(f"{head['warc-record-id']} doesn't end where its headers state")
        yield (page(head["warc-record-id"]), size, digest, head["warc-type"], page(head.get("warc-refers-to")),
               head["warc-target-uri"], content.decode() if stored else None)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``path``, with their payloads or, to save memory, without."""
    schema = RECORDS if payloads else pa.schema(list(RECORDS)[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                found: list[tuple] = []
                size = 0
                with gzip.open(io.BytesIO(content.as_buffer())) as file:
                    for row in parse_archive(file):
                        found.append(row[:len(schema)])
                        size += len(row[-1] or "") if payloads else 0
                        if len(found) == 5000 or size > 4 << 20:
                            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in found], schema)
                            found, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in found], schema)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).select("content")
            .mapInArrow(run, from_arrow_schema(schema)))
