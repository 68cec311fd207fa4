"""Web archives and a content-addressed store that holds each of their payloads once.

``write_archive`` writes WARC 1.1 files, in which every record is a gzip member of its
own.  Among captures with equal payloads (by SHA-256) one becomes the ``response`` that
holds the bytes; the others become ``revisit`` records.  ``store_archive`` reads such
files, checks every payload against its digests and stores two tables: the exact headers
of all records, and the payloads, once each, under their SHA-256.  ``full_records`` joins
the two back to whole records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import staged

FILE_BYTES = 64 << 20  # compressed bytes after which an archive file ends
BATCH_BYTES = 8 << 20  # payload bytes handed on at once while reading
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers write it.

    Ten hex digits are eight base32 digits; ``conv`` gives those as 0-9 and A-V."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, digest: Column) -> Column:
    """A UUID that follows from the page and its payload."""
    name = F.md5(F.concat_ws("/", page_id, digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _archive_files(file_bytes: int):
    """Compress each record by itself and hand on the bytes of one file at a time.

    The text writer ends each file with a zero byte.  That is the last byte of a gzip member of
    less than 16 MB, so it is left out here; after a larger record, an empty member follows."""

    def file(members: list[bytes]) -> pa.RecordBatch:
        if members[-1][-1]:
            members.append(gzip.compress(b"", mtime=0))
        return pa.RecordBatch.from_arrays([pa.array([b"".join(members)[:-1]], pa.binary())], ["value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for record in batch.column("record"):
                members.append(gzip.compress(record.as_buffer(), 6, mtime=0))
                size += len(members[-1])
                if size >= file_bytes:
                    yield file(members)
                    members, size = [], 0
        if members:
            yield file(members)

    return run


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    The payload is the html in UTF-8; a null html is an empty payload.  Of pages
    with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    page_id is the response, the others revisit it; smaller payloads are always
    written.  White space and control characters in a url are percent-encoded.
    Repeated rows each get a record.  A page without an id is a response unless a
    page with an id has the same payload.  An empty table gives an archive without
    records.  A file ends after ``file_bytes`` compressed bytes.
    """
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("key", F.sha2("html", 256))
    # Only payloads that several pages share need a join; the table's stored size decides how it is made.
    shared = staged(
        captures.where(F.octet_length("html") >= least_bytes)
        .groupBy("key")
        .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
        .where((F.col("pages") > 1) & F.col("first_id").isNotNull())
        .select("key", "first_id"),
        "shared-payloads",
    )
    records = captures.join(shared, "key", "left").withColumn(
        "revisit", F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    )
    payload = F.when(F.col("revisit"), F.lit("")).otherwise(F.col("html"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
    )
    revisited = F.when(F.col("revisit"), _record_id(F.col("first_id"), F.col("key")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", _record_id(F.col("page_id"), F.col("key"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
        _header("Payload-SHA256", F.col("key")),
        _header("WARC-Profile", F.when(F.col("revisit"), F.lit(REVISIT_PROFILE))),
        _header("WARC-Refers-To", revisited),
        _header("Page-ID", F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(payload)).cast("string"),
        F.lit("\r\n\r\n"),
        http,
        payload,
        F.lit("\r\n\r\n"),
    )
    files = records.select(record.cast("binary").alias("record")).mapInArrow(_archive_files(file_bytes), "value binary")
    files.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """Exact header, header fields (lower-case names) and content of each record in a WARC stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        lines = [version]
        while (line := stream.readline()) not in (b"\r\n", b""):
            lines.append(line)
        header = b"".join(lines)
        found = re.findall(r"^([^:\r\n]+): *(.*?)\r?$", header.decode("utf-8", "replace"), re.M)
        fields = {name.lower(): value for name, value in found}
        length = int(fields["content-length"])
        content = stream.read(length)
        if len(content) != length or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield header + line, fields, content


_RECORD = pa.schema(
    [
        ("place", pa.string()),
        ("header", pa.binary()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_key", pa.string()),
        ("payload", pa.binary()),
    ]
)


def _checked_key(fields: dict[str, str], payload: bytes) -> str:
    """The SHA-256 of a payload, which must match both digests in its header."""
    key = hashlib.sha256(payload).hexdigest()
    weak = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if fields["warc-payload-digest"] != f"sha1:{weak}" or fields["payload-sha256"] != key:
        raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
    return key


def _reader(with_payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for path, file in zip(batch.column("path").to_pylist(), batch.column("content")):
                for number, (header, fields, content) in enumerate(parse_records(gzip.GzipFile(fileobj=io.BytesIO(file.as_buffer())))):
                    http, blank, payload = content.partition(b"\r\n\r\n")
                    stored = fields["warc-type"] != "revisit"
                    key = _checked_key(fields, payload) if stored else fields["payload-sha256"]
                    page_id = fields.get("page-id")
                    rows.append(
                        (
                            f"{path}#{number}", header + http + blank, int(page_id) if page_id else None, fields.get("warc-target-uri"),
                            fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:"), key,
                            payload if stored and with_payloads else None,
                        )
                    )
                    held += len(header) + len(http) + with_payloads * len(payload)
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD)], schema=_RECORD)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD)], schema=_RECORD)

    return run


def read_archive(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """The records that ``write_archive`` wrote under ``path``, each payload checked against its digests.

    Returns ``place`` (file and number within it), ``header`` (exact bytes, up to the
    payload), ``page_id``, ``url``, ``record_type``, ``payload_digest`` (SHA-1 in base32),
    ``payload_key`` (SHA-256 in hex) and ``payload``, which is null for a revisit and
    without ``with_payloads``.  A page without an id or a url has null there."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        _reader(with_payloads),
        "place string, header binary, page_id long, url string, record_type string, payload_digest string, "
        "payload_key string, payload binary",
    )


def store_archive(spark: SparkSession, path: str, store: str) -> None:
    """Store the records under ``path`` as two tables in the new folder ``store``.

    ``headers`` has a row per record, without its payload.  ``payloads`` has each distinct
    payload once: ``payload_key``, ``held_by`` (page_id of the record it was taken from) and
    ``payload``.  An archive without records gives two empty tables."""
    read_archive(spark, path, with_payloads=False).drop("payload").write.option("compression", "zstd").parquet(f"{store}/headers")
    responses = spark.read.parquet(f"{store}/headers").where("record_type <> 'revisit'")
    # Payloads that lie in the archive several times: one place of each is taken.
    repeated = staged(
        responses.groupBy("payload_key").agg(F.min("place").alias("taken"), F.count(F.lit(1)).alias("places")).where("places > 1"),
        "repeated-payloads",
    )
    payloads = (
        read_archive(spark, path)
        .where("payload is not null")
        .join(repeated, "payload_key", "left")
        .where("taken is null or taken = place")
        .select("payload_key", F.col("page_id").alias("held_by"), "payload")
    )
    payloads.write.option("compression", "zstd").parquet(f"{store}/payloads")


def full_records(spark: SparkSession, store: str) -> DataFrame:
    """Every record of a store with its payload, revisits too, and ``refers_to``: the page_id of
    the record that a revisit refers to (null for others)."""
    # Both sides are plain scans, so adaptive execution can split the records of a very common payload.
    headers, payloads = spark.read.parquet(f"{store}/headers"), spark.read.parquet(f"{store}/payloads")
    return (
        headers.join(payloads, "payload_key", "left")
        .withColumn("refers_to", F.when(F.col("record_type") == "revisit", F.col("held_by")))
        .drop("held_by")
    )


def archived_bytes() -> Column:
    """The exact bytes of a full record as they stood in its archive file, before compression."""
    own = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat("header", own, F.lit(b"\r\n\r\n"))
