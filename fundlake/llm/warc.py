"""Web archives: writing and reading WARC files with Spark, and storing equal payloads once.

An archive is a folder of gzip files of WARC/1.1 records. The text writer puts the blank line
that ends a record after each row, so one row is one record. The text reader splits files at
the version line that begins one; a record whose own bytes hold such a line is put together
again by its declared length. Gzip files are read from start to end by one task each, a record
at a time, so memory is bounded by the largest record."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION, LINE = "WARC/1.1\r\n", "\r\n"
RECORD = pa.schema([
    ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
    ("captured_at", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])
FIELDS = {
    "warc-type": "record_type", "warc-record-id": "record_id", "warc-refers-to": "refers_to_id", "page-id": "page_id",
    "warc-target-uri": "url", "warc-date": "captured_at", "warc-payload-digest": "payload_digest",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of bytes in upper-case base 32: five bytes at a time are eight digits."""
    digest = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, captured_at: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """A response record for each of ``pages`` (page_id, url, html). A null page is empty; a null
    address is about:blank. Repeated rows are records of their own."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    return pages.select(
        F.lit("response").alias("record_type"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias("record_id"),
        F.lit(None).cast("string").alias("refers_to_id"), "page_id", "url", F.lit(captured_at).alias("captured_at"),
        base32_sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"), payload.alias("payload"))


def write_archive(records: DataFrame, path: str) -> None:
    """Writes records (columns as ``read_archive`` returns them) to a new folder. Revisits have no payload.

    White space and control characters in an address become %20, as a header line can't hold them."""
    revisit = F.col("record_type") == "revisit"
    payload = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit(2 * LINE))
    address = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    lines = [
        ("WARC-Type", F.col("record_type")), ("WARC-Record-ID", F.col("record_id")), ("WARC-Date", F.col("captured_at")),
        ("WARC-Target-URI", address), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")), ("Page-ID", F.col("page_id").cast("string")),
        ("WARC-Refers-To", F.when(revisit, F.col("refers_to_id"))), ("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        ("Content-Type", F.lit("application/http;msgtype=response")), ("Content-Length", (F.octet_length(http) + F.octet_length(payload)).cast("string")),
    ]
    head = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit("")) for name, value in lines]
    records.select(F.concat(F.lit(VERSION), *head, F.lit(LINE), http, payload).alias("value")).write.option("lineSep", 2 * LINE).option("compression", "gzip").text(path)


def whole_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header and block of each record, from what stands between version lines."""
    pieces = iter(pieces)
    for piece in pieces:
        head, found, block = piece.partition(b"\r\n\r\n")
        if not found:
            continue
        fields = dict(line.split(": ", 1) for line in head.decode().split(LINE))
        fields = {k.lower(): v for k, v in fields.items()}
        size = int(fields["content-length"])
        while len(block) < size:
            block += VERSION.encode() + next(pieces)
        yield fields, block[:size]


def parse(with_payload: bool, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for fields, block in whole_records(x.as_py() for batch in batches for x in batch.column(0)):
        http, _, payload = block.partition(b"\r\n\r\n")
        row = {name: fields.get(field) for field, name in FIELDS.items()}
        row["page_id"] = int(row["page_id"]) if row["page_id"] else None
        row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
        declared = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        row["payload_bytes"] = int(declared[0]) if declared else len(payload)
        row["payload"] = payload if with_payload and row["record_type"] == "response" else None
        rows.append(row)
        held += len(payload) if with_payload else 100
        if held > 4 << 20:
            yield pa.RecordBatch.from_pylist(rows, RECORD)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD)


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of an archive; without payloads only what the headers say."""
    lines = spark.read.option("lineSep", VERSION).text(path).select(F.col("value").cast("binary"))
    types = "record_type string, record_id string, refers_to_id string, page_id long, url string, captured_at string, payload_digest string, payload_bytes long, payload binary"
    return lines.mapInArrow(lambda batches: parse(with_payload, batches), types)


def resolve_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``records`` with equal payloads of at least ``least_bytes`` stored once: the response with the largest
    page_id stays, and the others revisit it. Smaller payloads are left alone.

    Headers alone are grouped by digest, combined before the shuffle; the join back may split a digest
    that very many records share."""
    original = records.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes)).groupBy("payload_digest").agg(
        F.max(F.struct("page_id", "record_id")).alias("original"))
    other = F.col("original.record_id") != F.col("record_id")
    joined = records.join(original, "payload_digest", "left")
    changed = {"record_type": F.when(other, F.lit("revisit")).otherwise(F.col("record_type")),
               "refers_to_id": F.when(other, F.col("original.record_id")).otherwise(F.col("refers_to_id")),
               "payload": F.when(~F.coalesce(other, F.lit(False)), F.col("payload"))}
    return joined.select(*[changed.get(c, F.col(c)).alias(c) for c in RECORD.names])


def deduplicate_archive(spark: SparkSession, source: str, target: str, least_bytes: int = 0) -> None:
    """Writes the archive ``source`` to the new folder ``target`` with each payload stored once."""
    write_archive(resolve_revisits(read_archive(spark, source), least_bytes), target)


def revisited_pages(records: DataFrame) -> DataFrame:
    """``records`` with refers_to, the page_id of the response that a revisit refers to."""
    responses = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"))
    return records.join(responses, "refers_to_id", "left")
