"""Archives round trip, and copies are stored once."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

from fundlake.llm import warc

#: Made-up pages, with archive lines inside a page, copies, nulls and repeated rows.
PAGES = [
    (1, "http://a.example/1", "<p>Één</p>"), (2, "http://a.example/2\r\nWARC-Type: bad", "<p>Één</p>"), (7, None, "<p>Één</p>"),
    (3, "http://b.example/", "text\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"),
    (4, "u", None), (5, "u", ""), (6, "v", "once" * 50_000), (6, "v", "once" * 50_000), (None, "w", "\r\n\r\n"),
]


def test_round_trip_and_revisits(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    warc.write_archive(warc.page_records(pages), f"{tmp_path}/all")
    rows = warc.read_archive(spark, f"{tmp_path}/all").collect()
    assert sorted((r.page_id or 0, r.payload.decode()) for r in rows) == sorted((p or 0, h or "") for p, _, h in PAGES)
    warc.deduplicate_archive(spark, f"{tmp_path}/all", f"{tmp_path}/once")
    out = warc.revisited_pages(warc.read_archive(spark, f"{tmp_path}/once")).collect()
    assert len(out) == len(PAGES)
    for r in out:
        group = [p for p, _, h in PAGES if base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() == r.payload_digest]
        html = next((h or "").encode() for p, _, h in PAGES if p == r.page_id)
        assert r.payload_bytes == len(html) and r.payload_digest == base64.b32encode(hashlib.sha1(html).digest()).decode()
        assert r.payload == (html if r.record_type == "response" else None)
        assert r.refers_to == (None if r.record_type == "response" else max(group))
    assert sorted(r.page_id or 0 for r in out if r.record_type == "response") == [0, 3, 5, 6, 7]
    text = b"".join(gzip.open(f).read() for f in Path(tmp_path, "once").glob("*.gz"))
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: ") and text.endswith(b"\r\n\r\n")


def test_small_payloads_and_empty_tables(spark, tmp_path):
    records = warc.page_records(spark.createDataFrame(PAGES, "page_id long, url string, html string"))
    warc.write_archive(records, f"{tmp_path}/a")
    kept = warc.resolve_revisits(warc.read_archive(spark, f"{tmp_path}/a"), least_bytes=100)
    assert sorted(r.page_id for r in kept.collect() if r.record_type == "revisit") == [6]
    warc.write_archive(records.limit(0), f"{tmp_path}/none")
    assert warc.read_archive(spark, f"{tmp_path}/none").count() == 0
