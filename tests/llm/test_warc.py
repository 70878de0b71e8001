"""WARC archives: exact round trips of pages made up for the tests."""

import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from retailake.llm.warc import read_archives, write_archives

AT = datetime(2025, 1, 1, tzinfo=timezone.utc)
SCHEMA = "page_id long, url string, html string, n int, chunk string"


def pages():
    long = "<p>áé漢\r\n\r\nWARC/1.1\r\n</p>" * 3000
    texts = [(1, "same"), (2, "same"), (9, "same"), (9, "same"), (3, ""), (4, None), (5, long), (6, long), (7, "x"), (None, "y"),
             (None, "same"), (10, "😀" * 999)]
    return [(i, None if i == 3 else f"http://h/{i}?q=a b\n", text, 1, "clash") for i, text in texts]


def base32(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_round_trip(spark, scratch, least_bytes):
    write_archives(spark.createDataFrame(pages(), SCHEMA).repartition(3), scratch, AT, least_bytes, chunk_chars=1000)
    rows = read_archives(spark, scratch, chunk_bytes=700).collect()
    payloads = [(i, (text or "").encode()) for i, _, text, *_ in pages()]
    expected = []
    for page, data in payloads:
        holder = max((i for i, other in payloads if other == data and i is not None), default=None)
        stored = len(data) < least_bytes or holder is None or page == holder
        expected.append((None if page is None else str(page), len(data), base32(data), "response" if stored else "revisit",
                         None if stored else str(holder)))
    found = [(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows if r.last]
    assert sorted(found, key=str) == sorted(expected, key=str)

    own = sorted((r for r in rows if r.record_id == "6"), key=lambda r: r.chunk)
    assert b"".join(r.data for r in own) == dict(payloads)[6] and len(own) > 100
    done = b""
    for r in own:
        done += r.data
        assert len(r.data) <= 700 and (r.payload_bytes, r.payload_digest) == (len(done), base32(done))


def test_records_are_compressed_one_by_one(spark, scratch):
    write_archives(spark.createDataFrame([(1, "http://h/", "<p>", 0, "")], SCHEMA), scratch, AT)
    archive = spark.read.format("binaryFile").load(f"{scratch}/*.warc.gz").first().content
    text = gzip.decompress(archive).decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\n")
    assert text.endswith("\r\n\r\n<p>\r\n\r\n")


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), scratch, AT)
    assert read_archives(spark, scratch).where(F.col("last")).count() == 0
