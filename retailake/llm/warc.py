"""Web pages in WARC archives, written and read as a table of payload chunks.

A record's payload passes as rows of record and chunk number, both ways, so a
task never holds more than a few chunks of an oversized page.  Each chunk read
carries length and SHA-1 of the payload up to its end; the last one's are those
of the whole payload.  A payload that occurs several times is stored once and
the other records refer to it.

Archives go through ``pyarrow.fs``, which reaches local folders and the usual
stores; the folder must be shared by all executors.  A table of contents names
the archives of finished tasks, so what a lost executor leaves is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailake.operators.dimensions import bounded_broadcast

ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENTS = pa.schema([("archive", pa.string()), ("records", pa.int64())])
_CHUNK = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.string()), ("chunk", pa.int64()), ("last", pa.bool_()), ("data", pa.binary()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
_CHUNK_DDL = ("record_id string, url string, record_type string, refers_to string, chunk long, last boolean, "
              "data binary, payload_bytes long, payload_digest string")
#: Rows leave a task once they hold so many bytes.
_BATCH_BYTES = 8 << 20


def _header(row: dict, at: datetime) -> bytes:
    """Header of a record, followed by the HTTP header that begins its block."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['bytes']}\r\n\r\n").encode()
    revisit = row["refers_to"] is not None
    fields = {"WARC-Type": "revisit" if revisit else "response",
              "WARC-Record-ID": f"<{ID}{quote(row['id'] or '', safe='')}>",
              "WARC-Date": at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode(),
              "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(http) + (0 if revisit else row["bytes"])}
    if row["url"] is not None:
        fields["WARC-Target-URI"] = quote(row["url"], safe="!#$&'()*+,/:;=?@[]~")
    if revisit:
        fields |= {"WARC-Refers-To": f"<{ID}{quote(row['refers_to'], safe='')}>", "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http


def _write(batches: Iterator[pa.RecordBatch], folder: str, at: datetime) -> Iterator[pa.RecordBatch]:
    """Write one archive from chunk rows in order; each record is compressed on its own."""
    store, path = FileSystem.from_uri(folder)
    name, records, out, packer = f"{uuid.uuid4().hex}.warc.gz", 0, None, None
    for batch in batches:
        for i in range(len(batch)):
            row = {field: batch.column(k)[i].as_py() for k, field in enumerate(batch.schema.names)}
            if row["chunk"] == 0:
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(wbits=31)
                out.write(packer.compress(_header(row, at)))
                records += 1
            out.write(packer.compress(row["data"].encode()))
            if row["last"]:
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())
    if out:
        out.close()
        yield pa.RecordBatch.from_pylist([{"archive": name, "records": records}], _CONTENTS)


def write_archives(pages: DataFrame, folder: str, at: datetime, least_bytes: int = 0,
                   chunk_chars: int = 1 << 20) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to a new ``folder``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the greatest page_id holds the payload and the others are revisits of
    it; rows that repeat that page hold it too.  A NULL html is an empty
    payload, a NULL url is left out, and an empty table gives no archive.
    Characters that a header can't hold are percent-encoded in urls.
    """
    store, path = FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").alias("id"), "url", html.alias("html"), F.sha1(html).alias("sha1"),
                         F.octet_length(html).cast("long").alias("bytes"))
    # One row per repeated payload: rows with a common payload combine before the shuffle.
    repeated = (pages.where(F.col("bytes") >= least_bytes).groupBy("sha1")
                .agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n").checkpoint())
    revisit = F.col("holder").isNotNull() & ~F.col("id").eqNullSafe(F.col("holder"))
    payload = F.when(F.col("refers_to").isNull(), F.col("html")).otherwise("")
    last = F.floor(F.greatest(F.length("html") - 1, F.lit(0)) / chunk_chars).cast("int")
    chunks = (pages.join(bounded_broadcast(repeated, 64 << 20), "sha1", "left")
              .withColumn("refers_to", F.when(revisit, F.col("holder").cast("string")))
              .withColumn("html", payload).withColumn("n", last)
              .select("*", F.explode(F.sequence(F.lit(0), F.col("n"))).alias("chunk"))
              .select(F.col("id").cast("string").alias("id"), "url", "sha1", "bytes", "refers_to", "chunk",
                      (F.col("chunk") == F.col("n")).alias("last"),
                      F.substring("html", F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars)).alias("data")))
    (chunks.mapInArrow(lambda batches: _write(batches, folder, at), "archive string, records long")
     .write.parquet(f"{folder}/contents"))


def _fields(lines: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields up to the next blank line, and the bytes read."""
    fields, size = {}, 0
    while True:
        line = lines.readline()
        size += len(line)
        if not line.strip():
            return fields, size
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()


def _records(source: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    """Chunk rows of all records of an archive."""
    while source.readline():
        warc, _ = _fields(source)
        http, size = _fields(source)
        left, digest = int(warc["content-length"]) - size, hashlib.sha1()
        row = {"record_id": unquote(warc["warc-record-id"].strip("<>").removeprefix(ID)) or None,
               "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"], "refers_to": None}
        stated = warc["warc-payload-digest"].removeprefix("sha1:")
        if warc["warc-type"] == "revisit":
            yield row | {"refers_to": unquote(warc["warc-refers-to"].strip("<>").removeprefix(ID)), "chunk": 0,
                         "last": True, "data": b"", "payload_bytes": int(http["content-length"]),
                         "payload_digest": stated}
        else:
            number = done = 0
            while left or not number:
                data = source.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError(f"record {row['record_id']} ends early")
                digest.update(data)
                left, done = left - len(data), done + len(data)
                so_far = base64.b32encode(digest.digest()).decode()
                if not left and so_far != stated:
                    raise ValueError(f"payload of record {row['record_id']} is damaged")
                yield row | {"chunk": number, "last": not left, "data": data, "payload_bytes": done,
                             "payload_digest": so_far}
                number += 1
        source.read(4)


def read_archives(spark: SparkSession, folder: str, chunk_bytes: int = 1 << 20) -> DataFrame:
    """Chunks of all records in the archives of ``folder``.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) hold for the
    payload up to the end of the chunk; on the row marked ``last``, and for a
    revisit, which has no data of its own, they hold for the whole payload.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        for name in (name.as_py() for batch in batches for name in batch.column(0)):
            with store.open_input_stream(f"{path}/{name}", compression=None) as packed:
                rows, held = [], 0
                for row in _records(io.BufferedReader(gzip.GzipFile(fileobj=packed), 1 << 16), chunk_bytes):
                    rows.append(row)
                    held += len(row["data"]) + 256
                    if held >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _CHUNK)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _CHUNK)

    names = spark.read.parquet(f"{folder}/contents").select("archive")
    return names.repartition(max(names.count(), 1)).mapInArrow(read, _CHUNK_DDL)
