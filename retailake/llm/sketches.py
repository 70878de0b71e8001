"""Document fingerprints that estimate how much of one text another contains.

A sketch keeps every shingle hash below a fixed fraction of the hash range,
so its size follows the document's and two sketches stay comparable however
unequal their documents are.  The sketch of a joined text is the union of the
parts' sketches.  Texts with few shingles keep their 64 smallest hashes; a sketch
with fewer holds all of its text's.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailake.llm.columns import add_columns

SHINGLE_BYTES = 12
FRACTION = 1 / 32
LEAST = 64
#: Rows whose texts are unpacked and compared together, to bound memory.
ROWS_AT_ONCE = 250
_LIMIT, _ALL = np.uint64(int(2**64 * FRACTION)), np.uint64(2**64 - 1)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def sketch(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's shingles below the limit, ``LEAST`` at least."""
    data = (text or "").encode()
    if not data:
        return np.zeros(0, np.uint64)
    data = data.ljust(SHINGLE_BYTES, b"\0")
    n = len(data) - SHINGLE_BYTES + 1
    head = np.ndarray((n,), "<u8", data, 0, (1,))
    tail = np.ndarray((n,), "<u4", data, 8, (1,))
    x = (head * _A) ^ (tail.astype(np.uint64) * _B)
    x = (x ^ (x >> np.uint64(31))) * _B
    x ^= x >> np.uint64(29)
    x *= _A
    x ^= x >> np.uint64(32)
    low = np.unique(x[x < _LIMIT])
    return low if len(low) >= LEAST else np.unique(x)[:LEAST]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smaller text's shingles that the other has, 0 to 1."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    # Both sketches are complete up to the lower of their two limits.
    limit = min(max(_LIMIT, x[-1]) if len(x) >= LEAST else _ALL for x in (a, b))
    a, b = a[a <= limit], b[b <= limit]
    if not len(a) or not len(b):
        return 0.0
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def to_string(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def from_string(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def add_fingerprints(docs: DataFrame, texts: dict[str, str], near: dict[str, tuple[str, str]]) -> DataFrame:
    """Add fingerprints and likenesses of text columns.

    ``texts`` names the fingerprint of each text column, or None for a column
    that is only compared; ``near`` names the likeness of two text columns.
    NULL and empty texts have the empty fingerprint, which is like itself only.
    """
    fields = {name: "string" for name in texts.values() if name} | {name: "double" for name in near}

    def compute(rows: pa.Array) -> list[pa.Array]:
        out: dict[str, list] = {name: [] for name in fields}
        for row in rows:
            found = {c: sketch(row[c].as_py()) for c in texts}
            for c, name in texts.items():
                if name:
                    out[name].append(to_string(found[c]))
            for name, (a, b) in near.items():
                out[name].append(likeness(found[a], found[b]))
        return [pa.array(values, pa.string() if fields[name] == "string" else pa.float64())
                for name, values in out.items()]

    made = add_columns(docs.select(F.struct(*docs.columns).alias("_document")), "_document", fields, compute, ROWS_AT_ONCE)
    return made.select(*[F.col("_document")[c].alias(c) for c in docs.columns if c not in fields], *fields)


def with_next_text(docs: DataFrame, name: str = "next_text") -> DataFrame:
    """Add the text of the next document in the order of ``doc_id``; the last gets the first's.

    Ranges of ids are sorted side by side; the first document of each range
    also goes to the range before it.  Ties are ordered by text, NULL ids last.
    """
    spark = docs.sparkSession
    order = F.coalesce("doc_id", F.lit(2**63 - 1))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(order.cast("double").alias("at")).approxQuantile("at", [i / parts for i in range(1, parts)], 0.002)
    cuts = sorted({int(c) for c in cuts if c < 2**63})
    part = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda c: c <= order)) if cuts else F.lit(0)
    others = [c for c in docs.columns if c not in ("text", name)]
    keyed = docs.select(F.struct(*others).alias("row"), order.alias("at"), part.alias("part"), F.lit(0).alias("ahead"),
                        F.xxhash64("text").alias("tie"), "text")
    # Texts travel compressed: they are nearly all of the shuffle.
    rows = add_columns(keyed, "text", {"text": "binary"}, _compress).withColumnRenamed("text", "packed")
    # One row per range.
    firsts = [tuple(r) for r in keyed.groupBy("part").agg(F.min("at")).orderBy("part").collect()]
    if not firsts:
        return docs.withColumn(name, F.lit(None).cast("string"))
    before = [(at, firsts[i - 1][0]) for i, (_, at) in enumerate(firsts)]
    ahead = (rows.drop("part", "ahead")
             .join(F.broadcast(spark.createDataFrame(before, "at long, part int")), "at")
             .select("row", "at", "part", F.lit(1).alias("ahead"), "tie", "packed"))
    window = Window.partitionBy("part").orderBy("ahead", "at", "tie")
    paired = (rows.select("row", "at", "part", "ahead", "tie", "packed").union(ahead)
              .withColumn("next", F.lead("packed").over(window)).where("ahead = 0")
              .select("row", F.struct("packed", "next").alias("packed")))
    restored = add_columns(paired, "packed", {"text": "string", "next": "string"}, _decompress, ROWS_AT_ONCE)
    return restored.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c)
                             for c in docs.columns if c != name], F.col("next").alias(name))


def _compress(texts: pa.Array) -> list[pa.Array]:
    squeeze = zstandard.ZstdCompressor(level=1).compress
    return [pa.array([squeeze(t.as_buffer()) if t.is_valid else None for t in texts], pa.binary())]


def _decompress(pairs: pa.Array) -> list[pa.Array]:
    restore = zstandard.ZstdDecompressor().decompress
    return [pa.array([None if t is None else restore(t).decode() for t in pairs.field(i).to_pylist()], pa.string())
            for i in range(2)]


def half_replaced(text: Column, following: Column) -> Column:
    """The text with its last half replaced by the beginning of another."""
    text, following = F.coalesce(text, F.lit("")), F.coalesce(following, F.lit(""))
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))
