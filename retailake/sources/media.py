"""Landed media and invoice files: stored, never decoded.

The catalogue keeps one row per file with its size, a content digest and
how many files share that exact content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Files under ``root`` as (path, modification_time, length, content)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root)


def catalog_files(files: DataFrame) -> DataFrame:
    """One row per path: bytes, SHA-256, lower-cased extension and copy count.

    Copies are counted by an aggregate on the digest joined back, so a
    content shared by many files is combined map-side and a skewed digest
    is split by adaptive execution instead of filling one window task.  The
    digests are kept in a checkpoint: each file is read and hashed once.
    """
    digested = files.select("path", "modification_time",
                            F.length("content").cast("long").alias("bytes"),
                            F.sha2("content", 256).alias("sha256"),
                            F.when(F.col("path").contains("."),
                                   F.lower(F.substring_index("path", ".", -1))).alias("tipo")).checkpoint()
    copies = digested.groupBy("sha256").agg(F.count(F.lit(1)).alias("copias"))
    return digested.join(copies, "sha256", "left").select(
        "path", "modification_time", "bytes", "sha256", "tipo", "copias")
