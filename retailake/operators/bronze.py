"""Bronze: raw rows landed unchanged, stamped with lineage."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailake.functions import business_day


def stamp_ingest(df: DataFrame, at: datetime, source: str = "csv_upload") -> DataFrame:
    """Keep every row and column; add ``ingested_at`` and ``source``.

    ``at`` is injected so a rerun stamps the same instant.
    """
    return df.withColumns({"ingested_at": F.lit(at).cast("timestamp"),
                           "source": F.lit(source)})


def batch_id(at: datetime, source: str, files: Sequence[str] = ()) -> str:
    """Stable id of one landing batch, from its instant, source and input files.

    A rerun gives the same id; another drop landed at the same instant has
    other files and so another id.
    """
    return hashlib.sha256("|".join([at.isoformat(), source, *sorted(files)]).encode()).hexdigest()[:16]


def land_bronze(df: DataFrame, path: str, at: datetime,
                source: str = "csv_upload", batch: str | None = None) -> None:
    """Append a batch to Bronze, partitioned by ingest day and batch.

    A batch is known by ``batch`` or else by its input files; rows that come
    from no file need a name, or two of them could not be told apart.

    The batch partition is written with dynamic overwrite, so running the
    same batch again replaces its own files and leaves every other batch
    untouched: the batch is recorded once.  No shuffle: each input task
    writes its own file.
    """
    files = [batch] if batch is not None else df.inputFiles()
    if not files:
        raise ValueError("a batch without input files needs a name")
    out = (stamp_ingest(df, at, source)
           .withColumn("ingest_date", business_day(F.col("ingested_at")))
           .withColumn("batch_id", F.lit(batch_id(at, source, files))))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_date", "batch_id").parquet(path))


def read_bronze_batch(spark: SparkSession, path: str, at: datetime | None = None,
                      source: str = "csv_upload") -> DataFrame:
    """Bronze rows, optionally only those landed at one instant from one source."""
    df = spark.read.parquet(path)
    if at is not None:
        instant = F.lit(at).cast("timestamp")
        df = df.where((F.col("ingest_date") == business_day(instant))
                      & (F.col("ingested_at") == instant) & (F.col("source") == source))
    return df.drop("ingest_date", "batch_id")
