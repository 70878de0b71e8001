"""Table writers.

Writes go to a folder (or catalog table) and the caller reads the result
back, which cuts lineage: a lost executor later re-reads files instead of
recomputing the whole upstream plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _cluster_by_partition(df: DataFrame, by: Sequence[str]) -> DataFrame:
    # One shuffle on the partition columns so each task writes few
    # partitions; "rebalance" lets AQE split skewed partitions into several
    # files instead of one huge task.
    return df.hint("rebalance", *by) if by else df


def overwrite_path(df: DataFrame, path: str, by: Sequence[str] = (),
                   fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``, optionally partitioned."""
    (_cluster_by_partition(df, by).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*by).save(path))


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str],
                         fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; others stay untouched."""
    (_cluster_by_partition(df, by).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*by).save(path))


def append_partitioned(df: DataFrame, path: str, by: Sequence[str] = (),
                       fmt: str = "parquet") -> None:
    """Append files, partitioned by day, or by day and channel."""
    _cluster_by_partition(df, by).write.format(fmt).mode("append").partitionBy(*by).save(path)


def overwrite_table(df: DataFrame, name: str, by: Sequence[str] = ()) -> None:
    """Replace a catalog table as a whole.

    The writer gets no options: the table would keep them for later inserts.
    """
    _cluster_by_partition(df, by).write.mode("overwrite").partitionBy(*by).saveAsTable(name)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet",
              merge_schema: bool = False) -> DataFrame:
    return spark.read.format(fmt).option("mergeSchema", str(merge_schema).lower()).load(path)


def append_evolving(df: DataFrame, path: str) -> None:
    """Append a batch whose schema may have gained columns.

    Parquet keeps each file's own schema; readers combine them with the
    ``mergeSchema`` option, so older rows read new columns as NULL.
    """
    df.write.mode("append").parquet(path)


def export_snapshot(df: DataFrame, path: str, day, fmt: str = "csv",
                    column: str = "fecha_snapshot") -> None:
    """Write a dated snapshot under ``<column>=<day>``; rewriting a day replaces it."""
    out = df.withColumn(column, F.lit(day).cast("date"))
    writer = out.write.format(fmt).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(column)
    if fmt == "csv":
        writer = (writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    writer.save(path)


def _partition_dir(by: Sequence[str], values: Sequence) -> str:
    return "/".join(f"{c}={v}" for c, v in zip(by, values))


def replace_partitions(spark: SparkSession, staged_path: str, target_path: str,
                       by: Sequence[str], scope: Column | None = None,
                       fmt: str = "parquet") -> None:
    """Make the target's partitions within ``scope`` equal to the staged rows.

    Partitions with staged rows are rewritten by a dynamic overwrite; those
    in scope that existed before but have no staged rows are rewritten with
    zero rows, so a day whose rows all disappear ends empty instead of
    keeping stale files.  Other partitions are untouched.  The staged rows
    must already be written (at ``staged_path``), which also allows a table
    to be rewritten from its own contents.
    """
    old = spark.read.format(fmt).load(target_path)
    # The target's schema also reads a staged folder that received no rows.
    staged = spark.read.format(fmt).schema(old.schema).load(staged_path)
    new_keys = {tuple(r) for r in staged.select(*by).distinct().collect()}
    if scope is not None:
        old = old.where(scope)
    old_keys = {tuple(r) for r in old.select(*by).distinct().collect()}
    overwrite_partitions(staged, target_path, by, fmt)
    empty = staged.drop(*by).where(F.lit(False))

    def empty_partition(key) -> None:
        empty.write.format(fmt).mode("overwrite").save(f"{target_path}/{_partition_dir(by, key)}")

    # Each emptied partition is its own folder, so the small writes can run
    # as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(empty_partition, sorted(old_keys - new_keys, key=str)))


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, for plans that use it several times.

    The written files replace recomputation from the raw inputs, both for
    each later use and when an executor holding intermediate data is lost.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
