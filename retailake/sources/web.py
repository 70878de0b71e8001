"""Incremental pulls of web-shop order lines.

The shop's database is read by a change cursor on ``updated_at``.  A pull
takes the rows with ``after < updated_at <= upto``; adjacent ranges never
overlap, so successive pulls partition the table.  The cursor is saved only
after the pulled rows are committed, so a run that stops before saving is
simply repeated whole.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def pull_range(orders: DataFrame, after: datetime | None, upto: datetime,
               cursor_col: str = "updated_at") -> DataFrame:
    """Rows changed in ``(after, upto]``; the filter reaches the scan."""
    cond = F.col(cursor_col) <= F.lit(upto).cast("timestamp")
    if after is not None:
        cond = (F.col(cursor_col) > F.lit(after).cast("timestamp")) & cond
    return orders.where(cond)


def read_jdbc_range(spark: SparkSession, url: str, table: str, after: datetime,
                    upto: datetime, cursor_col: str = "updated_at", num_partitions: int = 8,
                    **props) -> DataFrame:
    """The same pull against a relational source, split into parallel range reads."""
    df = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
          .option("partitionColumn", cursor_col).option("lowerBound", after.isoformat(" "))
          .option("upperBound", upto.isoformat(" ")).option("numPartitions", num_partitions)
          .options(**props).load())
    return pull_range(df, after, upto, cursor_col)


def read_cursor(spark: SparkSession, path: str) -> datetime | None:
    """The last committed cursor, or None before the first pull."""
    try:
        row = spark.read.json(path).orderBy(F.col("upto").desc()).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if row is None else datetime.fromisoformat(row["upto"])


def save_cursor(spark: SparkSession, path: str, upto: datetime) -> None:
    """Record a committed pull.  Appends, so the cursor history is kept."""
    spark.createDataFrame([(upto.isoformat(),)], "upto string").write.mode("append").json(path)


def incremental_pull(spark: SparkSession, orders: DataFrame, bronze_path: str,
                     cursor_path: str, upto: datetime) -> DataFrame:
    """Pull rows changed since the saved cursor up to ``upto`` into Bronze.

    Returns the rows this run pulled.  A pull's Bronze partition is named by
    the cursor it starts from and written by dynamic overwrite, so a run that
    stopped before saving its cursor is replaced by its repetition, even if
    that one reaches further.
    """
    after = read_cursor(spark, cursor_path)
    if after is not None and after >= upto:
        return orders.where(F.lit(False))
    pulled = pull_range(orders, after, upto)
    tag = f"after_{after.isoformat() if after else 'start'}"
    tagged = pulled.withColumn("pull_range", F.lit(tag))
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("pull_range").parquet(bronze_path))
    save_cursor(spark, cursor_path, upto)
    return (spark.read.schema(tagged.schema).parquet(bronze_path).where(F.col("pull_range") == tag)
            .drop("pull_range").select(*orders.columns))

