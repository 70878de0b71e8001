"""Global positions without a single-partition window.

``Window.orderBy(...)`` with no partition clause moves every row into one
task.  Instead the rows are range-partitioned and sorted (the same plan as
``orderBy``), each partition numbers its own rows, and a tiny table of
per-partition row counts (one row per partition) turns local numbers into
global ones.  The numbered rows are written once and both the counts and
the final numbers are read from those files, so they always describe the
same partitioning (a second evaluation of a range partitioning could sample
different boundaries).  The sort is a total order, so a retried task
reproduces the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"
_ROW = "__row"
_OFFSET = "__offset"


def global_row_number(df: DataFrame, order: Sequence[Column], name: str,
                      path: str | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order.

    The numbered rows are written under ``path`` (a fresh folder in the
    session's work folder by default).
    """
    from retailake.session import run_folder
    from retailake.sources.sinks import materialize

    spark = df.sparkSession
    numbered = (df.orderBy(*order)
                .withColumn(_PART, F.spark_partition_id())
                .withColumn(_ROW, F.monotonically_increasing_id()))
    tagged = materialize(spark, numbered, path or run_folder(spark, "posiciones"))
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the position within the partition in the lower 33.
    local = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    offsets = (tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
               .withColumn(_OFFSET, F.coalesce(F.sum("__n").over(
                   Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .drop("__n"))
    return (tagged.join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.col(_OFFSET) + local + 1).cast("int"))
            .drop(_PART, _ROW, _OFFSET))


def global_running_sum(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` up to each row in ``order``, a total order."""
    from retailake.session import run_folder
    from retailake.sources.sinks import materialize

    spark = df.sparkSession
    tagged = materialize(spark, df.orderBy(*order).withColumn(_PART, F.spark_partition_id()),
                         run_folder(spark, "acumulados"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(_PART).agg(F.sum(value).alias("__n"))
               .select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET)))
    within = F.sum(value).over(Window.partitionBy(_PART).orderBy(*order))
    return (tagged.withColumn(name, within).join(F.broadcast(offsets), _PART)
            .withColumn(name, F.col(name) + F.col(_OFFSET)).drop(_PART, _OFFSET))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    k: int, name: str = "ranking") -> DataFrame:
    """Rows ranked 1..k within each group.

    The rank filter sits right after the window, so Spark plans a
    ``WindowGroupLimit`` that drops losers before the shuffle's sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
