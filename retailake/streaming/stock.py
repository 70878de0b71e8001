"""Present stock from two streams: counts, and the sales since.

Every batch adds its counts and sales per store, product and day to a folder of
its own.  The stock of the pairs it touched is then worked out from all their
days, so neither the order of arrival nor a retried batch changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ("tienda_id", "producto_id")


def stock_moves(counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Counts and sales in one shape: store, product, day, stock counted, units sold."""
    counted = counts.where(F.col("stock").isNotNull()).select(*PAIR, "fecha", "stock", F.lit(None).cast("int").alias("cantidad"))
    sold = sales.select(*PAIR, "fecha", F.lit(None).cast("int").alias("stock"), "cantidad")
    return counted.unionByName(sold).where(F.col("fecha").isNotNull())


def daily_moves(moves: DataFrame) -> DataFrame:
    """The lowest count and the units sold of each pair and day; also merges such rows."""
    return moves.groupBy(*PAIR, "fecha").agg(F.min("stock").alias("stock"), F.sum("cantidad").alias("cantidad"))


def present_stock(days: DataFrame) -> DataFrame:
    """Latest count of each pair less its sales on later days; pairs never counted have no row.

    A count is made at the end of its day.
    """
    counted = (days.where(F.col("stock").isNotNull()).groupBy(*PAIR)
               .agg(F.max("fecha").alias("fecha_conteo"), F.max_by("stock", "fecha").alias("stock_contado")))
    sold = F.sum(F.when(F.col("fecha") > F.col("fecha_conteo"), F.col("cantidad")))
    return (days.join(counted, list(PAIR)).groupBy(*PAIR, "fecha_conteo", "stock_contado")
            .agg(F.coalesce(sold, F.lit(0)).cast("long").alias("vendidas"))
            .withColumn("stock_estimado", F.col("stock_contado") - F.col("vendidas")))
