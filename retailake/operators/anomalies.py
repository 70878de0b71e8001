"""Sudden drops in a product's hourly sales."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_sales(silver: DataFrame, grain: int = 3600) -> DataFrame:
    """Revenue per product and period of ``grain`` seconds (epoch-aligned,
    periods as epoch-period numbers)."""
    return (silver.where(F.col("fecha_hora").isNotNull())
            .groupBy("producto_id", F.floor(F.unix_seconds("fecha_hora") / grain).alias("_h"))
            .agg(F.sum("monto_total").alias("_v")))


def sales_drops(silver: DataFrame, start: datetime, end: datetime, lookback: int = 24,
                ratio: float = 0.5, grain: int = 3600) -> DataFrame:
    """Periods in [start, end] whose sales fall below ``ratio`` x the mean of
    the previous ``lookback`` periods (empty periods counting as 0).  The
    period is an hour by default (``grain`` in seconds).

    Sparse, exact and one pass: each hour with sales is sent to itself (as
    that hour's sales) and to the ``lookback`` hours after it (as part of
    their trailing sum), and one aggregate adds both up.  Only hours with a
    positive trailing mean are ever materialised; no dense product x hour
    grid is built.
    """
    h0 = int(start.timestamp()) // grain
    h1 = int(end.timestamp()) // grain
    hourly = hourly_sales(silver.where(
        (F.unix_seconds("fecha_hora") >= F.lit((h0 - lookback) * grain))
        & (F.unix_seconds("fecha_hora") < F.lit((h1 + 1) * grain))), grain)
    shifted = (hourly.select("producto_id", "_h", "_v",
                             F.explode(F.sequence(F.lit(0), F.lit(lookback))).alias("_k"))
               .withColumn("_t", F.col("_h") + F.col("_k"))
               .where(F.col("_t").between(h0, h1)))
    totals = (shifted.groupBy("producto_id", "_t")
              .agg(F.sum(F.when(F.col("_k") == 0, F.col("_v"))).alias("_own"),
                   F.sum(F.when(F.col("_k") > 0, F.col("_v"))).alias("_prev")))
    ventas = F.coalesce(F.col("_own"), F.lit(0)).cast("double")
    media = F.coalesce(F.col("_prev"), F.lit(0)).cast("double") / float(lookback)
    return (totals.select("producto_id", F.timestamp_seconds(F.col("_t") * grain).alias("hora"),
                          ventas.alias("ventas"), media.alias("media_previa"))
            .where((F.col("media_previa") > 0) & (F.col("ventas") < ratio * F.col("media_previa"))))
