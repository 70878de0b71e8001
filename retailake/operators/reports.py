"""Gold reports over consolidated Silver.

All reports aggregate first and join or rank afterwards, so joins and
windows only ever see one row per day, region, category, store or month,
never fact rows.  Money is summed exactly as decimal and reported as double.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailake.operators.dimensions import bounded_broadcast
from retailake.operators.ranking import top_k_per_group

COMPLETED = "completado"


def _dbl(c: str) -> Column:
    return F.col(c).cast("double")


def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(count))


def growth_pct(now: Column, before: Column) -> Column:
    """(now - before) / before x 100, unrounded; NULL when before is NULL or 0."""
    return F.when(before != 0, (now - before) / before * 100.0)


def with_status(silver: DataFrame, statuses: Sequence[str] | None) -> DataFrame:
    return silver if statuses is None else silver.where(F.col("estado").isin(*statuses))


def daily_top_products(silver: DataFrame, day: date | None = None, k: int = 10,
                       statuses: Sequence[str] | None = (COMPLETED,)) -> DataFrame:
    """Per day, the k best-selling products by revenue."""
    rows = with_status(silver, statuses)
    if day is not None:
        rows = rows.where(F.col("fecha") == F.lit(day))
    per_product = (rows.groupBy("fecha", "producto_id", "nombre_producto", "categoria")
                   .agg(F.sum("cantidad").alias("unidades_vendidas"),
                        F.sum("monto_total").alias("_ventas"),
                        F.count("transaction_id").alias("num_transacciones")))
    ranked = top_k_per_group(per_product, ["fecha"],
                             [F.desc("_ventas"), F.asc_nulls_first("producto_id"),
                              F.asc_nulls_first("nombre_producto")], k)
    return ranked.select("fecha", "producto_id", "nombre_producto", "categoria",
                         "unidades_vendidas", _dbl("_ventas").alias("ventas_totales"),
                         "num_transacciones", F.col("ranking").cast("int").alias("ranking"))


def regional_channel_sales(silver: DataFrame, day: date | None = None,
                           statuses: Sequence[str] | None = None) -> DataFrame:
    """Per day, region and category: revenue, mean line amount, lines per channel."""
    rows = with_status(silver, statuses)
    if day is not None:
        rows = rows.where(F.col("fecha") == F.lit(day))
    return (rows.groupBy("fecha", "region", "categoria")
            .agg(F.sum("monto_total").alias("_ventas"), F.count("monto_total").alias("_n"),
                 F.count_if(F.col("canal") == "POS").alias("ventas_tienda"),
                 F.count_if(F.col("canal") == "WEB").alias("ventas_web"),
                 F.count_if(F.col("canal") == "APP").alias("ventas_app"))
            .select("fecha", "region", "categoria", _dbl("_ventas").alias("ventas_totales"),
                    _mean("_ventas", "_n").alias("ticket_promedio"),
                    "ventas_tienda", "ventas_web", "ventas_app"))


def yoy_growth(regional: DataFrame, lag_days: int = 365, calendar_year: bool = False) -> DataFrame:
    """Each day-region-category revenue against the same key ``lag_days``
    earlier, or the same calendar date a year earlier with
    ``calendar_year`` (29 February then has no match).

    A left self-join of the (small) daily aggregate with null-safe keys, so
    NULL regions or categories match each other.
    """
    cur = regional.select("fecha", "region", "categoria", "ventas_totales")
    leap_day = (F.month("fecha") == 2) & (F.dayofmonth("fecha") == 29)
    shifted = (F.when(~leap_day, F.add_months("fecha", 12))
               if calendar_year else F.date_add("fecha", lag_days))
    prev = regional.select(shifted.alias("_f"),
                           F.col("region").alias("_r"), F.col("categoria").alias("_c"),
                           F.col("ventas_totales").alias("ventas_anterior"))
    joined = cur.join(prev, (cur.fecha == prev._f) & cur.region.eqNullSafe(prev._r)
                      & cur.categoria.eqNullSafe(prev._c), "left")
    return joined.select("fecha", "region", "categoria", "ventas_totales", "ventas_anterior",
                         growth_pct(F.col("ventas_totales"), F.col("ventas_anterior"))
                         .alias("crecimiento_yoy_pct"))


def daily_kpis_exact(silver: DataFrame) -> DataFrame:
    """Daily KPI rows with money still as exact decimals."""
    return (silver.groupBy("fecha", "region", "categoria")
            .agg(F.sum("monto_total").alias("total_ventas"),
                 F.sum("cantidad").alias("total_unidades"),
                 F.count("monto_total").alias("_n"),
                 F.count_distinct("transaction_id").alias("num_transacciones"),
                 F.count_distinct("cliente_id").alias("clientes_unicos")))


def daily_kpis(silver: DataFrame) -> DataFrame:
    """Per day, region and category: money, units, distinct ids and customers,
    plus year, month and quarter of the day."""
    exact = daily_kpis_exact(silver)
    return exact.select("fecha", "region", "categoria", _dbl("total_ventas").alias("total_ventas"),
                        "total_unidades", _mean("total_ventas", "_n").alias("ticket_promedio"),
                        "num_transacciones", "clientes_unicos",
                        F.year("fecha").alias("anio"), F.month("fecha").alias("mes"),
                        F.quarter("fecha").alias("trimestre"))


def monthly_rollup(daily_exact: DataFrame) -> DataFrame:
    """Monthly figures from daily Gold rows, without rereading Silver.

    Sums and counts are carried; the mean is recomputed from them; distinct
    customers are not additive and are not rolled up.
    """
    return (daily_exact.groupBy(F.trunc("fecha", "month").alias("mes"), "region", "categoria")
            .agg(F.sum("total_ventas").alias("_ventas"),
                 F.sum("total_unidades").alias("total_unidades"),
                 F.sum("num_transacciones").alias("num_transacciones"))
            .select("mes", "region", "categoria", _dbl("_ventas").alias("total_ventas"),
                    "total_unidades", "num_transacciones",
                    F.when(F.col("num_transacciones") != 0,
                           F.col("_ventas").cast("double") / F.col("num_transacciones"))
                    .alias("ticket_promedio")))


def store_region_performance(silver: DataFrame) -> DataFrame:
    """Monthly revenue per store, its share of its region and rank in the region."""
    per_store = (silver.where(F.col("tienda_id").isNotNull())
                 .groupBy(F.trunc("fecha", "month").alias("mes"), "region", "tienda_id")
                 .agg(F.sum("monto_total").alias("_ventas")))
    region = Window.partitionBy("mes", "region")
    return per_store.select(
        "mes", "region", "tienda_id", _dbl("_ventas").alias("ventas"),
        F.try_divide(F.col("_ventas").cast("double"),
                     F.sum("_ventas").over(region).cast("double")).alias("participacion_region"),
        F.row_number().over(region.orderBy(F.desc("_ventas"), F.asc("tienda_id")))
        .cast("int").alias("ranking_region"))


def monthly_cost(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Silver rows with the line cost from the product's current unit cost."""
    cost = products.select("producto_id", "costo_unitario")
    return silver.join(bounded_broadcast(cost), "producto_id", "left").withColumn(
        "_costo", F.col("cantidad").cast("decimal(10,0)") * F.col("costo_unitario"))


def monthly_trends(silver: DataFrame, products: DataFrame,
                   statuses: Sequence[str] | None = (COMPLETED,)) -> DataFrame:
    """Monthly revenue, gross margin, growth on last year and on last month.

    Growth is a self-join on shifted months (``add_months``), so a missing
    month yields NULL rather than silently comparing with an older one.
    """
    rows = monthly_cost(with_status(silver, statuses), products)
    monthly = (rows.groupBy(F.trunc("fecha", "month").alias("mes"))
               .agg(F.sum("monto_total").alias("_ventas"),
                    F.coalesce(F.sum("_costo"), F.lit(0)).alias("_costo")))
    m = monthly.select("mes", "_ventas", "_costo")
    year_ago = monthly.select(F.add_months("mes", 12).alias("_m12"),
                              F.col("_ventas").alias("_v12"))
    month_ago = monthly.select(F.add_months("mes", 1).alias("_m1"), F.col("_ventas").alias("_v1"))
    joined = (m.join(year_ago, m.mes == year_ago._m12, "left")
              .join(month_ago, m.mes == month_ago._m1, "left"))
    v = F.col("_ventas").cast("double")
    return joined.select(
        "mes", v.alias("ventas_totales"),
        (F.col("_ventas") - F.col("_costo")).cast("double").alias("margen_bruto"),
        growth_pct(v, F.col("_v12").cast("double")).alias("crecimiento_vs_anio_anterior"),
        growth_pct(v, F.col("_v1").cast("double")).alias("crecimiento_vs_mes_anterior"))


def hybrid_daily(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Daily revenue per channel: batch history beside live figures.

    ``batch`` and ``live`` are already aggregated per (fecha, canal) and
    cover disjoint days, so a plain union serves both.
    """
    return (batch.withColumn("fuente", F.lit("batch"))
            .unionByName(live.withColumn("fuente", F.lit("live")))
            .select("fecha", "canal", "fuente", "ventas_totales", "num_transacciones"))


def daily_channel_totals(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("fecha", "canal")
            .agg(F.sum("monto_total").cast("double").alias("ventas_totales"),
                 F.count(F.lit(1)).alias("num_transacciones")))
