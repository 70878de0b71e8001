"""Dimensional model of consolidated sales on natural keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_COLUMNS = ("transaction_id", "fecha", "fecha_hora", "canal", "tienda_id", "cliente_id",
                "producto_id", "cantidad", "monto_unitario", "monto_total", "descuento", "estado")


def fact_sales(silver: DataFrame) -> DataFrame:
    """Narrow fact: keys, measures and status; attributes live in dimensions."""
    return silver.select(*FACT_COLUMNS)


def date_dimension(silver: DataFrame) -> DataFrame:
    """Every calendar day between the first and last sale, with its parts."""
    bounds = silver.agg(F.min("fecha").alias("a"), F.max("fecha").alias("b"))
    days = bounds.select(F.explode(F.sequence("a", "b")).alias("fecha"))
    return days.select("fecha", F.year("fecha").alias("anio"), F.quarter("fecha").alias("trimestre"),
                       F.month("fecha").alias("mes"), F.dayofmonth("fecha").alias("dia"),
                       F.dayofweek("fecha").alias("dia_semana"),
                       F.trunc("fecha", "month").alias("inicio_mes"))


def star_schema(silver: DataFrame, products: DataFrame, stores: DataFrame,
                members: DataFrame) -> dict[str, DataFrame]:
    """Fact plus product, store, customer and date dimensions."""
    return {
        "hechos_ventas": fact_sales(silver),
        "dim_producto": products.select("producto_id", "nombre", "categoria", "marca",
                                        "precio_lista", "costo_unitario"),
        "dim_tienda": stores.select("tienda_id", "nombre", "region", "ciudad", "tamano"),
        "dim_cliente": members.select("cliente_id", "segmento", "region", "fecha_alta"),
        "dim_fecha": date_dimension(silver),
    }
