"""Prices charged against the list price valid at the moment of sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailake.operators.dimensions import bounded_broadcast


def price_history(changes: DataFrame) -> DataFrame:
    """One row per product: its prices as an array of (desde, version, precio).

    Of the changes up to an instant, the greatest version holds.  Each entry
    therefore takes over from ``desde`` on only if no earlier one has a greater
    version; deletes count as NULL prices, and repeated changes once.
    """
    earlier = Window.partitionBy("producto_id").orderBy("changed_at", "version").rowsBetween(Window.unboundedPreceding, -1)
    valid = (changes.select("producto_id", F.col("changed_at").alias("desde"), "version",
                            F.when(F.col("op") != "D", F.col("precio_lista")).alias("precio"), "changed_at")
             .withColumn("antes", F.max("version").over(earlier))
             .where(F.coalesce(F.col("version") > F.col("antes"), F.lit(True))))
    return valid.groupBy("producto_id").agg(F.array_sort(F.collect_list(F.struct("desde", "version", "precio"))).alias("precios"))


def price_at(time: Column, prices: str = "precios") -> Column:
    """The entry of a price history that holds at an instant: its price, or NULL."""
    past = F.filter(prices, lambda c: c["desde"] <= time)
    return F.get(past, F.size(past) - 1)["precio"]


def list_price_audit(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Per month, channel and store: completed sales above and below the list price.

    Each sale meets one row with its product's whole history, so repeated price
    changes never multiply sales.
    """
    sales = (silver.where(F.col("estado") == "completado").join(bounded_broadcast(price_history(changes)), "producto_id", "left")
             .select(F.trunc("fecha", "month").alias("mes"), "canal", "tienda_id", price_at(F.col("fecha_hora")).alias("lista"),
                     F.col("cantidad").cast("decimal(10,0)").alias("n"), F.col("monto_unitario").alias("precio")))
    above, below = F.col("precio") > F.col("lista"), F.col("precio") < F.col("lista")

    def charged(cond: Column, difference: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n") * difference)).cast("double"), F.lit(0.0))
    return sales.groupBy("mes", "canal", "tienda_id").agg(
        F.count(F.lit(1)).alias("lineas"), F.count_if(F.col("lista").isNull()).alias("sin_precio"),
        F.count_if(above).alias("sobre_lista"), F.count_if(below).alias("bajo_lista"),
        charged(above, F.col("precio") - F.col("lista")).alias("cobrado_de_mas"),
        charged(below, F.col("lista") - F.col("precio")).alias("cobrado_de_menos"))


#: The same audit in DuckDB's SQL, after the common table expressions of consolidated Silver.
LIST_PRICE_AUDIT_QUERY = """
, audited AS (
  SELECT CAST(date_trunc('month', s.fecha) AS DATE) AS mes, s.canal, s.tienda_id, s.cantidad, s.monto_unitario AS precio,
         (SELECT max_by(coalesce(CASE WHEN p.op <> 'D' THEN p.precio_lista END, -1), p.version) FROM productos p
          WHERE p.producto_id = s.producto_id AND p.changed_at <= s.fecha_hora) AS marked
  FROM silver s WHERE s.estado = 'completado'),
priced AS (SELECT *, CASE WHEN marked >= 0 THEN marked END AS lista FROM audited)
SELECT mes, canal, tienda_id, count(*) AS lineas, count(*) FILTER (WHERE lista IS NULL) AS sin_precio,
       count(*) FILTER (WHERE precio > lista) AS sobre_lista, count(*) FILTER (WHERE precio < lista) AS bajo_lista,
       CAST(coalesce(sum(cantidad * (precio - lista)) FILTER (WHERE precio > lista), 0) AS DOUBLE) AS cobrado_de_mas,
       CAST(coalesce(sum(cantidad * (lista - precio)) FILTER (WHERE precio < lista), 0) AS DOUBLE) AS cobrado_de_menos
FROM priced GROUP BY mes, canal, tienda_id"""
