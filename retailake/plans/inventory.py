"""Inventory jobs: current stock, cover, stock-out dates, reorder points,
unexplained losses, stock snapshots and low-stock alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailake.operators import inventory
from retailake.plans import basic
from retailake.plans.omnichannel import PRODUCT_MASTER_CTE, products, stores
from retailake.session import run_folder
from retailake.sources import sinks
from retailake.sources.tables import read_raw

#: Reporting day of the sample runs.
AS_OF = date(2024, 12, 31)

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("tienda_id", T.StringType()), T.StructField("producto_id", T.StringType()),
    T.StructField("fecha_conteo", T.DateType()), T.StructField("stock_actual", T.IntegerType()),
    T.StructField("fecha_snapshot", T.DateType())])


def current_stock(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Stock per store and product from the latest count up to a given day."""
    return inventory.current_stock(read_raw(spark, root, "inventario"), as_of)


def days_of_stock(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Days of cover per store and product from current stock and 28-day demand, with alert."""
    return inventory.days_of_stock(current_stock(spark, root, as_of),
                                   basic.basic_silver(spark, root), as_of)


def stockout_projection(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Day each store-product is expected to run out of stock."""
    return inventory.stockout_projection(days_of_stock(spark, root, as_of), as_of)


def replenishment(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Reorder point and suggested order quantity per store and product."""
    return inventory.replenishment(days_of_stock(spark, root, as_of))


def inventory_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    """Counts whose stock differs from previous stock plus receipts minus units sold."""
    return inventory.inventory_discrepancies(read_raw(spark, root, "inventario"),
                                             basic.basic_silver(spark, root))


def export_stock_snapshot(spark: SparkSession, root: str, as_of: date = AS_OF,
                          path: str | None = None) -> DataFrame:
    """Write current stock as a dated CSV snapshot (twice: the rewrite
    replaces the day) and read the folder back."""
    path = path or run_folder(spark, "snapshot_stock")
    stock = current_stock(spark, root, as_of)
    sinks.export_snapshot(stock, path, as_of)
    sinks.export_snapshot(stock, path, as_of)
    return spark.read.schema(SNAPSHOT_SCHEMA).option("header", "true").csv(path)


def stock_transfers(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Surplus stock to send to stores of the same region below their minimum, before anything is ordered."""
    as_of = as_of or read_raw(spark, root, "inventario").agg(F.max("fecha")).first()[0]
    return inventory.stock_transfers(current_stock(spark, root, as_of), products(spark, root), stores(spark, root))


# -- Reference SQL (DuckDB) ---------------------------------------------------

_STOCK = """
stock AS (
  SELECT tienda_id, producto_id, max(fecha) AS fecha_conteo,
         CAST(arg_max(stock, (fecha, -stock)) AS INTEGER) AS stock_actual
  FROM inventario WHERE stock IS NOT NULL AND fecha <= DATE '2024-12-31'
  GROUP BY tienda_id, producto_id)"""

CURRENT_STOCK_SQL = "WITH " + _STOCK + " SELECT * FROM stock"

_COVER = "WITH " + basic.SILVER_BASIC_CTE + "," + _STOCK + """,
demand AS (SELECT tienda_id, producto_id, sum(cantidad) AS u FROM silver
           WHERE fecha BETWEEN DATE '2024-12-04' AND DATE '2024-12-31' GROUP BY ALL),
cover AS (
  SELECT s.tienda_id, s.producto_id, s.stock_actual,
         CAST(coalesce(d.u, 0) AS DOUBLE) / 28.0 AS demanda_diaria,
         CASE WHEN coalesce(d.u, 0) <> 0
              THEN CAST(s.stock_actual * 28 AS DOUBLE) / CAST(d.u AS DOUBLE) END
           AS dias_stock
  FROM stock s LEFT JOIN demand d USING (tienda_id, producto_id))"""

DAYS_OF_STOCK_SQL = _COVER + """
SELECT tienda_id, producto_id, stock_actual, demanda_diaria, dias_stock,
       coalesce(dias_stock < 7, false) AS alerta FROM cover"""

STOCKOUT_PROJECTION_SQL = _COVER + """
SELECT tienda_id, producto_id, dias_stock,
       CAST(DATE '2024-12-31' + CAST(floor(dias_stock) AS INTEGER) AS DATE) AS fecha_quiebre
FROM cover"""

REPLENISHMENT_SQL = _COVER + """,
r AS (SELECT *, CAST(ceil(demanda_diaria * 5.0) AS BIGINT) AS punto_reorden,
             CAST(ceil(demanda_diaria * 12.0) AS BIGINT) AS objetivo FROM cover)
SELECT tienda_id, producto_id, stock_actual, punto_reorden,
       CAST(CASE WHEN stock_actual <= punto_reorden THEN greatest(objetivo - stock_actual, 0)
                 ELSE 0 END AS BIGINT) AS pedido_sugerido
FROM r"""

INVENTORY_DISCREPANCIES_SQL = "WITH " + basic.SILVER_BASIC_CTE + """,
counts AS (SELECT tienda_id, producto_id, fecha, min(stock) AS stock,
                  max(coalesce(recibido, 0)) AS recibido
           FROM inventario WHERE stock IS NOT NULL GROUP BY ALL),
seq AS (SELECT *, lag(fecha) OVER w AS fecha_anterior, lag(stock) OVER w AS stock_prev
        FROM counts WINDOW w AS (PARTITION BY tienda_id, producto_id ORDER BY fecha)),
e AS (
  SELECT q.tienda_id, q.producto_id, q.fecha, q.fecha_anterior,
         CAST(q.stock_prev + q.recibido - coalesce(
             (SELECT sum(cantidad) FROM silver s
              WHERE s.tienda_id = q.tienda_id AND s.producto_id = q.producto_id
                AND s.fecha > q.fecha_anterior AND s.fecha <= q.fecha), 0) AS BIGINT) AS esperado,
         CAST(q.stock AS INTEGER) AS stock
  FROM seq q WHERE q.fecha_anterior IS NOT NULL)
SELECT *, esperado - stock AS diferencia FROM e WHERE esperado - stock <> 0"""

EXPORT_STOCK_SNAPSHOT_SQL = "WITH " + _STOCK + """
SELECT *, DATE '2024-12-31' AS fecha_snapshot FROM stock"""

#: Senders and receivers whose stretches of the running totals overlap.
STOCK_TRANSFERS_SQL = "WITH " + PRODUCT_MASTER_CTE + """,
counts AS (SELECT tienda_id, producto_id, fecha, min(stock) AS stock FROM inventario WHERE stock IS NOT NULL GROUP BY ALL),
latest AS (SELECT tienda_id, producto_id, arg_max(stock, fecha) AS stock FROM counts GROUP BY ALL),
region_of AS (SELECT tienda_id, min(region) AS region FROM tiendas GROUP BY tienda_id),
d AS (SELECT region, producto_id, tienda_id, stock - stock_minimo AS sobra
      FROM latest JOIN product_master USING (producto_id) JOIN region_of USING (tienda_id)
      WHERE stock_minimo IS NOT NULL AND region IS NOT NULL),
t AS (SELECT *, sum(abs(sobra)) OVER (PARTITION BY region, producto_id, sobra > 0 ORDER BY abs(sobra) DESC, tienda_id) AS hasta
      FROM d WHERE sobra <> 0)
SELECT a.region, a.producto_id, a.tienda_id AS tienda_origen, b.tienda_id AS tienda_destino,
       CAST(least(a.hasta, b.hasta) - greatest(a.hasta - a.sobra, b.hasta + b.sobra) AS BIGINT) AS unidades
FROM t a JOIN t b ON a.region = b.region AND a.producto_id = b.producto_id AND a.sobra > 0 AND b.sobra < 0
WHERE least(a.hasta, b.hasta) > greatest(a.hasta - a.sobra, b.hasta + b.sobra)"""
