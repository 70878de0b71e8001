"""Inventory: current stock, cover, stock-out dates, reorder points and losses.

Stock readings are reduced per (store, product) with single aggregates, and
sales are pre-aggregated per (store, product, day) before they meet the
readings, so a fast-selling product never puts its raw sales rows in one
task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailake.operators.dimensions import bounded_broadcast

PAIR = ["tienda_id", "producto_id"]


def daily_counts(inventory: DataFrame, as_of: date | None = None) -> DataFrame:
    """One reading per (store, product, day): the lowest stock of that day's
    counts, with the day's receipts (NULL read as 0)."""
    rows = inventory.where(F.col("stock").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("fecha") <= F.lit(as_of))
    return (rows.groupBy(*PAIR, "fecha")
            .agg(F.min("stock").alias("stock"),
                 F.max(F.coalesce(F.col("recibido"), F.lit(0))).alias("recibido")))


def current_stock(inventory: DataFrame, as_of: date) -> DataFrame:
    """Stock per store and product from the latest count up to ``as_of``.

    One aggregate: the greatest (day, -stock) picks the latest day and, among
    that day's recounts, the lowest stock.
    """
    rows = inventory.where(F.col("stock").isNotNull() & (F.col("fecha") <= F.lit(as_of)))
    latest = F.struct(F.col("fecha"), (-F.col("stock")).alias("neg"))
    return (rows.groupBy(*PAIR)
            .agg(F.max("fecha").alias("fecha_conteo"),
                 F.max_by("stock", latest).alias("stock_actual")))


def daily_units(sales: DataFrame) -> DataFrame:
    """Units sold per (store, product, day), from Silver rows with a day."""
    return (sales.where(F.col("fecha").isNotNull())
            .groupBy(*PAIR, "fecha").agg(F.sum("cantidad").alias("unidades")))


def days_of_stock(stock: DataFrame, sales: DataFrame, as_of: date, window_days: int = 28,
                  threshold: float = 7.0) -> DataFrame:
    """Cover in days = stock / mean daily units over the last ``window_days``
    calendar days (ending ``as_of``); NULL without demand; flagged under
    ``threshold``."""
    start = as_of - timedelta(days=window_days - 1)
    demand = (sales.where((F.col("fecha") >= F.lit(start)) & (F.col("fecha") <= F.lit(as_of)))
              .groupBy(*PAIR).agg(F.sum("cantidad").alias("_u")))
    # One division only, so that whole days of cover come out whole.
    dias = F.when(F.col("_u") != 0, F.col("stock_actual") * window_days / F.col("_u"))
    return (stock.join(demand, PAIR, "left")
            .withColumn("demanda_diaria", F.coalesce(F.col("_u"), F.lit(0)) / F.lit(float(window_days)))
            .withColumn("dias_stock", dias)
            .withColumn("alerta", F.coalesce(F.col("dias_stock") < threshold, F.lit(False)))
            .select(*PAIR, "stock_actual", "demanda_diaria", "dias_stock", "alerta"))


def stockout_projection(cover: DataFrame, as_of: date) -> DataFrame:
    """Day the stock runs out: ``as_of`` plus whole days of cover."""
    return cover.select(*PAIR, "dias_stock",
                        F.date_add(F.lit(as_of), F.floor("dias_stock").cast("int"))
                        .alias("fecha_quiebre"))


def replenishment(cover: DataFrame, lead: int = 3, safety: int = 2, review: int = 7,
                  window_days: int = 28) -> DataFrame:
    """Reorder point = demand x (lead + safety) days, rounded up; at or below
    it, order up to demand x (lead + safety + review) days.

    ``window_days`` is the window that the daily demand of ``cover`` was taken
    over: whole units are divided once, so a whole result is not rounded up.
    """
    sold = F.round(F.col("demanda_diaria") * window_days).cast("long")

    def units(days: int) -> Column:
        return F.ceil(sold * days / F.lit(window_days)).cast("long")
    punto, objetivo = units(lead + safety), units(lead + safety + review)
    pedido = F.when(F.col("stock_actual") <= F.col("punto_reorden"),
                    F.greatest(objetivo - F.col("stock_actual"), F.lit(0))).otherwise(F.lit(0))
    return (cover.withColumn("punto_reorden", punto)
            .select(*PAIR, "stock_actual", "punto_reorden", pedido.cast("long").alias("pedido_sugerido")))


def inventory_discrepancies(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Counts whose stock differs from previous stock + receipts - units sold.

    Each day's units are attached to the first count on or after that day by
    a running window over (store, product) rows ordered by day, which holds
    at most one row per calendar day per pair.
    """
    counts = daily_counts(inventory)
    units = daily_units(sales)
    timeline = (units.select(*PAIR, "fecha", "unidades", F.lit(None).cast("date").alias("_c"),
                             F.lit(0).alias("_k"))
                .unionByName(counts.select(*PAIR, "fecha", F.lit(None).cast("long").alias("unidades"),
                                           F.col("fecha").alias("_c"), F.lit(1).alias("_k"))))
    # Latest first, the next count is the last one seen: a running window.
    ahead = (Window.partitionBy(*PAIR).orderBy(F.desc("fecha"), F.desc("_k"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_count = (timeline.withColumn("_next", F.last("_c", ignorenulls=True).over(ahead))
                 .where((F.col("_k") == 0) & F.col("_next").isNotNull())
                 .groupBy(*PAIR, F.col("_next").alias("fecha"))
                 .agg(F.sum("unidades").alias("_vendido_hasta")))
    prev = Window.partitionBy(*PAIR).orderBy("fecha")
    ordered = (counts.withColumn("fecha_anterior", F.lag("fecha").over(prev))
               .withColumn("_stock_prev", F.lag("stock").over(prev))
               .where(F.col("fecha_anterior").isNotNull()))
    # Units sold strictly after the previous count and up to this one are
    # exactly those attached to this count.
    joined = ordered.join(per_count, PAIR + ["fecha"], "left")
    vendido = F.coalesce(F.col("_vendido_hasta"), F.lit(0))
    esperado = (F.col("_stock_prev") + F.col("recibido") - vendido).cast("long")
    return (joined.select(*PAIR, "fecha", "fecha_anterior", esperado.alias("esperado"),
                          F.col("stock").cast("int").alias("stock"))
            .withColumn("diferencia", F.col("esperado") - F.col("stock"))
            .where(F.col("diferencia") != 0))


def stock_alerts(readings: DataFrame, products: DataFrame) -> DataFrame:
    """Readings below the product's minimum stock (works on streams too)."""
    limits = products.select("producto_id", "stock_minimo").where(F.col("stock_minimo").isNotNull())
    return (readings.where(F.col("stock").isNotNull())
            .join(bounded_broadcast(limits), "producto_id", "inner")
            .where(F.col("stock") < F.col("stock_minimo"))
            .select("tienda_id", "producto_id", "fecha", "stock", "stock_minimo",
                    (F.col("stock_minimo") - F.col("stock")).alias("faltante")))


def stock_transfers(stock: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Transfers within a region from stores above a product's minimum to stores below it.

    Both sides line up by the units that they can spare or lack, most first, and
    are matched along their running totals: each stretch between two
    totals has one sender and one receiver.
    """
    limits = bounded_broadcast(products.select("producto_id", "stock_minimo").where(F.col("stock_minimo").isNotNull()))
    regions = bounded_broadcast(stores.select("tienda_id", "region").where(F.col("region").isNotNull()))
    spare = F.col("stock_actual").cast("long") - F.col("stock_minimo")
    sides = (stock.join(limits, "producto_id").join(regions, "tienda_id").withColumn("_sobra", spare).where("_sobra <> 0")
             .withColumn("_da", F.col("_sobra") > 0).withColumn("_n", F.abs("_sobra")))
    group = Window.partitionBy("region", "producto_id")
    line = Window.partitionBy("region", "producto_id", "_da").orderBy(F.desc("_n"), "tienda_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    order = group.orderBy("_total", "_da")
    ahead = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def next_store(gives: Column) -> Column:
        return F.first(F.when(gives, F.col("tienda_id")), ignorenulls=True).over(ahead)
    return (sides.withColumn("_total", F.sum("_n").over(line))
            .select("region", "producto_id", next_store(F.col("_da")).alias("tienda_origen"),
                    next_store(~F.col("_da")).alias("tienda_destino"),
                    (F.col("_total") - F.coalesce(F.lag("_total").over(order), F.lit(0))).alias("unidades"))
            .where("unidades > 0 and tienda_origen is not null and tienda_destino is not null"))
