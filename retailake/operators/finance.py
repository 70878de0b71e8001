"""Profit and loss per month and product category, and enriched store sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailake.operators.dimensions import bounded_broadcast



def enrich_inner(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Basic Silver sales with product and store attributes.

    Inner joins: a sale without a known product or store is dropped.  The
    store dimension has one row per store, so no sale is repeated.
    """
    prod = products.select("producto_id", "nombre", "categoria", "marca")
    store = stores.select("tienda_id", "region", "tamano")
    return (sales.join(bounded_broadcast(prod), "producto_id", "inner")
            .join(bounded_broadcast(store), "tienda_id", "inner")
            .select("transaction_id", "fecha", "tienda_id", "producto_id", "cantidad", "monto",
                    "nombre", "categoria", "marca", "region", "tamano"))


def _returned(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """The sale rows that some return names; few beside all sales."""
    named = returns.select("transaction_id").distinct()
    return sales.join(bounded_broadcast(named), "transaction_id", "left_semi")


def category_pnl(sales: DataFrame, products: DataFrame, returns: DataFrame,
                 expenses: DataFrame) -> DataFrame:
    """Monthly P&L per category: sales, returns, cost, expenses and margins.

    Each input is aggregated to (month, category) on its own; the three
    aggregates are stacked and summed again, which is a null-safe outer join
    without a join.  Missing parts count as 0.
    """
    prod = bounded_broadcast(products.select("producto_id", "categoria", "costo_unitario"))
    sold = sales.join(prod, "producto_id", "left")
    sales_part = (sold.groupBy(F.trunc("fecha", "month").alias("mes"), "categoria")
                  .agg(F.sum("monto").alias("ventas"),
                       F.sum(F.col("cantidad").cast("decimal(10,0)") * F.col("costo_unitario"))
                       .alias("costo")))
    # Category of a returned sale: that of its sale rows, if they agree.
    unique_returns = returns.dropDuplicates(["devolucion_id"])
    sale_category = (_returned(sold, unique_returns).groupBy("transaction_id")
                     .agg(F.count_distinct("producto_id").alias("_np"),
                          F.first("categoria", ignorenulls=True).alias("_cat"))
                     .select("transaction_id",
                             F.when(F.col("_np") == 1, F.col("_cat")).alias("categoria")))
    returns_part = (unique_returns.join(sale_category, "transaction_id", "left")
                    .groupBy(F.trunc("fecha", "month").alias("mes"), "categoria")
                    .agg(F.sum("monto").alias("devoluciones")))
    expenses_part = (expenses.groupBy(F.trunc("fecha", "month").alias("mes"), "categoria")
                     .agg(F.sum("monto").alias("gastos")))
    parts = ("ventas", "devoluciones", "costo", "gastos")

    def shape(df):
        return df.select("mes", "categoria", *[
            (F.col(p) if p in df.columns else F.lit(None)).cast("decimal(24,2)").alias(p)
            for p in parts])

    stacked = shape(sales_part).unionByName(shape(returns_part)).unionByName(shape(expenses_part))
    total = stacked.groupBy("mes", "categoria").agg(
        *[F.coalesce(F.sum(p), F.lit(0).cast("decimal(24,2)")).alias(p) for p in parts])
    bruto = F.col("ventas") - F.col("devoluciones") - F.col("costo")
    return total.select("mes", "categoria", *[F.col(p).cast("double").alias(p) for p in parts],
                        bruto.cast("double").alias("margen_bruto"),
                        (bruto - F.col("gastos")).cast("double").alias("margen_neto"))


def return_rate(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Per product and month: units and revenue sold, units and amount
    returned, and the two return rates.

    A return belongs to the product of its sale rows when they name a single
    product (otherwise it is not attributed).  Sales are counted in the month
    of the sale and returns in the month of the return.  Both sides are
    aggregated to (product, month) before they meet.
    """
    unique_returns = returns.dropDuplicates(["devolucion_id"])
    sale_product = (_returned(sales, unique_returns).groupBy("transaction_id")
                    .agg(F.count_distinct("producto_id").alias("_np"),
                         F.min("producto_id").alias("_p"))
                    .where(F.col("_np") == 1)
                    .select("transaction_id", F.col("_p").alias("producto_id")))
    sold = (sales.groupBy("producto_id", F.trunc("fecha", "month").alias("mes"))
            .agg(F.sum("cantidad").alias("unidades_vendidas"), F.sum("monto").alias("_ventas")))
    returned = (unique_returns.join(sale_product, "transaction_id")
                .groupBy("producto_id", F.trunc("fecha", "month").alias("mes"))
                .agg(F.sum("cantidad").alias("unidades_devueltas"), F.sum("monto").alias("_devuelto")))
    joined = sold.join(returned, ["producto_id", "mes"], "full_outer")
    vendidas = F.coalesce(F.col("unidades_vendidas"), F.lit(0)).cast("long")
    devueltas = F.coalesce(F.col("unidades_devueltas"), F.lit(0)).cast("long")
    ventas = F.coalesce(F.col("_ventas"), F.lit(0)).cast("double")
    devuelto = F.coalesce(F.col("_devuelto"), F.lit(0)).cast("double")
    return joined.select(
        "producto_id", "mes", vendidas.alias("unidades_vendidas"), ventas.alias("ventas"),
        devueltas.alias("unidades_devueltas"), devuelto.alias("monto_devuelto"),
        F.when(vendidas != 0, devueltas / vendidas).alias("tasa_unidades"),
        F.when(ventas != 0, devuelto / ventas).alias("tasa_monto"))
