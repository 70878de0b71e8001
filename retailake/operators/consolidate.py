"""Consolidated (omnichannel) Silver.

Order of steps: unify, normalise, quarantine, deduplicate, enrich.  Unified
rows are already one per ``transaction_id`` (each channel dedupes on its own
natural key), so quarantining before enrichment means an invalid row can
never displace a valid one.  Enrichment joins the product, store and member
dimensions with left joins, so unmatched sales are kept.  Dimensions are
broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailake.functions import business_day
from retailake.operators.dimensions import bounded_broadcast
from retailake.operators.quality import quarantine, sales_rules

SILVER_COLUMNS = ("transaction_id", "fecha_hora", "fecha", "canal", "tienda_id", "cliente_id",
                  "producto_id", "cantidad", "monto_unitario", "monto_total", "descuento",
                  "estado", "metadata", "nombre_producto", "categoria", "marca", "region",
                  "segmento_cliente", "tamano_tienda")

QUARANTINE_COLUMNS = ("canal", "fecha_hora", "tienda_id", "cliente_id", "producto_id",
                      "cantidad", "monto_unitario", "monto_total", "motivos")


def split_valid(unified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid unified rows, rejected rows with their failed rules)."""
    valid, rejected = quarantine(unified, sales_rules())
    return valid, rejected.select(*QUARANTINE_COLUMNS)


def enrich_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add product name, category and brand; unmatched sales keep NULLs."""
    dim = products.select("producto_id", F.col("nombre").alias("nombre_producto"),
                          "categoria", "marca")
    return sales.join(bounded_broadcast(dim), "producto_id", "left")


def enrich_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Add region and store size; a NULL store gives NULLs."""
    dim = stores.select("tienda_id", "region", F.col("tamano").alias("tamano_tienda"))
    return sales.join(bounded_broadcast(dim), "tienda_id", "left")


def enrich_customer(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Add the member's latest segment; guests and non-members keep NULL.

    Sales without a customer get join keys of their own, which match nobody, so
    that they spread over all tasks if the members are too many to broadcast.
    """
    dim = members.select(F.col("cliente_id").alias("_miembro"), F.col("segmento").alias("segmento_cliente"))
    nobody = F.concat(F.lit("\0"), F.xxhash64("transaction_id").cast("string"))
    return (sales.withColumn("_miembro", F.coalesce("cliente_id", nobody))
            .join(bounded_broadcast(dim), "_miembro", "left").drop("_miembro"))


def consolidate(valid: DataFrame, products: DataFrame, stores: DataFrame,
                members: DataFrame) -> DataFrame:
    """Valid unified sales -> enriched Silver rows."""
    dated = valid.withColumn("fecha", business_day(F.col("fecha_hora")))
    return (dated.transform(lambda d: enrich_product(d, products))
            .transform(lambda d: enrich_store(d, stores))
            .transform(lambda d: enrich_customer(d, members))
            .select(*SILVER_COLUMNS))
