"""Map the three sales channels to one shared 12-column shape.

* POS: both CSV layouts.  A file read twice counts once: lines are matched
  by content and by occurrence number within each read, so a re-read file
  adds nothing while two identical sales in one file both stay.
* WEB: order lines pulled whenever they change; the latest version of each
  (order_id, product_id) wins.
* APP: purchase events; a redelivered event counts once.

Each dedupe is an aggregate, not a sorted window, so Spark combines rows
map-side before the shuffle and a hot store or order cannot overload a task.
``transaction_id`` is a digest of the channel and the natural key, equal on
every rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailake.functions import (clean_code, digest, parse_decimal_text, parse_int_text)
from retailake.sources import pos as pos_source

UNIFIED_COLUMNS = ("transaction_id", "fecha_hora", "canal", "tienda_id", "cliente_id",
                   "producto_id", "cantidad", "monto_unitario", "monto_total", "descuento",
                   "estado", "metadata")

def _zero() -> Column:
    return F.lit(0).cast("decimal(10,2)")


def line_total(qty: Column, unit: Column) -> Column:
    """quantity x unit price as decimal(10,2); NULL if either is NULL or on overflow."""
    return (qty.cast("decimal(10,0)") * unit).try_cast("decimal(10,2)")


def pack_metadata(**fields: Column) -> Column:
    """Channel-specific extras as a map, NULL values left out."""
    pairs = []
    for k, v in fields.items():
        pairs += [F.lit(k), v.cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def _code(col: str) -> Column:
    return clean_code(col)


def pos_line_counts(landed: DataFrame) -> DataFrame:
    """Copies of each distinct line per file read (archivo, leido_en)."""
    return (landed.groupBy("formato", "archivo", "leido_en", *pos_source.SHARED_FIELDS)
            .agg(F.count(F.lit(1)).alias("copias")))


def pos_unique_lines(landed: DataFrame) -> DataFrame:
    """One row per (archivo, line content, occurrence) across all reads.

    A file read twice repeats each line with the same per-read count, so the
    number of occurrences of a line in a file is its greatest count over the
    file's reads; occurrences 1..n are rebuilt from that count.
    """
    per_read = pos_line_counts(landed)
    per_file = (per_read.groupBy("formato", "archivo", *pos_source.SHARED_FIELDS)
                .agg(F.max("copias").alias("copias")))
    return per_file.withColumn("ocurrencia", F.explode(F.sequence(F.lit(1), F.col("copias"))))


def pos_sales(landed: DataFrame) -> DataFrame:
    """Landed POS lines (both layouts, shared names) in the unified shape."""
    return unified_pos_lines(pos_unique_lines(landed))


def unified_pos_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Numbered POS lines in the unified shape, one row each; ``keep`` names columns to carry along."""
    qty = parse_int_text("cantidad")
    unit = parse_decimal_text("precio")
    return lines.select(
        digest(F.lit("POS"), "archivo", *pos_source.SHARED_FIELDS, "ocurrencia")
        .alias("transaction_id"),
        pos_source.parsed_time(lines).alias("fecha_hora"),
        F.lit("POS").alias("canal"),
        _code("tienda_id").alias("tienda_id"),
        F.lit(None).cast("string").alias("cliente_id"),
        _code("cod_producto").alias("producto_id"),
        qty.alias("cantidad"),
        unit.alias("monto_unitario"),
        line_total(qty, unit).alias("monto_total"),
        _zero().alias("descuento"),
        F.lit("completado").alias("estado"),
        pack_metadata(archivo=F.col("archivo")).alias("metadata"), *keep)


#: What makes one version of a web order line newer than another, in this order.
WEB_VERSION_ORDER = ("updated_at", "quantity", "unit_price", "descuento", "customer_id", "estado", "created_at")


def latest_web_lines(orders: DataFrame) -> DataFrame:
    """Per (order_id, product_id) the version with the greatest ``updated_at``.

    Among versions of one instant the greatest quantity wins, then the other
    columns of ``WEB_VERSION_ORDER``; NULL is below every value.
    """
    others = [c for c in orders.columns if c not in ("order_id", "product_id")]
    order_key = F.struct(*WEB_VERSION_ORDER)
    return (orders.groupBy("order_id", "product_id")
            .agg(F.max_by(F.struct(*others), order_key).alias("_r"))
            .select("order_id", "product_id", "_r.*"))


def web_sales(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Web order lines (latest version of each) in the unified shape.

    ``keep`` names order columns to carry along."""
    latest = latest_web_lines(orders)
    return latest.select(
        digest(F.lit("WEB"), "order_id", "product_id").alias("transaction_id"),
        F.col("created_at").alias("fecha_hora"),
        F.lit("WEB").alias("canal"),
        F.lit(None).cast("string").alias("tienda_id"),
        F.col("customer_id").alias("cliente_id"),
        F.col("product_id").alias("producto_id"),
        F.col("quantity").alias("cantidad"),
        F.col("unit_price").alias("monto_unitario"),
        line_total(F.col("quantity"), F.col("unit_price")).alias("monto_total"),
        F.coalesce(F.col("descuento"), _zero()).alias("descuento"),
        F.lower(F.trim(F.col("estado"))).alias("estado"),
        pack_metadata(order_id=F.col("order_id")).alias("metadata"), *keep)


def app_sales(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed app events -> purchases in the unified shape, one per event id.

    ``keep`` names event columns to carry along."""
    from retailake.sources.app_events import first_delivery

    purchases = first_delivery(events.where(~F.col("corrupto")
                                            & (F.col("event_type") == "purchase")))
    tid = F.when(F.col("event_id").isNotNull(), digest(F.lit("APP"), "event_id"))
    return purchases.select(
        tid.alias("transaction_id"),
        F.col("event_time").alias("fecha_hora"),
        F.lit("APP").alias("canal"),
        F.lit(None).cast("string").alias("tienda_id"),
        F.col("user_id").alias("cliente_id"),
        F.col("product_id").alias("producto_id"),
        F.col("quantity").alias("cantidad"),
        F.col("price").alias("monto_unitario"),
        line_total(F.col("quantity"), F.col("price")).alias("monto_total"),
        _zero().alias("descuento"),
        F.lit("completado").alias("estado"),
        pack_metadata(event_id=F.col("event_id"), session_id=F.col("session_id"),
                      ciudad=F.col("ciudad")).alias("metadata"), *keep)


def natural_keys(pos_landed: DataFrame, web_orders: DataFrame, app_events: DataFrame) -> DataFrame:
    """(canal, k0, k1, k2): the natural key of every received row.

    POS: file, trimmed line content and occurrence number within its read; WEB:
    order and product of every pulled row; APP: event id of purchase events
    with a JSON payload (rows without id left out).
    """
    counted = pos_line_counts(pos_landed.withColumns({c: F.trim(c) for c in pos_source.SHARED_FIELDS}))
    pos_keys = (counted.select("archivo", F.to_json(F.struct(*pos_source.SHARED_FIELDS)).alias("k1"),
                               F.explode(F.sequence(F.lit(1), F.col("copias"))).alias("k2"))
                .select(F.lit("POS").alias("canal"), F.col("archivo").alias("k0"), "k1",
                        F.col("k2").cast("string").alias("k2")))
    web_keys = web_orders.select(
        F.lit("WEB").alias("canal"), F.col("order_id").alias("k0"),
        F.col("product_id").alias("k1"), F.lit(None).cast("string").alias("k2"))
    app_keys = app_events.where(~F.col("corrupto") & (F.col("event_type") == "purchase")
                                & F.col("event_id").isNotNull()).select(
        F.lit("APP").alias("canal"), F.col("event_id").alias("k0"),
        F.lit(None).cast("string").alias("k1"), F.lit(None).cast("string").alias("k2"))
    return pos_keys.unionByName(web_keys).unionByName(app_keys)


def unify_channels(pos_landed: DataFrame, web_orders: DataFrame,
                   app_events: DataFrame) -> DataFrame:
    """Stack POS, web and app sales in the shared shape."""
    return (pos_sales(pos_landed).unionByName(web_sales(web_orders))
            .unionByName(app_sales(app_events)).select(*UNIFIED_COLUMNS))


def normalize_sales(df: DataFrame, time_col: str = "fecha_hora",
                    fmt: str = "yyyy-MM-dd HH:mm:ss",
                    money: tuple[str, ...] = ("monto_unitario", "monto_total", "descuento")) -> DataFrame:
    """Normalise a sales frame: local time text parsed (UTC-3), money rounded
    half up to 2 places, channel upper case, status lower case."""
    from pyspark.sql import types as T

    from retailake.functions import parse_local_timestamp

    out = df
    if isinstance(df.schema[time_col].dataType, T.StringType):
        out = out.withColumn(time_col, parse_local_timestamp(F.col(time_col), fmt))
    for m in money:
        if m in df.columns:
            out = out.withColumn(m, F.round(F.col(m), 2).try_cast("decimal(10,2)"))
    if "canal" in df.columns:
        out = out.withColumn("canal", F.upper(F.trim("canal")))
    if "estado" in df.columns:
        out = out.withColumn("estado", F.lower(F.trim("estado")))
    return out
