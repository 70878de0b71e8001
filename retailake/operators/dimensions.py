"""Dimensions: products, stores and loyalty members.

Dimension feeds are change logs or repeated snapshots; each builder reduces
them to one row per natural key with an aggregate (``max_by``), which Spark
combines map-side, so a key changed a million times costs no more than one
changed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailake.functions import capitalize_first, nfc

PRODUCT_COLUMNS = ("producto_id", "nombre", "categoria", "marca", "precio_lista",
                   "costo_unitario", "stock_minimo", "version", "changed_at")


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row that is greatest in ``order`` (then in the other columns)."""
    others = [c for c in df.columns if c not in keys]
    rest = [c for c in others if c not in order]
    ordering = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*others), ordering).alias("_r"))
            .select(*keys, "_r.*").select(*df.columns))


def product_master(changes: DataFrame) -> DataFrame:
    """Current product catalogue from the product change log.

    Latest version per product; deleted products left out.  Names are
    trimmed and put in Unicode NFC form; categories trimmed and capitalised
    ('LÁCTEOS' -> 'Lácteos').
    """
    latest = latest_by(changes, ["producto_id"], ["version"])
    current = latest.where(F.col("op") != "D")
    return current.select(
        "producto_id", nfc(F.trim(F.col("nombre"))).alias("nombre"),
        capitalize_first("categoria").alias("categoria"), "marca", "precio_lista",
        "costo_unitario", "stock_minimo", "version", "changed_at")


def store_dimension(stores: DataFrame) -> DataFrame:
    """One row per store: region and lower-cased size.

    A store listed twice with differing sizes gets one of them.
    """
    return (stores.groupBy("tienda_id")
            .agg(F.min("region").alias("region"),
                 F.min(F.lower(F.col("tamano"))).alias("tamano"),
                 F.min("nombre").alias("nombre"), F.min("ciudad").alias("ciudad")))


def member_dimension(members: DataFrame) -> DataFrame:
    """Latest row per member; segment trimmed and lower-cased."""
    latest = latest_by(members, ["cliente_id"], ["updated_at"])
    return latest.withColumn("segmento", F.lower(F.trim(F.col("segmento"))))


#: Largest dimension broadcast to every executor.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """In-memory size estimate of a (small) frame, from one aggregate:
    actual byte lengths of text and binary columns, fixed widths of the
    rest, plus a per-row overhead."""
    from pyspark.sql import types as T

    widths = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8, T.FloatType: 4,
              T.DoubleType: 8, T.DecimalType: 16, T.DateType: 4, T.TimestampType: 8,
              T.TimestampNTZType: 8, T.BooleanType: 1}
    sizes, fixed = [], 16
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.sum(F.octet_length(F.col(field.name))), F.lit(0)))
        else:
            fixed += widths.get(type(field.dataType), 64)
    row = df.agg(F.count(F.lit(1)).alias("n"), *[s.alias(f"_s{i}") for i, s in enumerate(sizes)]).first()
    return int(row["n"] * fixed + sum(row[f"_s{i}"] for i in range(len(sizes))))


def bounded_broadcast(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast a dimension only after checking its size.

    The estimate is one aggregate over the reduced dimension; above
    ``max_bytes`` the dimension joins by a normal shuffle join instead (and
    adaptive execution may still pick a broadcast at run time).
    """
    return F.broadcast(dim) if estimated_bytes(dim) <= max_bytes else dim
