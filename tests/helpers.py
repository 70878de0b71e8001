"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ["ventas_raw", "pos_formato1", "pos_formato2", "pedidos_web", "eventos_app",
          "productos", "tiendas", "miembros", "inventario", "devoluciones", "gastos",
          "archivos_media"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if getattr(v, "tzinfo", None) is not None:
        return (v - v.utcoffset()).replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sql_rows(con, sql: str):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def made_up_raw(spark, root, orders, events=(), lines=()):
    """Raw tables with a few rows made up for the test and no dimensions."""
    def save(name, rows, ddl):
        spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    save("pedidos_web", orders, "order_id string, product_id string, created_at timestamp, updated_at timestamp, "
         "quantity int, unit_price decimal(10,2), descuento decimal(10,2), customer_id string, estado string")
    save("eventos_app", events, "offset long, received_at timestamp, payload string")
    save("pos_formato1", lines, "tienda_id string, fecha_venta string, cod_producto string, cantidad string, "
         "precio string, archivo string, leido_en timestamp")
    save("pos_formato2", [], "store_id string, sale_date string, item_code string, qty string, amount string, "
         "archivo string, leido_en timestamp")
    save("productos", [], "producto_id string, version long, changed_at timestamp, op string, nombre string, categoria string, "
         "marca string, precio_lista decimal(10,2), costo_unitario decimal(10,2), stock_minimo int")
    save("tiendas", [], "tienda_id string, nombre string, region string, ciudad string, tamano string, formato_pos string, abierta_desde date")
    save("miembros", [], "cliente_id string, segmento string, region string, fecha_alta date, updated_at timestamp")


def at(day, hour=12):
    """An instant in the month of the made-up rows."""
    return datetime(2024, 3, day, hour, tzinfo=timezone.utc)
