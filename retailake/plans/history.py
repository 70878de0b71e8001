"""History jobs: product states by version or instant, pruning, price
corrections, upserts of web orders, erasure of customers, retention tiers,
day reprocessing and schema-evolving appends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailake.functions import capitalize_first, nfc
from retailake.operators import channels, history, validity
from retailake.plans.basic import DEFAULT_AT
from retailake.plans.omnichannel import (CONSOLIDATED_SILVER_CTE, PRODUCT_MASTER_CTE,
                                         consolidated_silver, products)
from retailake.session import run_folder
from retailake.sources import catalog, sinks
from retailake.sources.tables import read_raw

#: Parameters of the sample runs.
AS_OF_VERSION = 200
AS_OF_TIME = datetime(2024, 6, 30, tzinfo=timezone.utc)
PRUNE_NOW = datetime(2025, 4, 6, tzinfo=timezone.utc)
PRICE_CATEGORY, PRICE_PCT = "Hogar", Decimal("10")
MERGE_T1 = datetime(2024, 6, 1, tzinfo=timezone.utc)
MERGE_T2 = datetime(2024, 7, 1, tzinfo=timezone.utc)
FORGOTTEN = ("C0000000001", "C0000000002", "C0000000003")
RETENTION_AS_OF = date(2024, 12, 31)
REPROCESS_DAYS = (date(2024, 3, 1), date(2024, 3, 2), date(2030, 1, 1))
EVOLVE_AT = datetime(2024, 1, 1, tzinfo=timezone.utc)

PRODUCT_KEYS = ["producto_id"]
WEB_KEYS = ["order_id", "product_id"]


def product_as_of_version(spark: SparkSession, root: str, version: int = AS_OF_VERSION) -> DataFrame:
    """Product table as it stood at a version of its change log."""
    state = history.as_of_version(read_raw(spark, root, "productos"), PRODUCT_KEYS, version)
    return state.select("producto_id", "version", "nombre", "categoria", "marca", "precio_lista",
                        "costo_unitario", "stock_minimo")


def product_as_of_time(spark: SparkSession, root: str, ts: datetime = AS_OF_TIME) -> DataFrame:
    """Product table as it stood at an instant."""
    state = history.as_of_timestamp(read_raw(spark, root, "productos"), PRODUCT_KEYS, ts)
    return state.select("producto_id", "version", "changed_at", "nombre", "categoria",
                        "precio_lista")


def prune_product_history(spark: SparkSession, root: str, now: datetime = PRUNE_NOW,
                          retain_hours: int = 168) -> DataFrame:
    """Product change log with states older than the retention period forgotten."""
    pruned = history.prune_history(read_raw(spark, root, "productos"), PRODUCT_KEYS, now,
                                   retain_hours)
    return pruned.select("producto_id", "version", "changed_at", "op", "nombre", "precio_lista")


def product_master(spark: SparkSession, root: str) -> DataFrame:
    """Current product catalogue: latest change per product, deleted products left out."""
    return products(spark, root)


#: Lasting product dimension with validity periods, and the changes it has taken in.
DIMENSION, LOADS = "dim_producto_historia", "cargas_productos"
ATTRIBUTES = ("nombre", "categoria", "marca", "precio_lista", "costo_unitario", "stock_minimo")


def load_product_changes(changes: DataFrame, database: str, upto: datetime) -> None:
    """Take the product changes made since the last load, up to ``upto``, into the dimension."""
    spark, table, loads = changes.sparkSession, f"{database}.{DIMENSION}", f"{database}.{LOADS}"
    started = spark.catalog.tableExists(table)
    if started and spark.catalog.tableExists(loads):
        last = spark.table(loads).agg(F.max(F.unix_micros("hasta"))).first()[0]
        changes = changes.where(F.col("changed_at") > F.timestamp_micros(F.lit(last)))
    deleted = F.col("op") == "D"
    clean = {"nombre": nfc(F.trim(F.col("nombre"))), "categoria": capitalize_first("categoria")}
    new = changes.where(F.col("changed_at") <= F.lit(upto)).select(
        "producto_id", F.col("changed_at").alias("desde"), "version", deleted.alias("borrado"),
        *[F.when(~deleted, clean.get(c, F.col(c))).alias(c) for c in ATTRIBUTES])
    new = sinks.materialize(spark, new, run_folder(spark, "cambios"))
    rows = (validity.extend(spark.table(table), new, "producto_id", ATTRIBUTES) if started
            else validity.periods(new, "producto_id", ATTRIBUTES))
    sinks.overwrite_table(sinks.materialize(spark, rows, run_folder(spark, "dimension")), table)
    spark.range(1).select(F.lit(upto).cast("timestamp").alias("hasta")).write.mode("append").saveAsTable(loads)


def product_dimension_history(spark: SparkSession, root: str, instants: Sequence[datetime] | None = None,
                              database: str | None = None) -> DataFrame:
    """Product attributes with the periods in which they held.

    The dimension is loaded at each of the rising ``instants``, by default once
    in between and once with all changes.
    """
    database = catalog.open_database(spark, database)
    changes = read_raw(spark, root, "productos")
    if instants is None:
        newest = changes.agg(F.max(F.unix_micros("changed_at"))).first()[0] or 0
        instants = [AS_OF_TIME, datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=newest)]
    for upto in instants:
        load_product_changes(changes, database, upto)
    return (spark.table(f"{database}.{DIMENSION}").where(~F.col("borrado"))
            .select("producto_id", "valido_desde", "valido_hasta", *ATTRIBUTES))


def _next_version(spark: SparkSession, log: str) -> int:
    """One more than the greatest version in a change log; 1 for a log not yet written."""
    try:
        return (spark.read.parquet(log).agg(F.max("version")).first()[0] or 0) + 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 1


def correct_product_prices(spark: SparkSession, root: str, categoria: str = PRICE_CATEGORY,
                           pct: Decimal = PRICE_PCT, at: datetime = DEFAULT_AT,
                           folder: str | None = None) -> DataFrame:
    """Raise (or cut) list prices of one category by ``pct`` percent.

    The corrected catalogue goes to a new location and the changed rows are
    appended to a change log with the next version number.
    """
    folder = folder or run_folder(spark, "precios")
    changes = read_raw(spark, root, "productos")
    master = products(spark, root)
    factor = F.lit(Decimal(1) + Decimal(pct) / Decimal(100))
    hit = F.col("categoria") == F.lit(categoria)
    corrected = history.update_where(
        master, hit, {"precio_lista": F.round(F.col("precio_lista") * factor, 2)
                      .cast("decimal(10,2)")})
    sinks.overwrite_path(corrected, f"{folder}/productos_actuales")
    log = f"{folder}/cambios_productos"
    next_version = max((changes.agg(F.max("version")).first()[0] or 0) + 1, _next_version(spark, log))
    changed = (corrected.where(F.coalesce(hit, F.lit(False)))
               .withColumns({"version": F.lit(next_version).cast("long"),
                             "changed_at": F.lit(at).cast("timestamp"), "op": F.lit("U")}))
    sinks.append_partitioned(changed, log)
    return (spark.read.parquet(f"{folder}/productos_actuales")
            .select("producto_id", "categoria", "precio_lista", "costo_unitario"))


def merge_web_orders(spark: SparkSession, root: str, t1: datetime = MERGE_T1,
                     t2: datetime = MERGE_T2, folder: str | None = None) -> DataFrame:
    """Upsert the pull (t1, t2] into the order-line state as of t1.

    The merge is applied twice to show that repeating it changes nothing;
    the change rows go to a change table under its next version, and the new
    state to a new folder.
    """
    folder = folder or run_folder(spark, "merge_web")
    orders = read_raw(spark, root, "pedidos_web")
    t1c, t2c = F.lit(t1).cast("timestamp"), F.lit(t2).cast("timestamp")
    target_rows = orders.where(F.col("updated_at") <= t1c)
    source_rows = orders.where((F.col("updated_at") > t1c) & (F.col("updated_at") <= t2c))
    target = channels.latest_web_lines(target_rows)
    source = channels.latest_web_lines(source_rows).select(*target.columns)
    sinks.overwrite_path(target, f"{folder}/estado_t1")
    target = spark.read.parquet(f"{folder}/estado_t1")
    merged = history.upsert(target, source, WEB_KEYS)
    log = f"{folder}/cambios"
    sinks.append_partitioned(history.change_rows(target, source, WEB_KEYS, _next_version(spark, log), t2), log)
    sinks.overwrite_path(merged, f"{folder}/estado_t2")
    again = history.upsert(spark.read.parquet(f"{folder}/estado_t2"), source, WEB_KEYS)
    sinks.overwrite_path(again, f"{folder}/estado_t2_repetido")
    return spark.read.parquet(f"{folder}/estado_t2_repetido").select(*orders.columns)


def _written_silver(spark: SparkSession, root: str, folder: str) -> str:
    path = f"{folder}/silver_ventas"
    sinks.overwrite_path(consolidated_silver(spark, root), path, by=["fecha", "canal"])
    return path


def forget_customers(spark: SparkSession, root: str, clientes=FORGOTTEN,
                     folder: str | None = None) -> DataFrame:
    """Erase the sales of customers who asked to be forgotten.

    Only the day and channel partitions holding their sales are rewritten; the rewrite
    is staged first because a table cannot be overwritten while it is read.
    Running the erasure again finds nothing to rewrite.
    """
    folder = folder or run_folder(spark, "olvido")
    path = _written_silver(spark, root, folder)
    for attempt in range(2):
        silver = spark.read.parquet(path)
        hit = F.col("cliente_id").isin(*clientes)
        touched = (silver.where(hit).groupBy("canal").agg(F.collect_set("fecha").alias("dias"))).collect()
        if not touched:
            break
        scope = F.lit(False)
        for row in touched:
            scope = scope | ((F.col("canal") == row["canal"]) & F.col("fecha").isin(row["dias"]))
        staged = f"{folder}/_staged_{attempt}"
        (history.delete_where(silver.where(scope), hit)
         .write.partitionBy("fecha", "canal").parquet(staged))
        sinks.replace_partitions(spark, staged, path, ["fecha", "canal"], scope)
    return (spark.read.parquet(path)
            .select("transaction_id", "fecha", "canal", "cliente_id", "producto_id", "monto_total"))


def apply_retention(spark: SparkSession, root: str, as_of: date = RETENTION_AS_OF,
                    cold_days: int = 90, keep_days: int = 365,
                    folder: str | None = None, database: str | None = None) -> DataFrame:
    """Tier Silver rows into hot, cold and expired.

    The hot and cold tiers go to their own folders, and the expired days of the
    Silver table are dropped with their files.  Of expired rows only the
    report's id, day and channel remain.
    """
    folder = folder or run_folder(spark, "retencion")
    table = f"{catalog.open_database(spark, database)}.silver_ventas"
    sinks.overwrite_table(consolidated_silver(spark, root), table, ["fecha"])
    tiered = history.apply_retention(spark.table(table), as_of, cold_days, keep_days)
    report = sinks.materialize(spark, tiered.select("transaction_id", "fecha", "canal", "nivel"),
                               f"{folder}/niveles")
    for tier, name in (("caliente", "hot"), ("frio", "cold")):
        sinks.overwrite_partitions(tiered.where(F.col("nivel") == tier).drop("nivel"),
                                   f"{folder}/{name}", ["fecha"])
    expired = catalog.partition_keys(tiered.where(F.col("nivel") == "vencido"), ["fecha"])
    catalog.drop_partitions(spark, table, ["fecha"], expired)
    return report


def reprocess_days(spark: SparkSession, root: str, days=REPROCESS_DAYS,
                   folder: str | None = None) -> DataFrame:
    """Rebuild chosen days of Silver from the raw layers, twice.

    The first pass replaces the chosen day partitions; the second must leave
    the table unchanged.  Days without valid rows end empty.
    """
    folder = folder or run_folder(spark, "reproceso")
    path = _written_silver(spark, root, folder)
    for attempt in range(2):
        rebuilt = consolidated_silver(spark, root).where(F.col("fecha").isin(list(days)))
        staged = f"{folder}/_staged_{attempt}"
        rebuilt.write.partitionBy("fecha", "canal").parquet(staged)
        sinks.replace_partitions(spark, staged, path, ["fecha", "canal"],
                                 F.col("fecha").isin(list(days)))
    return (spark.read.parquet(path).where(F.col("fecha").isin(list(days)))
            .select("transaction_id", "fecha", "canal", "producto_id", "cantidad", "monto_total"))


def append_evolving(spark: SparkSession, root: str, at: datetime = EVOLVE_AT,
                    folder: str | None = None) -> DataFrame:
    """Append member batches whose schema gained a column and read them back."""
    folder = folder or run_folder(spark, "miembros_evolutivo")
    members = read_raw(spark, root, "miembros")
    cut = F.lit(at).cast("timestamp")
    sinks.append_evolving(members.where(F.col("updated_at") < cut).drop("segmento"), folder)
    sinks.append_evolving(members.where(F.col("updated_at") >= cut), folder)
    return (sinks.read_back(spark, folder, merge_schema=True)
            .select("cliente_id", "segmento", "region", "fecha_alta", "updated_at"))


# -- Reference SQL (DuckDB) ---------------------------------------------------

PRODUCT_AS_OF_VERSION_SQL = """
SELECT producto_id, version, nombre, categoria, marca, precio_lista, costo_unitario, stock_minimo
FROM (SELECT *, row_number() OVER (PARTITION BY producto_id ORDER BY version DESC) AS rn
      FROM productos WHERE version <= 200)
WHERE rn = 1 AND op <> 'D'"""

PRODUCT_AS_OF_TIME_SQL = """
SELECT producto_id, version, changed_at, nombre, categoria, precio_lista
FROM (SELECT *, row_number() OVER (PARTITION BY producto_id ORDER BY version DESC) AS rn
      FROM productos WHERE changed_at <= TIMESTAMPTZ '2024-06-30 00:00:00+00')
WHERE rn = 1 AND op <> 'D'"""

PRUNE_PRODUCT_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT * FROM productos),
cut AS (SELECT TIMESTAMPTZ '2025-04-06 00:00:00+00' - INTERVAL 168 HOUR AS c)
SELECT producto_id, version, changed_at, op, nombre, precio_lista FROM u, cut
WHERE changed_at > c
UNION ALL
SELECT producto_id, version, changed_at, op, nombre, precio_lista FROM (
  SELECT u.*, row_number() OVER (PARTITION BY producto_id ORDER BY version DESC) AS rn
  FROM u, cut WHERE changed_at <= c)
WHERE rn = 1 AND op <> 'D'"""

MERGE_WEB_ORDERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id
      ORDER BY updated_at DESC, quantity DESC NULLS LAST,
               unit_price DESC NULLS LAST, descuento DESC NULLS LAST,
               customer_id DESC NULLS LAST, estado DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM pedidos_web)
  WHERE updated_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00')
WHERE rn = 1"""

PRODUCT_MASTER_SQL = "WITH " + PRODUCT_MASTER_CTE + " SELECT * FROM product_master"

CORRECT_PRODUCT_PRICES_SQL = "WITH " + PRODUCT_MASTER_CTE + """
SELECT producto_id, categoria,
       CASE WHEN categoria = 'Hogar' THEN CAST(round(precio_lista * 1.10, 2) AS DECIMAL(10,2))
            ELSE precio_lista END AS precio_lista,
       costo_unitario
FROM product_master"""

FORGET_CUSTOMERS_SQL = "WITH " + CONSOLIDATED_SILVER_CTE + """
SELECT transaction_id, fecha, canal, cliente_id, producto_id, monto_total FROM silver
WHERE cliente_id IS NULL OR cliente_id NOT IN ('C0000000001', 'C0000000002', 'C0000000003')"""

APPLY_RETENTION_SQL = "WITH " + CONSOLIDATED_SILVER_CTE + """
SELECT transaction_id, fecha, canal,
       CASE WHEN date_diff('day', fecha, DATE '2024-12-31') < 90 THEN 'caliente'
            WHEN date_diff('day', fecha, DATE '2024-12-31') < 365 THEN 'frio'
            ELSE 'vencido' END AS nivel
FROM silver"""

REPROCESS_DAYS_SQL = "WITH " + CONSOLIDATED_SILVER_CTE + """
SELECT transaction_id, fecha, canal, producto_id, cantidad, monto_total FROM silver
WHERE fecha IN (DATE '2024-03-01', DATE '2024-03-02', DATE '2030-01-01')"""

APPEND_EVOLVING_SQL = """
SELECT cliente_id,
       CASE WHEN updated_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN segmento END AS segmento,
       region, fecha_alta, updated_at
FROM miembros"""
