"""Omnichannel jobs: land POS files, pull web orders, parse app events,
unify the channels and build consolidated Silver with its quarantine."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailake.functions import business_day
from retailake.operators import bronze, channels, consolidate, dimensions, quality
from retailake.plans.basic import DEFAULT_AT
from retailake.session import run_folder
from retailake.sources import app_events, media, pos, sinks, web
from retailake.sources.tables import read_raw

#: Cursor instants of the sample incremental pull (UTC).
PULL_AFTER = datetime(2024, 6, 1, tzinfo=timezone.utc)
PULL_UPTO = datetime(2024, 7, 1, tzinfo=timezone.utc)


def landed_pos(spark: SparkSession, root: str, at: datetime = DEFAULT_AT) -> DataFrame:
    return pos.land_pos(read_raw(spark, root, "pos_formato1"),
                        read_raw(spark, root, "pos_formato2"), at)


def parsed_events(spark: SparkSession, root: str) -> DataFrame:
    return app_events.parse_events(read_raw(spark, root, "eventos_app"))


def unified_sales(spark: SparkSession, root: str) -> DataFrame:
    return channels.unify_channels(landed_pos(spark, root), read_raw(spark, root, "pedidos_web"),
                                   parsed_events(spark, root))


def products(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.product_master(read_raw(spark, root, "productos"))


def stores(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.store_dimension(read_raw(spark, root, "tiendas"))


def members(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.member_dimension(read_raw(spark, root, "miembros"))


def consolidated_silver(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated Silver as a lazy plan (nothing written)."""
    valid, _ = consolidate.split_valid(unified_sales(spark, root))
    return consolidate.consolidate(valid, products(spark, root), stores(spark, root),
                                   members(spark, root))


def written_silver(spark: SparkSession, root: str, label: str = "silver_consolidada") -> DataFrame:
    """Consolidated Silver written once (unpartitioned) and read back, for
    jobs that read Silver several times."""
    return sinks.materialize(spark, consolidated_silver(spark, root), run_folder(spark, label))


# -- Landing jobs -------------------------------------------------------------

def pos_csv_landing(spark: SparkSession, root: str, at: datetime = DEFAULT_AT,
                    path: str | None = None) -> DataFrame:
    """Land both POS layouts in one Bronze table partitioned by read hour and batch.

    Several drops of one hour stay side by side; landing a drop again
    replaces its own rows.
    """
    path = path or run_folder(spark, "bronze_pos")
    landed = landed_pos(spark, root, at)
    batch = bronze.batch_id(at, "pos", landed.inputFiles())
    sinks.overwrite_partitions(pos.with_read_partitions(landed).withColumn("lote", F.lit(batch)), path,
                               ["anio", "mes", "dia", "hora", "lote"])
    return spark.read.parquet(path).select(*pos.LANDED_COLUMNS)


def ingestion_log(spark: SparkSession, root: str) -> DataFrame:
    """Per POS file read: lines received and lines failing to parse."""
    return pos.ingestion_log(landed_pos(spark, root))


def enforce_pos_schema(spark: SparkSession, root: str) -> DataFrame:
    """Layout-2 POS text held to its typed schema."""
    return pos.enforce_layout2(read_raw(spark, root, "pos_formato2"))


def web_incremental_pull(spark: SparkSession, root: str, after: datetime = PULL_AFTER,
                         upto: datetime = PULL_UPTO, folder: str | None = None) -> DataFrame:
    """Pull web order lines changed in (after, upto] through the saved cursor.

    The first pull seeds the cursor at ``after``; the second pull resumes
    from it.  A third run with the saved cursor pulls nothing.
    """
    folder = folder or run_folder(spark, "web_pull")
    orders = read_raw(spark, root, "pedidos_web")
    cursor, bronze = f"{folder}/cursor", f"{folder}/bronze_pedidos"
    web.save_cursor(spark, cursor, after)
    pulled = web.incremental_pull(spark, orders, bronze, cursor, upto)
    return pulled


def catalog_media_files(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of landed media and invoice files."""
    return media.catalog_files(read_raw(spark, root, "archivos_media"))


# -- Unified sales and consolidated Silver ----------------------------------

def unify_channels(spark: SparkSession, root: str) -> DataFrame:
    """POS lines, web order lines and app purchases in the shared 12-column sales shape."""
    return unified_sales(spark, root)


def sales_quarantine(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Rejected unified sales with every rule they fail, written to the
    quarantine table and read back."""
    path = path or run_folder(spark, "cuarentena")
    _, rejected = consolidate.split_valid(unified_sales(spark, root))
    sinks.overwrite_path(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: rows received, duplicate rows by natural key, percentage."""
    keys = channels.natural_keys(landed_pos(spark, root), read_raw(spark, root, "pedidos_web"),
                                 parsed_events(spark, root))
    return quality.duplicate_report(spark, keys)


def quarantine_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per business day and rule: unified rows failing it, rows of the day
    and their share, to alert on rising rejection rates."""
    checked = quality.check(unified_sales(spark, root), quality.sales_rules())
    return quality.rejection_trend(checked, business_day(F.col("fecha_hora")))


def run_expectations(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the expectation suite in one scan; write the results and an
    alert row for every check that failed at least once."""
    folder = folder or run_folder(spark, "expectativas")
    results = quality.run_expectations(unified_sales(spark, root),
                                       quality.default_sales_expectations())
    back = sinks.materialize(spark, results, f"{folder}/resultados")
    sinks.overwrite_path(quality.alerts(back), f"{folder}/alertas")
    return back


def omnichannel_silver(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Build consolidated Silver and its quarantine; write both; read Silver back.

    Unified rows are checked once and written to a staging table, so the
    Silver and quarantine writes read files instead of recomputing the
    channel parsing and dedupe.  Silver is partitioned by day and channel.
    """
    folder = folder or run_folder(spark, "omnichannel")
    staged = f"{folder}/_checked"
    landed, orders, events = (landed_pos(spark, root), read_raw(spark, root, "pedidos_web"),
                              parsed_events(spark, root))
    # Duplicates found by natural key, logged per channel for the run.
    sinks.overwrite_path(quality.duplicate_report(spark, channels.natural_keys(landed, orders, events)),
                         f"{folder}/log_duplicados")
    checked = quality.check(channels.unify_channels(landed, orders, events), quality.sales_rules())
    checked.write.mode("overwrite").parquet(staged)
    checked = spark.read.parquet(staged)
    valid = checked.where(F.size("motivos") == 0).drop("motivos")
    rejected = checked.where(F.size("motivos") > 0).select(*consolidate.QUARANTINE_COLUMNS)
    silver = consolidate.consolidate(valid, products(spark, root), stores(spark, root),
                                     members(spark, root))
    sinks.overwrite_path(silver, f"{folder}/silver_ventas", by=["fecha", "canal"])
    sinks.overwrite_path(rejected, f"{folder}/cuarentena")
    return (spark.read.schema(silver.schema).parquet(f"{folder}/silver_ventas")
            .select(*consolidate.SILVER_COLUMNS))


# -- Reference SQL (DuckDB) ---------------------------------------------------

#: Unified sales of the three channels, as DuckDB common table expressions.
UNIFIED_SALES_CTE = r"""
pos_landed AS (
  SELECT 'formato1' AS formato, tienda_id, fecha_venta, cod_producto, cantidad, precio,
         archivo, leido_en FROM pos_formato1
  UNION ALL
  SELECT 'formato2', store_id, sale_date, item_code, qty, amount, archivo, leido_en
  FROM pos_formato2),
pos_lines AS (
  SELECT formato, archivo, tienda_id, fecha_venta, cod_producto, cantidad, precio,
         max(copias) AS copias
  FROM (SELECT formato, archivo, leido_en, tienda_id, fecha_venta, cod_producto, cantidad,
               precio, count(*) AS copias
        FROM pos_landed GROUP BY ALL)
  GROUP BY ALL),
pos_occ AS (SELECT *, unnest(range(1, copias + 1)) AS ocurrencia FROM pos_lines),
pos_parsed AS (
  SELECT sha256(concat_ws('␟', 'POS', archivo, coalesce(tienda_id, '␀'),
                coalesce(fecha_venta, '␀'), coalesce(cod_producto, '␀'),
                coalesce(cantidad, '␀'), coalesce(precio, '␀'),
                CAST(ocurrencia AS VARCHAR))) AS transaction_id,
         CASE WHEN formato = 'formato1'
                   AND regexp_full_match(fecha_venta, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(fecha_venta || ' -03:00', '%Y-%m-%d %H:%M:%S %z')
              WHEN formato = 'formato2'
                   AND regexp_full_match(fecha_venta, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(fecha_venta || ' -03:00', '%d/%m/%Y %H:%M %z') END AS fecha_hora,
         'POS' AS canal,
         upper(trim(tienda_id)) AS tienda_id,
         CAST(NULL AS VARCHAR) AS cliente_id,
         upper(trim(cod_producto)) AS producto_id,
         CASE WHEN regexp_full_match(trim(cantidad), '-?[0-9]+')
              THEN TRY_CAST(trim(cantidad) AS INTEGER) END AS cantidad,
         CASE WHEN regexp_full_match(trim(precio), '[0-9]+([.][0-9]{1,2})?')
              THEN TRY_CAST(trim(precio) AS DECIMAL(10,2)) END AS monto_unitario,
         CAST(0 AS DECIMAL(10,2)) AS descuento, 'completado' AS estado,
         map_from_entries([('archivo', archivo)]) AS metadata
  FROM pos_occ),
web_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, product_id
        ORDER BY updated_at DESC NULLS LAST, quantity DESC NULLS LAST,
                 unit_price DESC NULLS LAST, descuento DESC NULLS LAST,
                 customer_id DESC NULLS LAST, estado DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM pedidos_web) WHERE rn = 1),
web_parsed AS (
  SELECT sha256(concat_ws('␟', 'WEB', order_id, product_id)) AS transaction_id,
         created_at AS fecha_hora, 'WEB' AS canal, CAST(NULL AS VARCHAR) AS tienda_id,
         customer_id AS cliente_id, product_id AS producto_id, quantity AS cantidad,
         unit_price AS monto_unitario, coalesce(descuento, CAST(0 AS DECIMAL(10,2))) AS descuento,
         lower(trim(estado)) AS estado, map_from_entries([('order_id', order_id)]) AS metadata
  FROM web_latest),
app_ok AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
  FROM eventos_app),
app_events AS (
  SELECT "offset", received_at, payload, NOT ok AS corrupto,
         CASE WHEN ok THEN json_extract_string(payload, '$.event_id') END AS event_id,
         CASE WHEN ok THEN json_extract_string(payload, '$.timestamp') END AS ts_text,
         CASE WHEN ok THEN json_extract_string(payload, '$.event_type') END AS event_type,
         CASE WHEN ok THEN json_extract_string(payload, '$.product_id') END AS product_id,
         CASE WHEN ok THEN json_extract_string(payload, '$.quantity') END AS quantity_text,
         CASE WHEN ok THEN json_extract_string(payload, '$.price') END AS price_text,
         CASE WHEN ok THEN json_extract_string(payload, '$.user_id') END AS user_id,
         CASE WHEN ok THEN json_extract_string(payload, '$.session_id') END AS session_id,
         CASE WHEN ok THEN json_extract_string(payload, '$.ciudad') END AS ciudad
  FROM app_ok),
app_typed AS (
  SELECT "offset", received_at, event_id,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN ts_text
                                 ELSE ts_text || '-03:00' END AS TIMESTAMPTZ) END AS event_time,
         event_type, product_id,
         CASE WHEN regexp_full_match(trim(quantity_text), '-?[0-9]+')
              THEN TRY_CAST(trim(quantity_text) AS INTEGER) END AS quantity,
         TRY_CAST(trim(price_text) AS DECIMAL(10,2)) AS price,
         user_id, session_id, ciudad, corrupto, payload
  FROM app_events),
app_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE WHEN event_id IS NULL THEN 1
                   ELSE row_number() OVER (PARTITION BY event_id ORDER BY "offset") END AS rn
    FROM app_typed WHERE NOT corrupto AND event_type = 'purchase') WHERE rn = 1),
app_parsed AS (
  SELECT CASE WHEN event_id IS NOT NULL THEN sha256(concat_ws('␟', 'APP', event_id)) END
           AS transaction_id,
         event_time AS fecha_hora, 'APP' AS canal, CAST(NULL AS VARCHAR) AS tienda_id,
         user_id AS cliente_id, product_id AS producto_id, quantity AS cantidad,
         price AS monto_unitario, CAST(0 AS DECIMAL(10,2)) AS descuento, 'completado' AS estado,
         map_from_entries(list_filter([('event_id', event_id), ('session_id', session_id),
                                       ('ciudad', ciudad)], lambda x: x[2] IS NOT NULL)) AS metadata
  FROM app_first),
unified AS (
  SELECT transaction_id, fecha_hora, canal, tienda_id, cliente_id, producto_id, cantidad,
         monto_unitario,
         TRY_CAST(CAST(cantidad AS DECIMAL(10,0)) * monto_unitario AS DECIMAL(10,2)) AS monto_total,
         descuento, estado, metadata
  FROM (SELECT * FROM pos_parsed UNION ALL BY NAME SELECT * FROM web_parsed
        UNION ALL BY NAME SELECT * FROM app_parsed))
"""

#: Current product catalogue from the change log.
PRODUCT_MASTER_CTE = r"""
product_master AS (
  SELECT producto_id, nfc_normalize(trim(nombre)) AS nombre,
         upper(substr(trim(categoria), 1, 1)) || lower(substr(trim(categoria), 2)) AS categoria,
         marca, precio_lista, costo_unitario, stock_minimo, version, changed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY producto_id ORDER BY version DESC) AS rn
        FROM productos)
  WHERE rn = 1 AND op <> 'D')
"""

#: Consolidated Silver on top of :data:`UNIFIED_SALES_CTE`.
CONSOLIDATED_SILVER_CTE = UNIFIED_SALES_CTE + r""",
checked AS (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(transaction_id IS NOT NULL, false) THEN 'transaction_id_presente' END,
      CASE WHEN NOT coalesce(monto_total > 0, false) THEN 'monto_total_positivo' END,
      CASE WHEN NOT coalesce(monto_total <= 10000000, false) THEN 'monto_total_maximo' END,
      CASE WHEN NOT coalesce(cantidad > 0, false) THEN 'cantidad_positiva' END,
      CASE WHEN NOT coalesce(cantidad <= 1000, false) THEN 'cantidad_maxima' END,
      CASE WHEN NOT coalesce(fecha_hora IS NOT NULL, false) THEN 'fecha_hora_presente' END,
      CASE WHEN NOT coalesce(producto_id IS NOT NULL, false) THEN 'producto_presente' END],
      lambda x: x IS NOT NULL) AS motivos
  FROM unified),
""" + PRODUCT_MASTER_CTE + r""",
store_dim AS (
  SELECT tienda_id, min(region) AS region, min(lower(tamano)) AS tamano
  FROM tiendas GROUP BY tienda_id),
member_dim AS (
  SELECT cliente_id, lower(trim(segmento)) AS segmento, region
  FROM (SELECT *, row_number() OVER (PARTITION BY cliente_id
            ORDER BY updated_at DESC, segmento DESC NULLS LAST, region DESC NULLS LAST,
                     fecha_alta DESC NULLS LAST) AS rn FROM miembros)
  WHERE rn = 1),
silver AS (
  SELECT c.transaction_id, c.fecha_hora,
         CAST(CAST(c.fecha_hora AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 3 HOUR AS DATE) AS fecha,
         c.canal, c.tienda_id, c.cliente_id, c.producto_id, c.cantidad, c.monto_unitario,
         c.monto_total, c.descuento, c.estado, c.metadata,
         p.nombre AS nombre_producto, p.categoria, p.marca, s.region,
         m.segmento AS segmento_cliente, s.tamano AS tamano_tienda
  FROM checked c
  LEFT JOIN product_master p ON c.producto_id = p.producto_id
  LEFT JOIN store_dim s ON c.tienda_id = s.tienda_id
  LEFT JOIN member_dim m ON c.cliente_id = m.cliente_id
  WHERE len(c.motivos) = 0)
"""

UNIFY_CHANNELS_SQL = "WITH " + UNIFIED_SALES_CTE + "SELECT * FROM unified"

SALES_QUARANTINE_SQL = "WITH " + CONSOLIDATED_SILVER_CTE + """
SELECT canal, fecha_hora, tienda_id, cliente_id, producto_id, cantidad, monto_unitario,
       monto_total, motivos
FROM checked WHERE len(motivos) > 0"""

OMNICHANNEL_SILVER_SQL = "WITH " + CONSOLIDATED_SILVER_CTE + "SELECT * FROM silver"

INGESTION_LOG_SQL = "WITH " + UNIFIED_SALES_CTE + r"""
SELECT formato, archivo, leido_en, count(*) AS lineas,
       count(*) FILTER (WHERE
           coalesce(trim(tienda_id) = '', true) OR coalesce(trim(cod_producto) = '', true)
           OR NOT coalesce(regexp_full_match(trim(cantidad), '-?[0-9]+'), false)
           OR NOT coalesce(regexp_full_match(trim(precio), '[0-9]+([.][0-9]{1,2})?'), false)
           OR (CASE WHEN formato = 'formato1'
                         AND regexp_full_match(fecha_venta, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(fecha_venta || ' -03:00', '%Y-%m-%d %H:%M:%S %z')
                    WHEN formato = 'formato2'
                         AND regexp_full_match(fecha_venta, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                    THEN try_strptime(fecha_venta || ' -03:00', '%d/%m/%Y %H:%M %z') END) IS NULL
       ) AS lineas_invalidas
FROM pos_landed GROUP BY formato, archivo, leido_en"""

DUPLICATE_REPORT_SQL = "WITH " + UNIFIED_SALES_CTE + r""",
pos_counts AS (
  SELECT formato, archivo, leido_en, trim(tienda_id) AS tienda_id, trim(fecha_venta) AS fecha_venta,
         trim(cod_producto) AS cod_producto, trim(cantidad) AS cantidad, trim(precio) AS precio,
         count(*) AS copias
  FROM pos_landed GROUP BY ALL),
pos_keys AS (SELECT archivo, tienda_id, fecha_venta, cod_producto, cantidad, precio,
                    unnest(range(1, copias + 1)) AS occ FROM pos_counts),
per_channel AS (
  SELECT 'POS' AS canal, count(*) AS filas,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_keys)) AS duplicados
  FROM pos_keys
  UNION ALL
  SELECT 'WEB', count(*), count(*) - count(DISTINCT (order_id, product_id)) FROM pedidos_web
  UNION ALL
  SELECT 'APP', count(*), count(*) - count(DISTINCT event_id)
  FROM app_typed WHERE NOT corrupto AND event_type = 'purchase' AND event_id IS NOT NULL)
SELECT canal, filas, duplicados,
       CASE WHEN filas > 0 THEN duplicados * 100.0 / filas END AS porcentaje
FROM per_channel"""

RUN_EXPECTATIONS_SQL = "WITH " + UNIFIED_SALES_CTE + """,
t AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE transaction_id IS NULL) AS f1,
             count(*) FILTER (WHERE NOT (monto_total BETWEEN 0 AND 10000000)) AS f2,
             count(*) FILTER (WHERE estado NOT IN ('completado', 'cancelado', 'pendiente')) AS f3
      FROM unified)
SELECT 'id_presente' AS regla, total, f1 AS fallidos, total - f1 AS aprobados FROM t
UNION ALL SELECT 'monto_en_rango', total, f2, total - f2 FROM t
UNION ALL SELECT 'estado_valido', total, f3, total - f3 FROM t"""

ENFORCE_POS_SCHEMA_SQL = r"""
WITH typed AS (
  SELECT store_id AS s0, sale_date AS d0, item_code AS i0, qty AS q0, amount AS a0,
         upper(trim(store_id)) AS store_id,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(sale_date || ' -03:00', '%d/%m/%Y %H:%M %z') END AS sale_date,
         upper(trim(item_code)) AS item_code,
         CASE WHEN regexp_full_match(trim(qty), '-?[0-9]+') THEN TRY_CAST(trim(qty) AS INTEGER) END AS qty,
         CASE WHEN regexp_full_match(trim(amount), '[0-9]+([.][0-9]{1,2})?')
              THEN TRY_CAST(trim(amount) AS DECIMAL(10,2)) END AS amount,
         archivo, leido_en
  FROM pos_formato2)
SELECT store_id, sale_date, item_code, qty, amount, archivo, leido_en,
       NOT ((d0 IS NOT NULL AND sale_date IS NULL) OR (q0 IS NOT NULL AND qty IS NULL)
            OR (a0 IS NOT NULL AND amount IS NULL)) AS valido
FROM typed"""

POS_CSV_LANDING_SQL = """
SELECT 'formato1' AS formato, tienda_id, fecha_venta, cod_producto, cantidad, precio, archivo,
       leido_en, TIMESTAMPTZ '2025-01-01 06:00:00+00' AS ingested_at FROM pos_formato1
UNION ALL
SELECT 'formato2', store_id, sale_date, item_code, qty, amount, archivo, leido_en,
       TIMESTAMPTZ '2025-01-01 06:00:00+00' FROM pos_formato2"""

WEB_INCREMENTAL_PULL_SQL = """
SELECT * FROM pedidos_web
WHERE updated_at > TIMESTAMPTZ '2024-06-01 00:00:00+00'
  AND updated_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'"""

CATALOG_MEDIA_FILES_SQL = """
SELECT path, modification_time, CAST(octet_length(content) AS BIGINT) AS bytes,
       sha256(content) AS sha256,
       CASE WHEN contains(path, '.') THEN lower(string_split(path, '.')[-1]) END AS tipo,
       count(*) OVER (PARTITION BY sha256(content)) AS copias
FROM archivos_media"""

QUARANTINE_TREND_SQL = "WITH " + CONSOLIDATED_SILVER_CTE + """,
d AS (SELECT *, CAST(CAST(fecha_hora AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 3 HOUR AS DATE) AS dia
      FROM checked),
t AS (SELECT dia, count(*) AS filas FROM d GROUP BY dia),
f AS (SELECT dia, regla, count(*) AS rechazadas
      FROM (SELECT dia, unnest(motivos) AS regla FROM d) GROUP BY dia, regla)
SELECT f.dia AS fecha, f.regla, f.rechazadas, t.filas, f.rechazadas / t.filas AS proporcion
FROM f JOIN t ON f.dia IS NOT DISTINCT FROM t.dia"""
