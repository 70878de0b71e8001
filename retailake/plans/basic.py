"""The basic store-sales pipeline: raw -> Bronze -> Silver -> Gold.

``ventas_raw`` is landed unchanged in Bronze, cleaned into basic Silver and
summarised into four Gold tables: a daily dashboard, a product ranking, a
store analysis and a store x product matrix.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailake.operators import bronze, gold, silver
from retailake.session import run_folder
from retailake.sources import sinks
from retailake.sources.tables import read_raw

#: Injected clock of the sample runs (never the wall clock).
DEFAULT_AT = datetime(2025, 1, 1, 6, 0, 0, tzinfo=timezone.utc)

SILVER_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("tienda_id", T.StringType()),
    T.StructField("producto_id", T.StringType()),
    T.StructField("cantidad", T.IntegerType()),
    T.StructField("monto", T.DecimalType(10, 2)),
    T.StructField("monto_unitario", T.DecimalType(10, 2)),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("fecha", T.DateType()),
])


def basic_silver(spark: SparkSession, root: str, at: datetime = DEFAULT_AT) -> DataFrame:
    """Basic Silver computed from raw sales (lazy; nothing written)."""
    raw = read_raw(spark, root, "ventas_raw")
    return silver.clean_sales(bronze.stamp_ingest(raw, at), at)


# -- Bronze and Silver jobs -------------------------------------------------

def bronze_landing(spark: SparkSession, root: str, at: datetime = DEFAULT_AT,
                   source: str = "csv_upload", path: str | None = None) -> DataFrame:
    """Land raw sales in Bronze (twice, to show the rerun is a no-op) and read back."""
    path = path or run_folder(spark, "bronze_ventas")
    raw = read_raw(spark, root, "ventas_raw")
    bronze.land_bronze(raw, path, at, source)
    bronze.land_bronze(raw, path, at, source)
    return bronze.read_bronze_batch(spark, path, at, source)


def write_silver(df: DataFrame, path: str) -> None:
    """Replace the whole Silver table, one folder per business day."""
    sinks.overwrite_path(df, path, by=["fecha"])


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*silver.SILVER_COLUMNS)


def silver_basic(spark: SparkSession, root: str, at: datetime = DEFAULT_AT,
                 path: str | None = None) -> DataFrame:
    """Clean Bronze into basic Silver, write it partitioned by day, read it back.

    The row counts before and after cleaning are a single aggregate over the
    written table and the raw input (see :func:`cleaning_counts`).
    """
    path = path or run_folder(spark, "silver_ventas")
    write_silver(basic_silver(spark, root, at), path)
    sinks.overwrite_path(cleaning_counts(spark, root, path), path + "_conteos")
    return read_silver(spark, path)


def cleaning_counts(spark: SparkSession, root: str, silver_path: str) -> DataFrame:
    """Rows before and after cleaning, for the run log."""
    before = read_raw(spark, root, "ventas_raw").agg(F.count(F.lit(1)).alias("filas_antes"))
    after = spark.read.parquet(silver_path).agg(F.count(F.lit(1)).alias("filas_despues"))
    return before.crossJoin(after)


# -- Gold reports -----------------------------------------------------------

def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per business day: rows, revenue, mean line amount and distinct stores of basic Silver."""
    return gold.daily_sales(basic_silver(spark, root))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per product: units and revenue of basic Silver (every product)."""
    return gold.product_sales(basic_silver(spark, root))


def store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per store: rows and revenue of basic Silver."""
    return gold.store_sales(basic_silver(spark, root))


def _written_gold(spark: SparkSession, df: DataFrame, label: str, path: str | None,
                  by: tuple[str, ...] = ()) -> DataFrame:
    path = path or run_folder(spark, label)
    sinks.overwrite_path(df, path, by=by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def executive_dashboard(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Gold daily dashboard, written (overwrite) and read back."""
    return _written_gold(spark, gold.executive_dashboard(basic_silver(spark, root)),
                         "gold_dashboard", path)


def product_ranking(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Gold product ranking, written (overwrite) and read back."""
    return _written_gold(spark, gold.product_ranking(basic_silver(spark, root)),
                         "gold_productos", path)


def store_analysis(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Gold store analysis, written (overwrite) and read back."""
    return _written_gold(spark, gold.store_analysis(basic_silver(spark, root)),
                         "gold_tiendas", path)


def store_product_matrix(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Gold store x product matrix, written partitioned by store and read back."""
    return _written_gold(spark, gold.store_product_matrix(basic_silver(spark, root)),
                         "gold_tienda_producto", path, by=("tienda_id",))


# -- Whole basic run ----------------------------------------------------------

#: (layer, table name) of every table a full basic run writes.
BASIC_TABLES = (
    ("bronze", "bronze_ventas"), ("silver", "silver_ventas"),
    ("gold", "gold_dashboard"), ("gold", "gold_productos"),
    ("gold", "gold_tiendas"), ("gold", "gold_tienda_producto"),
)


def run_basic(spark: SparkSession, root: str, folder: str | None = None,
              at: datetime = DEFAULT_AT) -> dict[str, str]:
    """Run Bronze, Silver and the four Gold jobs; return table name -> folder.

    Gold reads the written Silver, not the raw input, so each layer is
    computed once.
    """
    folder = folder or run_folder(spark, "basic_run")
    paths = {name: f"{folder}/{name}" for _, name in BASIC_TABLES}
    raw = read_raw(spark, root, "ventas_raw")
    bronze.land_bronze(raw, paths["bronze_ventas"], at)
    b = bronze.read_bronze_batch(spark, paths["bronze_ventas"], at)
    write_silver(silver.clean_sales(b, at), paths["silver_ventas"])
    s = read_silver(spark, paths["silver_ventas"])
    sinks.overwrite_path(gold.executive_dashboard(s), paths["gold_dashboard"])
    sinks.overwrite_path(gold.product_ranking(s), paths["gold_productos"])
    sinks.overwrite_path(gold.store_analysis(s), paths["gold_tiendas"])
    sinks.overwrite_path(gold.store_product_matrix(s), paths["gold_tienda_producto"],
                         by=["tienda_id"])
    return paths


def layer_counts_of(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row count of each written table, one row per table."""
    parts = [spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("filas"))
             .select(F.lit(layer).alias("capa"), F.lit(name).alias("tabla"), "filas")
             for layer, name in BASIC_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole basic pipeline and count each layer's tables."""
    return layer_counts_of(spark, run_basic(spark, root))


# -- Reference SQL (DuckDB) ---------------------------------------------------

#: Basic Silver as a DuckDB common table expression.
SILVER_BASIC_CTE = r"""
silver AS (
  SELECT transaction_id,
         CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(fecha AS DATE) END AS fecha,
         tienda_id, producto_id, cantidad, monto,
         CAST(CAST((2 * CAST(monto * 100 AS BIGINT) + cantidad) // (2 * cantidad) AS DOUBLE)
              / 100 AS DECIMAL(10,2)) AS monto_unitario
  FROM ventas_raw WHERE monto > 0 AND cantidad > 0)
"""


def _half_up_sql(total: str, n: str) -> str:
    # Integer cents: exact half-up rounding of a positive total over a count.
    return (f"CAST((2 * CAST({total} * 100 AS BIGINT) + {n}) // NULLIF(2 * {n}, 0) AS DOUBLE)"
            " / 100")


SILVER_BASIC_SQL = "WITH " + SILVER_BASIC_CTE + """
SELECT transaction_id, fecha, tienda_id, producto_id, cantidad, monto, monto_unitario,
       TIMESTAMPTZ '2025-01-01 06:00:00+00' AS processed_at
FROM silver"""

DAILY_SALES_SQL = "WITH " + SILVER_BASIC_CTE + """
SELECT fecha, count(*) AS num_transacciones, CAST(sum(monto) AS DOUBLE) AS ventas_totales,
       CAST(sum(monto) AS DOUBLE) / count(monto) AS ticket_promedio,
       count(DISTINCT tienda_id) AS num_tiendas
FROM silver GROUP BY fecha"""

PRODUCT_SALES_SQL = "WITH " + SILVER_BASIC_CTE + """
SELECT producto_id, CAST(sum(cantidad) AS BIGINT) AS unidades_vendidas,
       CAST(sum(monto) AS DOUBLE) AS ventas_totales
FROM silver GROUP BY producto_id"""

STORE_SALES_SQL = "WITH " + SILVER_BASIC_CTE + """
SELECT tienda_id, count(*) AS num_transacciones, CAST(sum(monto) AS DOUBLE) AS ventas_totales
FROM silver GROUP BY tienda_id"""

EXECUTIVE_DASHBOARD_SQL = "WITH " + SILVER_BASIC_CTE + """,
g AS (SELECT fecha, count(*) AS num_transacciones, sum(monto) AS v, count(monto) AS n,
             count(DISTINCT tienda_id) AS num_tiendas_activas,
             count(DISTINCT producto_id) AS num_productos_vendidos,
             CAST(sum(cantidad) AS BIGINT) AS unidades_vendidas
      FROM silver GROUP BY fecha)
SELECT fecha, num_transacciones, CAST(v AS DOUBLE) AS ventas_totales,
       CAST(v AS DOUBLE) / n AS ticket_promedio, num_tiendas_activas,
       num_productos_vendidos, unidades_vendidas,
       """ + _half_up_sql("v", "num_tiendas_activas") + """ AS venta_por_tienda
FROM g"""

PRODUCT_RANKING_SQL = "WITH " + SILVER_BASIC_CTE + """,
g AS (SELECT producto_id, CAST(sum(cantidad) AS BIGINT) AS unidades_vendidas, sum(monto) AS v,
             count(*) AS num_transacciones, count(monto) AS n,
             count(DISTINCT tienda_id) AS tiendas_que_vendieron
      FROM silver GROUP BY producto_id)
SELECT producto_id, unidades_vendidas, CAST(v AS DOUBLE) AS ventas_totales, num_transacciones,
       CAST(v AS DOUBLE) / n AS ticket_promedio, tiendas_que_vendieron,
       CAST(row_number() OVER (ORDER BY v DESC, producto_id ASC NULLS LAST) AS INTEGER) AS ranking
FROM g"""

STORE_ANALYSIS_SQL = "WITH " + SILVER_BASIC_CTE + """,
g AS (SELECT tienda_id, count(*) AS num_transacciones, sum(monto) AS v, count(monto) AS n,
             CAST(sum(cantidad) AS BIGINT) AS unidades_vendidas,
             count(DISTINCT producto_id) AS productos_unicos_vendidos,
             count(DISTINCT fecha) AS dias_con_ventas
      FROM silver GROUP BY tienda_id)
SELECT tienda_id, num_transacciones, CAST(v AS DOUBLE) AS ventas_totales,
       CAST(v AS DOUBLE) / n AS ticket_promedio, unidades_vendidas,
       productos_unicos_vendidos, dias_con_ventas,
       """ + _half_up_sql("v", "dias_con_ventas") + """ AS venta_promedio_dia
FROM g"""

STORE_PRODUCT_MATRIX_SQL = "WITH " + SILVER_BASIC_CTE + """
SELECT tienda_id, producto_id, CAST(sum(cantidad) AS BIGINT) AS unidades_vendidas,
       CAST(sum(monto) AS DOUBLE) AS ventas_totales, count(*) AS num_transacciones
FROM silver GROUP BY tienda_id, producto_id"""

BRONZE_LANDING_SQL = """
SELECT transaction_id, fecha, tienda_id, producto_id, cantidad, monto,
       TIMESTAMPTZ '2025-01-01 06:00:00+00' AS ingested_at, 'csv_upload' AS source
FROM ventas_raw"""

LAYER_COUNTS_SQL = "WITH " + SILVER_BASIC_CTE + """
SELECT 'bronze' AS capa, 'bronze_ventas' AS tabla, (SELECT count(*) FROM ventas_raw) AS filas
UNION ALL SELECT 'silver', 'silver_ventas', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold', 'gold_dashboard', (SELECT count(DISTINCT coalesce(CAST(fecha AS VARCHAR), '~')) FROM silver)
UNION ALL SELECT 'gold', 'gold_productos', (SELECT count(DISTINCT coalesce(producto_id, '~~')) FROM silver)
UNION ALL SELECT 'gold', 'gold_tiendas', (SELECT count(DISTINCT coalesce(tienda_id, '~~')) FROM silver)
UNION ALL SELECT 'gold', 'gold_tienda_producto',
  (SELECT count(*) FROM (SELECT DISTINCT tienda_id, producto_id FROM silver))"""
