"""Gold reports, customer analytics and basket mining over consolidated Silver."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailake.operators import baskets as basket_ops
from retailake.operators import anomalies, customers, finance, reports, star
from retailake.plans import basic
from retailake.plans.omnichannel import (CONSOLIDATED_SILVER_CTE, PRODUCT_MASTER_CTE,
                                         consolidated_silver, members, parsed_events,
                                         products, stores, written_silver)
from retailake.session import run_folder
from retailake.sources import sinks
from retailake.sources.tables import read_raw

#: Reporting day of the sample runs: the last day of sales.
AS_OF = date(2024, 12, 31)
#: Length of recommendation lists.
TOP_K = 5


def _write_read(spark: SparkSession, df: DataFrame, label: str, by=(), dynamic=False,
                path: str | None = None) -> DataFrame:
    path = path or run_folder(spark, label)
    if dynamic:
        sinks.overwrite_partitions(df, path, by)
    else:
        sinks.overwrite_path(df, path, by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# -- Daily and monthly reports ------------------------------------------------

def daily_top_products(spark: SparkSession, root: str, day: date | None = None) -> DataFrame:
    """Ten best sellers per day; replaces the processed days in Gold."""
    df = reports.daily_top_products(consolidated_silver(spark, root), day)
    return _write_read(spark, df, "gold_top_productos", by=["fecha"], dynamic=True)


def regional_channel_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per day, region and category: revenue, mean line amount and line counts by channel."""
    return reports.regional_channel_sales(consolidated_silver(spark, root))


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year growth per day, region and category, appended by day."""
    df = reports.yoy_growth(reports.regional_channel_sales(consolidated_silver(spark, root)))
    return _write_read(spark, df, "gold_yoy", by=["fecha"], dynamic=True)


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs, written partitioned by year and month."""
    df = reports.daily_kpis(consolidated_silver(spark, root))
    return _write_read(spark, df, "gold_kpis_diarios", by=["anio", "mes"])


def monthly_rollup(spark: SparkSession, root: str, daily: str | None = None) -> DataFrame:
    """Monthly figures per region and category rolled up from the daily Gold table.

    ``daily`` is a table of exact daily KPIs that an earlier run wrote; without
    it, the table is written first.  The roll-up reads nothing else.
    """
    if daily is None:
        daily = run_folder(spark, "gold_kpis_exactos")
        sinks.overwrite_path(reports.daily_kpis_exact(consolidated_silver(spark, root)), daily)
    return reports.monthly_rollup(spark.read.parquet(daily))


def store_region_performance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per store, its share of its region and its rank in the region."""
    return reports.store_region_performance(consolidated_silver(spark, root))


def monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly completed revenue, gross margin and growth on last year and last month."""
    return reports.monthly_trends(consolidated_silver(spark, root), products(spark, root))


def category_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Monthly profit and loss per product category: sales, returns, cost, expenses, margins."""
    return finance.category_pnl(basic.basic_silver(spark, root), products(spark, root),
                                read_raw(spark, root, "devoluciones"),
                                read_raw(spark, root, "gastos"))


def return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per product and month: units and revenue sold, returned, and the rates."""
    return finance.return_rate(basic.basic_silver(spark, root), read_raw(spark, root, "devoluciones"))


def enrich_inner_sales(spark: SparkSession, root: str) -> DataFrame:
    """Basic Silver sales with product and store attributes; unknown products or stores dropped."""
    return finance.enrich_inner(basic.basic_silver(spark, root), products(spark, root),
                                stores(spark, root))


# -- Customers ----------------------------------------------------------------

def rfm(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """RFM per customer, written as the weekly Gold table."""
    df = customers.rfm(consolidated_silver(spark, root), as_of)
    return _write_read(spark, df, "gold_rfm")


def _rfm_table(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    """RFM with lifetime value, written once: segmentation reads it several times."""
    df = customers.rfm_with_lifetime(consolidated_silver(spark, root), as_of)
    return sinks.materialize(spark, df, run_folder(spark, "rfm"))


def segment_customers(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """RFM quintile scores, RFM segment code and lifetime value per customer."""
    return customers.segment_customers(_rfm_table(spark, root, as_of))


def churn_probability(spark: SparkSession, root: str, as_of: date = AS_OF,
                      horizon: int = 90) -> DataFrame:
    """Churn scores; Silver is written once because training and scoring
    both read it."""
    return customers.churn_probability(written_silver(spark, root), as_of, horizon)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-purchase month's customers buying N months later."""
    return customers.cohort_retention(consolidated_silver(spark, root))


def customer_profile(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """One row per member: current segment and region, RFM values, RFM segment, lifetime value."""
    r = _rfm_table(spark, root, as_of)
    seg = customers.segment_customers(r)
    return customers.customer_profile(read_raw(spark, root, "miembros"), r.drop("valor_lifetime"), seg)


# -- Baskets and recommendations ---------------------------------------------

def baskets(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase's distinct products as a sorted basket, whatever the status."""
    return basket_ops.baskets(consolidated_silver(spark, root))


def _baskets_table(spark: SparkSession, root: str) -> DataFrame:
    # FP-Growth makes several passes over its input: give it files to read.
    return _write_read(spark, basket_ops.baskets(consolidated_silver(spark, root)), "cestas")


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Product sets found in at least a minimum share of baskets (FP-Growth)."""
    return basket_ops.frequent_itemsets(_baskets_table(spark, root), min_support)


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules written as the weekly recommendations table."""
    df = basket_ops.association_rules(_baskets_table(spark, root))
    return _write_read(spark, df, "gold_reglas")


def also_bought(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Per product, the products bought with it, ranked by rule confidence."""
    return basket_ops.also_bought(basket_ops.association_rules(_baskets_table(spark, root)), k)


def recommend_by_profile(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Segment best sellers not yet bought; Silver is written once because
    the ranking, the purchases and the customers all read it."""
    return basket_ops.recommend_by_profile(written_silver(spark, root), k)


def app_views(spark: SparkSession, root: str) -> DataFrame:
    """Product views of identified app users (redeliveries count once)."""
    ev = parsed_events(spark, root)
    return (ev.where(~F.col("corrupto") & (F.col("event_type") == "view")
                     & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .select("user_id", "product_id").distinct())


def recommend_by_browsing(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Products to show app users, from the also-bought lists of what they viewed."""
    lookup = basket_ops.also_bought(basket_ops.association_rules(_baskets_table(spark, root)), k)
    return basket_ops.recommend_by_browsing(app_views(spark, root), lookup, k)


# -- Anomalies and the dimensional model -------------------------------------

#: Hours scanned by the sample drop detection (UTC).
DROPS_START = datetime(2024, 12, 1, 0, tzinfo=timezone.utc)
DROPS_END = datetime(2024, 12, 31, 23, tzinfo=timezone.utc)


def sales_drops(spark: SparkSession, root: str, start: datetime = DROPS_START,
                end: datetime = DROPS_END) -> DataFrame:
    """Hours in which a product's sales fall below half its mean over the previous 24 hours."""
    return anomalies.sales_drops(consolidated_silver(spark, root), start, end)


def star_schema(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the fact and the four dimensions; return the fact read back."""
    folder = folder or run_folder(spark, "estrella")
    silver = consolidated_silver(spark, root)
    tables = star.star_schema(silver, products(spark, root), stores(spark, root),
                              members(spark, root))
    fact = tables.pop("hechos_ventas")
    sinks.overwrite_path(fact, f"{folder}/hechos_ventas", by=["fecha"])
    written = spark.read.schema(fact.schema).parquet(f"{folder}/hechos_ventas").select(*star.FACT_COLUMNS)
    # The days come from the written fact: Silver is built once.
    tables["dim_fecha"] = star.date_dimension(written)
    for name, df in tables.items():
        sinks.overwrite_path(df, f"{folder}/{name}")
    return written


# -- Reference SQL (DuckDB) ---------------------------------------------------

_S = "WITH " + CONSOLIDATED_SILVER_CTE

DAILY_TOP_PRODUCTS_SQL = _S + """,
g AS (SELECT fecha, producto_id, nombre_producto, categoria,
             CAST(sum(cantidad) AS BIGINT) AS u, sum(monto_total) AS v,
             count(transaction_id) AS n
      FROM silver WHERE estado = 'completado' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY fecha ORDER BY v DESC,
             producto_id ASC NULLS FIRST, nombre_producto ASC NULLS FIRST) AS rk FROM g)
SELECT fecha, producto_id, nombre_producto, categoria, u AS unidades_vendidas,
       CAST(v AS DOUBLE) AS ventas_totales, n AS num_transacciones, CAST(rk AS INTEGER) AS ranking
FROM r WHERE rk <= 10"""

_REGIONAL = """
regional AS (
  SELECT fecha, region, categoria, CAST(sum(monto_total) AS DOUBLE) AS ventas_totales,
         CAST(sum(monto_total) AS DOUBLE) / count(monto_total) AS ticket_promedio,
         count(*) FILTER (WHERE canal = 'POS') AS ventas_tienda,
         count(*) FILTER (WHERE canal = 'WEB') AS ventas_web,
         count(*) FILTER (WHERE canal = 'APP') AS ventas_app
  FROM silver GROUP BY fecha, region, categoria)"""

REGIONAL_CHANNEL_SALES_SQL = _S + "," + _REGIONAL + " SELECT * FROM regional"

YOY_GROWTH_SQL = _S + "," + _REGIONAL + """
SELECT c.fecha, c.region, c.categoria, c.ventas_totales, p.ventas_totales AS ventas_anterior,
       CASE WHEN p.ventas_totales <> 0
            THEN (c.ventas_totales - p.ventas_totales) / p.ventas_totales * 100.0 END
         AS crecimiento_yoy_pct
FROM regional c LEFT JOIN regional p
  ON p.fecha = c.fecha - INTERVAL 365 DAY AND p.region IS NOT DISTINCT FROM c.region
 AND p.categoria IS NOT DISTINCT FROM c.categoria"""

DAILY_KPIS_SQL = _S + """
SELECT fecha, region, categoria, CAST(sum(monto_total) AS DOUBLE) AS total_ventas,
       CAST(sum(cantidad) AS BIGINT) AS total_unidades,
       CAST(sum(monto_total) AS DOUBLE) / count(monto_total) AS ticket_promedio,
       count(DISTINCT transaction_id) AS num_transacciones,
       count(DISTINCT cliente_id) AS clientes_unicos,
       CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
       CAST(quarter(fecha) AS INTEGER) AS trimestre
FROM silver GROUP BY fecha, region, categoria"""

MONTHLY_ROLLUP_SQL = _S + """
SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, region, categoria,
       CAST(sum(monto_total) AS DOUBLE) AS total_ventas,
       CAST(sum(cantidad) AS BIGINT) AS total_unidades,
       count(DISTINCT (fecha, transaction_id)) AS num_transacciones,
       CAST(sum(monto_total) AS DOUBLE) / NULLIF(count(DISTINCT (fecha, transaction_id)), 0)
         AS ticket_promedio
FROM silver GROUP BY 1, region, categoria"""

STORE_REGION_PERFORMANCE_SQL = _S + """,
g AS (SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, region, tienda_id,
             sum(monto_total) AS v
      FROM silver WHERE tienda_id IS NOT NULL GROUP BY ALL)
SELECT mes, region, tienda_id, CAST(v AS DOUBLE) AS ventas,
       CAST(v AS DOUBLE) / NULLIF(CAST(sum(v) OVER (PARTITION BY mes, region) AS DOUBLE), 0)
         AS participacion_region,
       CAST(row_number() OVER (PARTITION BY mes, region ORDER BY v DESC, tienda_id ASC) AS INTEGER)
         AS ranking_region
FROM g"""

MONTHLY_TRENDS_SQL = _S + """,
m AS (SELECT CAST(date_trunc('month', s.fecha) AS DATE) AS mes, sum(s.monto_total) AS v,
             coalesce(sum(CAST(s.cantidad AS DECIMAL(10,0)) * p.costo_unitario), 0) AS c
      FROM silver s LEFT JOIN product_master p ON s.producto_id = p.producto_id
      WHERE s.estado = 'completado' GROUP BY 1)
SELECT m.mes, CAST(m.v AS DOUBLE) AS ventas_totales, CAST(m.v - m.c AS DOUBLE) AS margen_bruto,
       CASE WHEN y.v <> 0 THEN (CAST(m.v AS DOUBLE) - CAST(y.v AS DOUBLE)) / CAST(y.v AS DOUBLE) * 100.0 END
         AS crecimiento_vs_anio_anterior,
       CASE WHEN p.v <> 0 THEN (CAST(m.v AS DOUBLE) - CAST(p.v AS DOUBLE)) / CAST(p.v AS DOUBLE) * 100.0 END
         AS crecimiento_vs_mes_anterior
FROM m LEFT JOIN m y ON y.mes = m.mes - INTERVAL 12 MONTH
       LEFT JOIN m p ON p.mes = m.mes - INTERVAL 1 MONTH"""

_BASIC_WITH_PRODUCTS = ("WITH " + basic.SILVER_BASIC_CTE + ", " + PRODUCT_MASTER_CTE + """,
store_dim AS (SELECT tienda_id, min(region) AS region, min(lower(tamano)) AS tamano
              FROM tiendas GROUP BY tienda_id)""")

CATEGORY_PNL_SQL = _BASIC_WITH_PRODUCTS + """,
sold AS (SELECT s.*, p.categoria, p.costo_unitario FROM silver s
         LEFT JOIN product_master p ON s.producto_id = p.producto_id),
sale_cat AS (SELECT transaction_id,
                    CASE WHEN count(DISTINCT producto_id) = 1 THEN any_value(categoria) END AS categoria
             FROM sold GROUP BY transaction_id),
ret AS (SELECT DISTINCT ON (devolucion_id) * FROM devoluciones),
parts AS (
  SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, categoria, sum(monto) AS ventas,
         0 AS devoluciones, sum(CAST(cantidad AS DECIMAL(10,0)) * costo_unitario) AS costo, 0 AS gastos
  FROM sold GROUP BY 1, 2
  UNION ALL
  SELECT CAST(date_trunc('month', r.fecha) AS DATE), c.categoria, 0, sum(r.monto), 0, 0
  FROM ret r LEFT JOIN sale_cat c ON r.transaction_id = c.transaction_id GROUP BY 1, 2
  UNION ALL
  SELECT CAST(date_trunc('month', fecha) AS DATE), categoria, 0, 0, 0, sum(monto)
  FROM gastos GROUP BY 1, 2),
t AS (SELECT mes, categoria, coalesce(sum(ventas), 0) AS ventas,
             coalesce(sum(devoluciones), 0) AS devoluciones, coalesce(sum(costo), 0) AS costo,
             coalesce(sum(gastos), 0) AS gastos
      FROM parts GROUP BY mes, categoria)
SELECT mes, categoria, CAST(ventas AS DOUBLE) AS ventas, CAST(devoluciones AS DOUBLE) AS devoluciones,
       CAST(costo AS DOUBLE) AS costo, CAST(gastos AS DOUBLE) AS gastos,
       CAST(ventas - devoluciones - costo AS DOUBLE) AS margen_bruto,
       CAST(ventas - devoluciones - costo - gastos AS DOUBLE) AS margen_neto
FROM t"""

ENRICH_INNER_SALES_SQL = _BASIC_WITH_PRODUCTS + """
SELECT s.transaction_id, s.fecha, s.tienda_id, s.producto_id, s.cantidad, s.monto,
       p.nombre, p.categoria, p.marca, t.region, t.tamano
FROM silver s JOIN product_master p ON s.producto_id = p.producto_id
JOIN store_dim t ON s.tienda_id = t.tienda_id"""

_RFM = """
rfm AS (
  SELECT cliente_id, CAST(date_diff('day', max(fecha), DATE '2024-12-31') AS INTEGER) AS recency,
         count(*) FILTER (WHERE fecha >= DATE '2024-10-02') AS frequency,
         CAST(sum(monto_total) FILTER (WHERE fecha >= DATE '2024-10-02') AS DOUBLE) AS monetary,
         CAST(sum(monto_total) AS DOUBLE) AS valor_lifetime
  FROM silver WHERE estado = 'completado' AND cliente_id IS NOT NULL
    AND fecha <= DATE '2024-12-31'
  GROUP BY cliente_id)"""

RFM_SQL = _S + "," + _RFM + " SELECT cliente_id, recency, frequency, monetary FROM rfm"

_SEGMENTS = _RFM + """,
cuts AS (
  SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS qr,
         quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS qf,
         quantile_cont(coalesce(monetary, 0), [0.2, 0.4, 0.6, 0.8]) AS qm FROM rfm),
scored AS (
  SELECT cliente_id, valor_lifetime,
         CAST(5 - (CAST(recency > qr[1] AS INT) + CAST(recency > qr[2] AS INT)
                   + CAST(recency > qr[3] AS INT) + CAST(recency > qr[4] AS INT)) AS INTEGER) AS r,
         CAST(1 + CAST(frequency > qf[1] AS INT) + CAST(frequency > qf[2] AS INT)
                + CAST(frequency > qf[3] AS INT) + CAST(frequency > qf[4] AS INT) AS INTEGER) AS f,
         CAST(1 + CAST(coalesce(monetary, 0) > qm[1] AS INT) + CAST(coalesce(monetary, 0) > qm[2] AS INT)
                + CAST(coalesce(monetary, 0) > qm[3] AS INT) + CAST(coalesce(monetary, 0) > qm[4] AS INT)
              AS INTEGER) AS m
  FROM rfm, cuts)"""

SEGMENT_CUSTOMERS_SQL = _S + "," + _SEGMENTS + """
SELECT cliente_id, r, f, m, CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR)
       AS segmento_rfm, valor_lifetime FROM scored"""

CUSTOMER_PROFILE_SQL = _S + "," + _SEGMENTS + """,
latest AS (
  SELECT DISTINCT cliente_id, lower(trim(segmento)) AS segmento, region FROM miembros m
  WHERE updated_at = (SELECT max(updated_at) FROM miembros x WHERE x.cliente_id = m.cliente_id))
SELECT l.cliente_id, l.segmento, l.region, r.recency, r.frequency, r.monetary,
       CAST(s.r AS VARCHAR) || CAST(s.f AS VARCHAR) || CAST(s.m AS VARCHAR) AS segmento_rfm,
       s.valor_lifetime
FROM latest l LEFT JOIN rfm r ON l.cliente_id = r.cliente_id
LEFT JOIN scored s ON l.cliente_id = s.cliente_id"""

_BASKETS = """
baskets AS (
  SELECT cesta, list_sort(list(DISTINCT producto_id)) AS items,
         CAST(count(DISTINCT producto_id) AS INTEGER) AS num_items
  FROM (SELECT CASE WHEN canal = 'WEB' THEN metadata['order_id']
                    WHEN cliente_id IS NOT NULL THEN cliente_id || '|' || strftime(fecha, '%Y-%m-%d')
               END AS cesta, producto_id FROM silver)
  WHERE cesta IS NOT NULL AND producto_id IS NOT NULL GROUP BY cesta)"""

BASKETS_SQL = _S + "," + _BASKETS + " SELECT * FROM baskets"

#: Rules with a one-product antecedent are pair counts over baskets.
_PAIR_RULES = _BASKETS + """,
n AS (SELECT count(*) AS n FROM baskets),
item AS (SELECT unnest(items) AS p, cesta FROM baskets),
single AS (SELECT p, count(*) AS c FROM item GROUP BY p),
pair AS (SELECT a.p AS x, b.p AS y, count(*) AS c FROM item a JOIN item b
         ON a.cesta = b.cesta AND a.p <> b.p GROUP BY a.p, b.p),
rules AS (
  SELECT pair.x, pair.y, pair.c / sx.c AS confianza,
         (pair.c / sx.c) / (sy.c / n.n) AS lift
  FROM pair, n, single sx, single sy
  WHERE sx.p = pair.x AND sy.p = pair.y AND pair.c >= ceil(0.01 * n.n)
    AND pair.c / sx.c >= 0.5 AND (pair.c / sx.c) / (sy.c / n.n) > 1.5),
also AS (
  SELECT x AS producto_id, y AS recomendado, confianza, lift,
         row_number() OVER (PARTITION BY x ORDER BY confianza DESC, lift DESC, y ASC) AS posicion
  FROM rules)"""

ALSO_BOUGHT_SQL = _S + "," + _PAIR_RULES + """
SELECT producto_id, CAST(posicion AS INTEGER) AS posicion, recomendado, confianza, lift
FROM also WHERE posicion <= 5"""

RECOMMEND_BY_BROWSING_SQL = _S + "," + _PAIR_RULES + """,
views AS (SELECT DISTINCT user_id, product_id FROM app_typed
          WHERE NOT corrupto AND event_type = 'view' AND user_id IS NOT NULL
            AND product_id IS NOT NULL),
cand AS (SELECT v.user_id, a.recomendado AS producto_id, max(a.confianza) AS puntaje
         FROM views v JOIN (SELECT * FROM also WHERE posicion <= 5) a ON a.producto_id = v.product_id
         GROUP BY 1, 2),
fresh AS (SELECT * FROM cand c WHERE NOT EXISTS (
            SELECT 1 FROM views v WHERE v.user_id = c.user_id AND v.product_id = c.producto_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY puntaje DESC, producto_id)
           AS posicion FROM fresh)
SELECT user_id, CAST(posicion AS INTEGER) AS posicion, producto_id, puntaje FROM ranked
WHERE posicion <= 5"""

RECOMMEND_BY_PROFILE_SQL = _S + """,
best AS (SELECT segmento_cliente, producto_id,
                row_number() OVER (PARTITION BY segmento_cliente
                                   ORDER BY sum(monto_total) DESC, producto_id) AS rango
         FROM silver WHERE estado = 'completado' AND segmento_cliente IS NOT NULL
         GROUP BY segmento_cliente, producto_id),
cust AS (SELECT cliente_id, max(segmento_cliente) AS segmento_cliente FROM silver
         WHERE estado = 'completado' AND cliente_id IS NOT NULL AND segmento_cliente IS NOT NULL
         GROUP BY cliente_id),
bought AS (SELECT DISTINCT cliente_id, producto_id FROM silver WHERE cliente_id IS NOT NULL),
cand AS (SELECT c.cliente_id, b.producto_id, b.rango FROM cust c
         JOIN best b ON b.segmento_cliente = c.segmento_cliente
         WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.cliente_id = c.cliente_id
                                                    AND x.producto_id = b.producto_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY rango) AS posicion
           FROM cand)
SELECT cliente_id, CAST(posicion AS INTEGER) AS posicion, producto_id FROM ranked
WHERE posicion <= 5"""

_H0 = int(DROPS_START.timestamp()) // 3600
_H1 = int(DROPS_END.timestamp()) // 3600

SALES_DROPS_SQL = _S + f""",
h AS (SELECT producto_id, CAST(floor(epoch(fecha_hora) / 3600) AS BIGINT) AS hh,
             sum(monto_total) AS v
      FROM silver WHERE fecha_hora IS NOT NULL GROUP BY ALL),
prods AS (SELECT DISTINCT producto_id FROM h WHERE hh BETWEEN {_H0 - 24} AND {_H1}),
grid AS (SELECT p.producto_id, g.hh FROM prods p, range({_H0 - 24}, {_H1 + 1}) g(hh)),
filled AS (SELECT g.producto_id, g.hh, coalesce(h.v, 0) AS v
           FROM grid g LEFT JOIN h ON g.producto_id = h.producto_id AND g.hh = h.hh),
w AS (SELECT producto_id, hh, v,
             sum(v) OVER (PARTITION BY producto_id ORDER BY hh
                          ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS prev
      FROM filled)
SELECT producto_id, to_timestamp(hh * 3600) AS hora, CAST(v AS DOUBLE) AS ventas,
       CAST(prev AS DOUBLE) / 24.0 AS media_previa
FROM w
WHERE hh BETWEEN {_H0} AND {_H1} AND CAST(prev AS DOUBLE) / 24.0 > 0
  AND CAST(v AS DOUBLE) < 0.5 * (CAST(prev AS DOUBLE) / 24.0)"""

RETURN_RATE_SQL = "WITH " + basic.SILVER_BASIC_CTE + """,
sp AS (SELECT transaction_id, min(producto_id) AS producto_id FROM silver
       GROUP BY transaction_id HAVING count(DISTINCT producto_id) = 1),
sold AS (SELECT producto_id, CAST(date_trunc('month', fecha) AS DATE) AS mes,
                sum(cantidad) AS u, sum(monto) AS v FROM silver GROUP BY 1, 2),
ret AS (SELECT sp.producto_id, CAST(date_trunc('month', r.fecha) AS DATE) AS mes,
               sum(r.cantidad) AS u, sum(r.monto) AS v
        FROM (SELECT DISTINCT ON (devolucion_id) * FROM devoluciones) r
        JOIN sp ON r.transaction_id = sp.transaction_id GROUP BY 1, 2),
j AS (SELECT coalesce(s.producto_id, r.producto_id) AS producto_id, coalesce(s.mes, r.mes) AS mes,
             CAST(coalesce(s.u, 0) AS BIGINT) AS uv, CAST(coalesce(s.v, 0) AS DOUBLE) AS vv,
             CAST(coalesce(r.u, 0) AS BIGINT) AS ud, CAST(coalesce(r.v, 0) AS DOUBLE) AS vd
      FROM sold s FULL OUTER JOIN ret r
        ON s.producto_id IS NOT DISTINCT FROM r.producto_id AND s.mes IS NOT DISTINCT FROM r.mes)
SELECT producto_id, mes, uv AS unidades_vendidas, vv AS ventas, ud AS unidades_devueltas,
       vd AS monto_devuelto, CASE WHEN uv <> 0 THEN ud / uv END AS tasa_unidades,
       CASE WHEN vv <> 0 THEN vd / vv END AS tasa_monto
FROM j"""

COHORT_RETENTION_SQL = _S + """,
active AS (SELECT DISTINCT cliente_id, CAST(date_trunc('month', fecha) AS DATE) AS mes FROM silver
           WHERE estado = 'completado' AND cliente_id IS NOT NULL AND fecha IS NOT NULL),
first AS (SELECT cliente_id, min(mes) AS cohorte FROM active GROUP BY cliente_id),
sizes AS (SELECT cohorte, count(*) AS tamano_cohorte FROM first GROUP BY cohorte),
offs AS (SELECT f.cohorte, CAST(date_diff('month', f.cohorte, a.mes) AS INTEGER) AS meses,
                count(*) AS clientes
         FROM active a JOIN first f USING (cliente_id) GROUP BY 1, 2)
SELECT o.cohorte, o.meses, o.clientes, s.tamano_cohorte, o.clientes / s.tamano_cohorte AS retencion
FROM offs o JOIN sizes s USING (cohorte)"""
