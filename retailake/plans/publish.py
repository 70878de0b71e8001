"""Lasting Gold tables and the removal of expired data.

Both jobs keep their tables in the catalog: reports are published into the same
named tables run after run, and data past its retention period is dropped from
all layers together with its files.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailake.functions import business_day
from retailake.operators import baskets, customers, reports
from retailake.plans.omnichannel import consolidated_silver, landed_pos, parsed_events
from retailake.session import run_folder
from retailake.sources import catalog, sinks
from retailake.sources.tables import read_raw, read_table

SILVER = "silver_ventas"
#: Published tables with the column that their summary adds up.
DAILY = {"top_productos_diarios": "ventas_totales", "ventas_diarias": "ventas_totales", "kpis_ventas_diarias": "total_ventas"}
WHOLE = {"rfm_scores": "monetary", "recomendaciones_producto": None}


def publish(spark: SparkSession, database: str, day: date | None = None) -> None:
    """Publish all reports on the database's Silver table, or one day of the daily ones.

    With a ``day``, only Silver of that day, and of the day a year earlier for
    the growth, is read for the daily tables.  Customer scores and product
    recommendations are replaced as a whole, scores as of ``day`` (by default
    the latest one).
    """
    silver = read_table(spark, f"{database}.{SILVER}")
    own = silver if day is None else silver.where(F.col("fecha") == F.lit(day))
    compared = silver if day is None else silver.where(F.col("fecha").isin(day, day - timedelta(days=365)))
    growth = reports.yoy_growth(reports.regional_channel_sales(compared))
    daily = dict(zip(DAILY, (reports.daily_top_products(own), growth if day is None else growth.where(F.col("fecha") == F.lit(day)),
                             reports.daily_kpis(own))))
    for name, rows in daily.items():
        if day is None:
            sinks.overwrite_table(rows, f"{database}.{name}", ["fecha"])
        else:
            catalog.replace_partitions(rows, f"{database}.{name}", ["fecha"], [(day,)])
    as_of = day or silver.agg(F.max("fecha")).first()[0]
    sinks.overwrite_table(customers.rfm(silver, as_of), f"{database}.rfm_scores")
    carts = sinks.materialize(spark, baskets.baskets(silver), run_folder(spark, "cestas"))
    sinks.overwrite_table(baskets.association_rules(carts), f"{database}.recomendaciones_producto")


def published(spark: SparkSession, database: str) -> DataFrame:
    """Rows and total of each published table, per day for the daily ones."""
    def summary(name: str, value: str | None, day) -> DataFrame:
        total = F.lit(None).cast("double") if value is None else F.sum(value).cast("double")
        rows = read_table(spark, f"{database}.{name}")
        found = (rows.groupBy("fecha") if name in DAILY else rows.groupBy()).agg(F.count(F.lit(1)).alias("filas"), total.alias("total"))
        return found.select(F.lit(name).alias("tabla"), day.cast("date").alias("fecha"), "filas", "total")
    parts = [summary(name, value, F.col("fecha")) for name, value in DAILY.items()]
    parts += [summary(name, value, F.lit(None)) for name, value in WHOLE.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish_gold_tables(spark: SparkSession, root: str, day: date | None = None, database: str | None = None) -> DataFrame:
    """Publish all days, then ``day`` (by default the latest) once more, and sum the tables up."""
    database = catalog.open_database(spark, database)
    sinks.overwrite_table(consolidated_silver(spark, root), f"{database}.{SILVER}", ["fecha"])
    publish(spark, database)
    day = day or read_table(spark, f"{database}.{SILVER}").agg(F.max("fecha")).first()[0]
    if day is not None:
        publish(spark, database, day)
    return published(spark, database)


# -- Retention ------------------------------------------------------------------

#: Layer, day column and days of retention of each table.
RETENTION = {"bronze_pos": ("bronze", "dia", 365), "bronze_web": ("bronze", "dia", 365), "bronze_app": ("bronze", "dia", 365),
             SILVER: ("silver", "fecha", 365), "gold_top_productos": ("gold", "fecha", 1095)}


def fill_layers(spark: SparkSession, root: str, database: str) -> None:
    """Fill Bronze of all channels, Silver and a Gold table, each partitioned by day."""
    bronze = {"bronze_pos": (landed_pos(spark, root), "leido_en"), "bronze_web": (read_raw(spark, root, "pedidos_web"), "updated_at"),
              "bronze_app": (parsed_events(spark, root), "received_at")}
    for name, (rows, arrival) in bronze.items():
        sinks.overwrite_table(rows.withColumn("dia", business_day(F.col(arrival))), f"{database}.{name}", ["dia"])
    sinks.overwrite_table(consolidated_silver(spark, root), f"{database}.{SILVER}", ["fecha"])
    top = reports.daily_top_products(read_table(spark, f"{database}.{SILVER}"))
    sinks.overwrite_table(top, f"{database}.gold_top_productos", ["fecha"])


def purge(spark: SparkSession, database: str, as_of: date) -> DataFrame:
    """Drop the expired days of every table of :data:`RETENTION`, files included.

    Returns rows deleted, rows left and the earliest day left of each table.
    """
    report = []
    for name, (layer, day, keep) in RETENTION.items():
        table = f"{database}.{name}"
        days = dict(map(tuple, read_table(spark, table).groupBy(day).count().collect()))
        expired = [d for d in days if d is not None and (as_of - d).days >= keep]
        catalog.drop_partitions(spark, table, [day], [(d,) for d in expired])
        gone = sum(days.pop(d) for d in expired)
        report.append((layer, name, gone, sum(days.values()), min((d for d in days if d is not None), default=None)))
    return spark.createDataFrame(report, "capa string, tabla string, filas_borradas long, filas_quedan long, primer_dia date")


def purge_expired_layers(spark: SparkSession, root: str, as_of: date | None = None, database: str | None = None) -> DataFrame:
    """Fill all layers, then delete what is past its retention period on ``as_of`` (by default the latest sale's day)."""
    database = catalog.open_database(spark, database)
    fill_layers(spark, root, database)
    as_of = as_of or read_table(spark, f"{database}.{SILVER}").agg(F.max("fecha")).first()[0]
    return purge(spark, database, as_of)
