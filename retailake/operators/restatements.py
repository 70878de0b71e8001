"""Sales as each day's report knew them, beside the final figures.

The report on a business day is made early the next day, from the raw rows that
had arrived by then.  Rows are matched with the report of their own day, so one
pass gives the published state of all days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailake.functions import business_day
from retailake.operators import channels
from retailake.operators.quality import validate_sales
from retailake.sources.app_events import first_delivery
from retailake.sources.pos import parsed_time

#: The report is made at 01:00 local time (UTC-3) on the next day.
REPORT_HOUR_UTC = 4


def report_time(day: Column) -> Column:
    """Instant at which the report on a business day is made."""
    return F.timestamp_seconds((F.unix_date(day) + 1) * 86_400 + REPORT_HOUR_UTC * 3600)


def known_versions(rows: DataFrame, keys: list[str], time: str, arrival: str) -> DataFrame:
    """Versions that had arrived when a day of their sale was reported, with that day as ``dia``.

    If versions of one sale name several days, the report of each of them saw
    the sale; all its versions are then offered to each report.
    """
    own = business_day(F.col(time))
    several = rows.groupBy(*keys).agg(F.collect_set(own).alias("_dias")).where(F.size("_dias") > 1)
    return (rows.join(several, keys, "left").withColumn("dia", F.explode(F.coalesce("_dias", F.array(own)))).drop("_dias")
            .where(F.col(arrival) < report_time(F.col("dia"))).select(*rows.columns, "dia"))


def published_sales(landed: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Unified sales of each day as its report knew them."""
    lines = landed.where(F.col("leido_en") < report_time(business_day(parsed_time(landed))))
    # A sale seen by the reports of two days counts for both: the day becomes part of its key.
    versions = known_versions(orders, ["order_id", "product_id"], "created_at", "updated_at")
    web = (channels.latest_web_lines(versions.withColumn("order_id", F.concat_ws(" ", "order_id", "dia")))
           .where(business_day(F.col("created_at")) == F.col("dia")).drop("dia"))
    purchases = events.where(~F.col("corrupto") & (F.col("event_type") == "purchase") & F.col("event_id").isNotNull())
    deliveries = known_versions(purchases, ["event_id"], "event_time", "received_at")
    app = (first_delivery(deliveries.withColumn("event_id", F.concat_ws(" ", "event_id", "dia")))
           .where(business_day(F.col("event_time")) == F.col("dia")).drop("dia"))
    return channels.unify_channels(lines, web, app)


def restatements(published: DataFrame, final: DataFrame) -> DataFrame:
    """Completed sales per day and channel in both states, and their difference."""
    def state(sales: DataFrame, is_final: bool) -> DataFrame:
        return validate_sales(sales).where(F.col("estado") == "completado").select(
            business_day(F.col("fecha_hora")).alias("fecha"), "canal", "monto_total", F.lit(is_final).alias("final"))

    def total(is_final: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("final") == is_final, F.col("monto_total"))), F.lit(0))
    return (state(published, False).unionByName(state(final, True)).groupBy("fecha", "canal")
            .agg(F.count_if(~F.col("final")).alias("filas_publicadas"), F.count_if("final").alias("filas_finales"),
                 total(False).alias("publicadas"), total(True).alias("finales"))
            .select("fecha", "canal", "filas_publicadas", "filas_finales", F.col("publicadas").cast("double").alias("ventas_publicadas"),
                    F.col("finales").cast("double").alias("ventas_finales"),
                    (F.col("finales") - F.col("publicadas")).cast("double").alias("diferencia")))
