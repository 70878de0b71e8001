"""Live sales dashboards over a stream of consolidated Silver rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _flat_window(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", F.col("window.start")).withColumn(
        "window_end", F.col("window.end")).drop("window")


def realtime_sales(stream: DataFrame, size: str = "1 minute", delay: str = "2 minutes") -> DataFrame:
    """Per tumbling window and channel: revenue, transactions, mean ticket and
    exact distinct customers.  Rows older than the watermark are dropped;
    in append mode each window is emitted once, after it closes.

    Exact distinct counting is not supported on streams; the size of the
    set of customers is exact and bounded by one window's customers.
    """
    agg = (stream.withWatermark("fecha_hora", delay)
           .groupBy(F.window("fecha_hora", size), "canal")
           .agg(F.sum("monto_total").alias("_v"), F.count("monto_total").alias("_n"),
                F.count("transaction_id").alias("num_transacciones"),
                F.size(F.collect_set("cliente_id")).cast("long").alias("clientes_unicos")))
    return _flat_window(agg).select(
        "window_start", "window_end", "canal", F.col("_v").cast("double").alias("ventas_totales"),
        "num_transacciones", F.try_divide(F.col("_v").cast("double"), F.col("_n")).alias("ticket_promedio"),
        "clientes_unicos")


def late_rows(rows: DataFrame, size: str = "1 minute", delay: str = "2 minutes") -> DataFrame:
    """What :func:`realtime_sales` drops if it fires every minute, from landed rows.

    ``rows`` has ``received_at`` and ``fecha_hora``.  A row is dropped if its
    window ended by the watermark: the greatest event time of all earlier
    triggers less ``delay``.  Returns one row per minute with arrivals: lote
    (minutes since 1970), filas_entrada, filas_descartadas and marca_de_agua,
    which is NULL in the first trigger.
    """
    minute = F.floor(F.unix_seconds("received_at") / 60)
    keyed = rows.select(minute.alias("lote"), F.floor(minute / 1440).alias("_dia"), "fecha_hora",
                        F.window("fecha_hora", size)["end"].alias("_fin"))
    counts = keyed.groupBy("_dia", "lote", "_fin").agg(F.count(F.lit(1)).alias("_n"), F.max("fecha_hora").alias("_max"))
    triggers = counts.groupBy("_dia", "lote").agg(F.max("_max").alias("_max"))
    # Maxima run within each day; those of earlier days come from one row a day.
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = (triggers.groupBy("_dia").agg(F.max("_max").alias("_max"))
            .select("_dia", F.max("_max").over(before.orderBy("_dia")).alias("_antes")))
    today = F.max("_max").over(before.partitionBy("_dia").orderBy("lote"))
    marks = (triggers.withColumn("_hoy", today).join(days, "_dia")
             .select("lote", (F.greatest("_hoy", "_antes") - F.expr(f"interval {delay}")).alias("_marca")))
    late = F.when(F.col("_fin") <= F.col("_marca"), F.col("_n")).otherwise(0)
    return (counts.join(marks, "lote").groupBy("lote", "_marca")
            .agg(F.sum("_n").alias("filas_entrada"), F.sum(late).alias("filas_descartadas"))
            .select("lote", "filas_entrada", "filas_descartadas",
                    F.date_format("_marca", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("marca_de_agua")))


def realtime_customers_approx(stream: DataFrame, size: str = "1 minute", delay: str = "2 minutes",
                              rsd: float = 0.01) -> DataFrame:
    """As :func:`realtime_sales`, with an estimate of distinct customers of relative error ``rsd``.

    The state of a window is a sketch that grows with its customers up to a
    fixed size, so many windows with few customers each take little memory.
    """
    size_log2 = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    agg = (stream.withWatermark("fecha_hora", delay)
           .groupBy(F.window("fecha_hora", size), "canal")
           .agg(F.count("transaction_id").alias("num_transacciones"),
                F.hll_sketch_estimate(F.hll_sketch_agg("cliente_id", size_log2)).alias("clientes_aprox")))
    return _flat_window(agg).select("window_start", "window_end", "canal", "num_transacciones",
                                    "clientes_aprox")


def running_day_sales(stream: DataFrame) -> DataFrame:
    """Running totals per business day and channel (update mode).

    No watermark: a late row still updates its own day; state is one row per
    day and channel.
    """
    return (stream.groupBy("fecha", "canal")
            .agg(F.sum("monto_total").cast("double").alias("ventas_totales"),
                 F.count(F.lit(1)).alias("num_transacciones")))


def trailing_activity(events: DataFrame, size: str = "5 minutes", slide: str = "10 seconds",
                      delay: str | None = None) -> DataFrame:
    """Events and distinct users per sliding window and event type.

    Redelivered events count once: events are deduplicated on their id
    before windowing, so each id is kept once in state (spread across tasks
    by id) rather than once per overlapping window.  Events without an id
    count each.  With ``delay`` the dedupe and the windows are bounded by a
    watermark; without it nothing is dropped as late.
    """
    rows = events.where(~F.col("corrupto") & F.col("event_time").isNotNull())
    if delay:
        rows = rows.withWatermark("event_time", delay)
    with_id = rows.where(F.col("event_id").isNotNull())
    unique = (with_id.dropDuplicatesWithinWatermark(["event_id"]) if delay
              else with_id.dropDuplicates(["event_id"]))
    unique = unique.unionByName(rows.where(F.col("event_id").isNull()))
    agg = (unique.groupBy(F.window("event_time", size, slide), "event_type")
           .agg(F.count(F.lit(1)).alias("eventos"),
                F.size(F.collect_set("user_id")).cast("long").alias("usuarios")))
    return _flat_window(agg).select("window_start", "window_end", "event_type", "eventos",
                                    "usuarios")


def daily_channel_live(stream: DataFrame) -> DataFrame:
    """Daily revenue and rows per channel, updated as rows arrive."""
    return (stream.groupBy("fecha", "canal")
            .agg(F.sum("monto_total").cast("double").alias("ventas_totales"),
                 F.count(F.lit(1)).alias("num_transacciones")))
