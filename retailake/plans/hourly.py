"""Hourly upkeep of consolidated Silver.

Each run takes the raw rows that arrived since the last one and folds them into
the Silver and quarantine tables, so that both equal a rebuild from all rows
arrived so far.  Only the days and channels that the new rows touch are
rewritten.  Runs are recorded last: one that stops midway is repeated as a
whole and gives the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailake.functions import business_day
from retailake.operators import channels, consolidate, quality
from retailake.operators.dimensions import bounded_broadcast
from retailake.plans.omnichannel import CONSOLIDATED_SILVER_CTE, landed_pos, members, parsed_events, products, stores
from retailake.session import run_folder
from retailake.sources import catalog, sinks
from retailake.sources.tables import read_raw
from retailake.sources.web import pull_range

PARTITIONS = ("fecha", "canal")
#: Tables of the job: Silver, rejected rows, the day of each web and app sale, and finished runs.
SILVER, QUARANTINE, DAYS, RUNS = "silver_ventas", "cuarentena", "dias_de_ventas", "corridas"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

OUTPUT_COLUMNS = ("transaction_id", "fecha_hora", "fecha", "canal", "tienda_id", "cliente_id", "producto_id",
                  "cantidad", "monto_unitario", "monto_total", "descuento", "estado", "categoria", "region")


def arrived_sales(landed: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """New raw rows as unified sales with the rules they fail.

    ``clave`` names the sale, also where an app purchase has no id, and of two
    rows of one sale the greater ``orden`` counts, the newer one if equal.  A
    web line that changed always arrives after its earlier versions; an app
    event delivered again has a greater offset and doesn't count.
    """
    app = channels.app_sales(events, keep=["offset"]).withColumn("orden", -F.col("offset")).drop("offset")
    rows = (channels.pos_sales(landed).unionByName(channels.web_sales(orders))
            .withColumn("orden", F.lit(0).cast("long")).unionByName(app))
    return (quality.check(rows, quality.sales_rules())
            .withColumn("clave", F.coalesce("transaction_id", F.concat(F.lit("offset "), -F.col("orden"))))
            .withColumn("fecha", business_day(F.col("fecha_hora"))))


def last_run(spark: SparkSession, database: str) -> datetime | None:
    """Instant up to which arrivals are processed, or None before the first run."""
    if not spark.catalog.tableExists(f"{database}.{RUNS}"):
        return None
    micros = spark.table(f"{database}.{RUNS}").agg(F.max(F.unix_micros("hasta"))).first()[0]
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def _merge(new: DataFrame, old: DataFrame) -> DataFrame:
    """``old`` rows with the new rows that count in place of theirs."""
    names = bounded_broadcast(new.select("clave"))
    known = old.join(names, "clave", "left_semi").groupBy("clave").agg(F.max("orden").alias("antes"))
    counted = (new.join(known, "clave", "left").where(F.coalesce(F.col("orden") >= F.col("antes"), F.lit(True)))
               .drop("antes"))
    return old.join(bounded_broadcast(counted.select("clave")), "clave", "left_anti").unionByName(counted)


def hourly_run(spark: SparkSession, root: str, upto: datetime, database: str) -> None:
    """Fold the rows that arrived after the last run, up to ``upto``, into the tables."""
    after = last_run(spark, database)
    if after is not None and after >= upto:
        return
    work = run_folder(spark, "hora")
    sales = arrived_sales(pull_range(landed_pos(spark, root), after, upto, "leido_en"),
                          pull_range(read_raw(spark, root, "pedidos_web"), after, upto),
                          pull_range(parsed_events(spark, root), after, upto, "received_at"))
    enriched = (sales.transform(lambda d: consolidate.enrich_product(d, products(spark, root)))
                .transform(lambda d: consolidate.enrich_store(d, stores(spark, root)))
                .transform(lambda d: consolidate.enrich_customer(d, members(spark, root)))
                .select(*consolidate.SILVER_COLUMNS, "motivos", "clave", "orden"))
    new = sinks.materialize(spark, enriched, f"{work}/llegadas")

    # A web or app sale may have moved to another day: find where it was.
    days, name = f"{database}.{DAYS}", F.xxhash64("clave").alias("venta")
    moving = new.where(F.col("canal") != "POS").select(name, *PARTITIONS)
    touched = catalog.partition_keys(new, PARTITIONS)
    if after is not None:
        before = spark.table(days).join(bounded_broadcast(moving.select("venta")), "venta", "left_semi")
        touched |= catalog.partition_keys(before, PARTITIONS)
    catalog.replace_partitions(moving.withColumn("corrida", F.lit(upto.isoformat())), days, ["corrida"], [])

    merged, tables = new, [f"{database}.{SILVER}", f"{database}.{QUARANTINE}"]
    if after is not None:
        old = spark.table(tables[0]).unionByName(spark.table(tables[1])).where(catalog.in_partitions(touched, PARTITIONS))
        merged = sinks.materialize(spark, _merge(new, old), f"{work}/dias")
    for table, rows in zip(tables, (F.size("motivos") == 0, F.size("motivos") > 0)):
        if after is None:
            sinks.overwrite_table(merged.where(rows), table, PARTITIONS)
        else:
            catalog.replace_partitions(merged.where(rows), table, PARTITIONS, touched)
    run = spark.range(1).select(F.lit(upto).cast("timestamp").alias("hasta"))
    run.write.mode("append").saveAsTable(f"{database}.{RUNS}")


def newest_arrival(spark: SparkSession, root: str) -> datetime:
    """The latest arrival of a raw row in any channel."""
    arrivals = (landed_pos(spark, root).select(F.col("leido_en").alias("t"))
                .union(read_raw(spark, root, "pedidos_web").select("updated_at"))
                .union(read_raw(spark, root, "eventos_app").select("received_at")))
    return _EPOCH + timedelta(microseconds=arrivals.agg(F.max(F.unix_micros("t"))).first()[0] or 0)


def hourly_silver_load(spark: SparkSession, root: str, instants: Sequence[datetime] | None = None,
                       database: str | None = None) -> DataFrame:
    """Silver after hourly runs at the given rising ``instants``.

    By default a first run takes the history and two more the last two hours
    of arrivals.  Give a ``database`` to continue its tables.
    """
    if instants is None:
        end = newest_arrival(spark, root)
        instants = [end - timedelta(hours=2), end - timedelta(hours=1), end]
    database = catalog.open_database(spark, database)
    for upto in instants:
        hourly_run(spark, root, upto, database)
    return spark.table(f"{database}.{SILVER}").select(*OUTPUT_COLUMNS)


#: Whatever the instants, the table equals Silver built from all rows (DuckDB).
HOURLY_SILVER_LOAD_SQL = f"WITH {CONSOLIDATED_SILVER_CTE} SELECT {', '.join(OUTPUT_COLUMNS)} FROM silver"
