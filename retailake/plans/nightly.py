"""Nightly run over a new upload of store sales.

Each run adds one named upload to the Bronze table, cleans it into Silver and
brings the four Gold tables up to date.  Runs share nothing but the tables'
names.  The ledger of uploads is written last: a run that stops is repeated
and replaces what it wrote, and an upload that is in the ledger is left alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailake.functions import strict_date
from retailake.operators import bronze, silver, summary
from retailake.plans.basic import DEFAULT_AT
from retailake.sources import catalog, sinks
from retailake.sources.tables import read_raw, read_table

BRONZE, SILVER = "bronze_ventas", "silver_ventas_consolidadas"
GOLD = {"gold_dashboard_ejecutivo": summary.executive_dashboard, "gold_top_productos": summary.product_ranking,
        "gold_analisis_tiendas": summary.store_analysis, "gold_producto_tienda": summary.store_product_matrix}
#: Additive summary of all sales up to each run, and the ledger of finished uploads.
SUMMARY, UPLOADS = "resumen_ventas", "cargas_ventas"


def _finished(spark: SparkSession, database: str) -> dict[str, int]:
    """Uploads in the ledger with the numbers of their runs; one small row per night."""
    if not spark.catalog.tableExists(f"{database}.{UPLOADS}"):
        return {}
    return {r.carga: r.corrida for r in read_table(spark, f"{database}.{UPLOADS}").select("carga", "corrida").collect()}


def nightly_run(rows: DataFrame, upload: str, database: str, at: datetime = DEFAULT_AT) -> None:
    """Carry the raw ``rows`` of one upload through all layers; once per upload name."""
    spark = rows.sparkSession
    finished = _finished(spark, database)
    if upload in finished:
        return
    last, run = max(finished.values(), default=0), max(finished.values(), default=0) + 1
    names = {name: f"{database}.{name}" for name in (BRONZE, SILVER, SUMMARY, UPLOADS, *GOLD)}
    own = F.col("carga") == upload

    catalog.write_partition(bronze.stamp_ingest(rows, at), names[BRONZE], "carga", upload)
    clean = silver.clean_sales(read_table(spark, names[BRONZE]).where(own), at)
    catalog.write_partition(clean, names[SILVER], "carga", upload)

    total = summary.summarize(read_table(spark, names[SILVER]).where(own))
    if last:
        total = summary.merge(total, read_table(spark, names[SUMMARY]).where(F.col("corrida") == last))
    catalog.write_partition(total, names[SUMMARY], "corrida", run)
    total = read_table(spark, names[SUMMARY]).where(F.col("corrida") == run)
    for name, report in GOLD.items():
        sinks.overwrite_table(report(total), names[name])
    entry = spark.range(1, numPartitions=1).select(F.lit(upload).alias("carga"), F.lit(run).alias("corrida"),
                                                   F.lit(at).cast("timestamp").alias("terminada"))
    entry.write.mode("append").saveAsTable(names[UPLOADS])
    catalog.drop_partitions(spark, names[SUMMARY], ["corrida"], [(last,)])


def by_year(day: str = "fecha") -> Column:
    """Upload name of a raw sale: its year, or that it has no valid day."""
    return F.concat(F.lit("ventas-"), F.coalesce(F.year(strict_date(day)).cast("string"), F.lit("sin-fecha")))


def nightly_upload_run(spark: SparkSession, root: str, upload: Column | None = None, order: Sequence[str] | None = None,
                       database: str | None = None) -> DataFrame:
    """Store analysis after a nightly run for each upload of the raw sales.

    ``upload`` names the upload of each row (by default one per year) and
    ``order`` their order.
    """
    database = catalog.open_database(spark, database)
    raw = read_raw(spark, root, "ventas_raw")
    name = by_year() if upload is None else upload
    if order is None:
        order = sorted(r[0] for r in raw.select(name).distinct().collect()) or ["ventas-vacias"]
    for each in order:
        nightly_run(raw.where(name == each), each, database)
    return read_table(spark, f"{database}.gold_analisis_tiendas")
