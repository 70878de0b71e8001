"""Erasure of members who ask to be forgotten, from every layer.

Bronze goes too, raw payloads included, so that no rebuild brings them back.
Only the days that name a member are rewritten, straight from their own files.
Tables without days need a copy for that, which holds no more than the rows
that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailake.functions import business_day
from retailake.operators import channels, consolidate, customers
from retailake.plans.omnichannel import (CONSOLIDATED_SILVER_CTE, landed_pos, members as member_dimension, parsed_events,
                                         products, stores)
from retailake.session import run_folder
from retailake.sources import catalog, sinks
from retailake.sources.tables import read_raw, read_table

#: Layer, member column and partition column of each table that names members.
MEMBER_TABLES = {"bronze_miembros": ("bronze", "cliente_id", None), "bronze_web": ("bronze", "customer_id", "dia"),
                 "bronze_app": ("bronze", "user_id", "dia"), "silver_ventas": ("silver", "cliente_id", "fecha"),
                 "silver_rechazadas": ("silver", "cliente_id", None), "gold_rfm": ("gold", "cliente_id", None)}


def fill_member_tables(spark: SparkSession, root: str, database: str) -> None:
    """Fill all tables of :data:`MEMBER_TABLES` from the raw inputs."""
    def save(name: str, rows: DataFrame, arrival: str | None = None) -> None:
        day = MEMBER_TABLES[name][2]
        rows = rows if arrival is None else rows.withColumn(day, business_day(F.col(arrival)))
        sinks.overwrite_table(rows, f"{database}.{name}", [day] if day else [])

    save("bronze_miembros", read_raw(spark, root, "miembros"))
    save("bronze_web", read_raw(spark, root, "pedidos_web"), "updated_at")
    save("bronze_app", parsed_events(spark, root), "received_at")
    # Web orders and parsed events come from the Bronze tables, so payloads are parsed once.
    web, app = (read_table(spark, f"{database}.{name}").drop("dia") for name in ("bronze_web", "bronze_app"))
    valid, rejected = consolidate.split_valid(channels.unify_channels(landed_pos(spark, root), web, app))
    save("silver_ventas", consolidate.consolidate(valid, products(spark, root), stores(spark, root), member_dimension(spark, root)))
    save("silver_rechazadas", rejected)
    silver = read_table(spark, f"{database}.silver_ventas")
    # Without sales there is nobody to score, whatever the day.
    as_of = silver.agg(F.coalesce(F.max("fecha"), F.current_date())).first()[0]
    save("gold_rfm", customers.rfm(silver, as_of))


def split_by_member(rows: DataFrame, column: str, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``column`` is one of ``members``, all other rows).

    Rows without a member take no part in the joins, where they would all meet in one task.
    """
    named, ids = rows.where(F.col(column).isNotNull()), members.select(F.col("cliente_id").alias(column))
    others = named.join(ids, column, "left_anti").unionByName(rows.where(F.col(column).isNull()))
    return named.join(ids, column, "left_semi").select(*rows.columns), others.select(*rows.columns)


def split_events(events: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`split_by_member` for parsed app events.

    A payload that can't be parsed names a member if it has the id between double quotes.
    """
    pieces = F.split("payload", '"')
    quoted = F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 2, F.lit(0)))
    broken = (events.where("corrupto").select("offset", F.explode(quoted).alias("cliente_id"))
              .join(members, "cliente_id", "left_semi").select("offset").distinct())
    named, others = split_by_member(events, "user_id", members)
    return (named.unionByName(events.join(broken, "offset", "left_semi")),
            others.join(broken, "offset", "left_anti").select(*events.columns))


def erase(spark: SparkSession, database: str, members: DataFrame) -> DataFrame:
    """Delete every row that names one of ``members`` (cliente_id); rows deleted and left per table."""
    report = []
    for name, (layer, column, day) in MEMBER_TABLES.items():
        table = f"{database}.{name}"
        rows = read_table(spark, table)
        split = split_events if name == "bronze_app" else lambda r, m, c=column: split_by_member(r, c, m)
        by = [day] if day else []
        held, deleted = ({tuple(r)[:-1]: r["count"] for r in part.groupBy(*by).count().collect() if r["count"]}
                         for part in (rows, split(rows, members)[0]))
        if deleted and by:
            kept = split(rows.where(catalog.in_partitions(deleted, by)), members)[1]
            catalog.rewrite_partitions(kept, table, by, [key for key, n in deleted.items() if n == held[key]])
        elif deleted:
            sinks.overwrite_table(sinks.materialize(spark, split(rows, members)[1], run_folder(spark, f"quedan_{name}")), table)
        report.append((layer, name, sum(deleted.values()), sum(held.values()) - sum(deleted.values())))
    return spark.createDataFrame(report, "capa string, tabla string, filas_borradas long, filas_quedan long")


def erase_members(spark: SparkSession, root: str, ids: list[str] | None = None, database: str | None = None) -> DataFrame:
    """Fill all tables that name members, then erase ``ids`` (by default every member whose id ends in 7)."""
    database = catalog.open_database(spark, database)
    fill_member_tables(spark, root, database)
    if ids is None:
        members = read_raw(spark, root, "miembros").select("cliente_id").where(F.col("cliente_id").endswith("7")).distinct()
    else:
        members = spark.createDataFrame([(i,) for i in ids], "cliente_id string")
    return erase(spark, database, members)


ERASE_MEMBERS_SQL = "WITH " + CONSOLIDATED_SILVER_CTE + """,
ids AS (SELECT DISTINCT cliente_id AS id FROM miembros WHERE cliente_id LIKE '%7'),
named AS (
  SELECT 'bronze' AS capa, 'bronze_miembros' AS tabla, cliente_id IN (FROM ids) AS borrar FROM miembros
  UNION ALL SELECT 'bronze', 'bronze_web', customer_id IN (FROM ids) FROM pedidos_web
  UNION ALL SELECT 'bronze', 'bronze_app', CASE WHEN corrupto THEN EXISTS (SELECT 1 FROM ids WHERE contains(payload, '"' || id || '"'))
                                                ELSE user_id IN (FROM ids) END FROM app_typed
  UNION ALL SELECT 'silver', 'silver_ventas', cliente_id IN (FROM ids) FROM silver
  UNION ALL SELECT 'silver', 'silver_rechazadas', cliente_id IN (FROM ids) FROM checked WHERE len(motivos) > 0
  UNION ALL SELECT 'gold', 'gold_rfm', cliente_id IN (FROM ids)
  FROM (SELECT DISTINCT cliente_id FROM silver WHERE estado = 'completado' AND cliente_id IS NOT NULL))
SELECT capa, tabla, count(*) FILTER (WHERE borrar) AS filas_borradas, count(*) FILTER (WHERE borrar IS NOT TRUE) AS filas_quedan
FROM named GROUP BY ALL"""
