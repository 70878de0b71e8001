"""Published Gold tables and removal of expired data, on sales made up for the tests."""

import os
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from retailake.plans import history, publish
from retailake.sources import catalog

from tests.helpers import at, made_up_raw


def order(name, when, product="p", status="completado", customer="c"):
    return name, product, when, when, 2, Decimal(10), None, customer, status


def files(spark, table, day):
    return {f for f in spark.table(table).inputFiles() if f"fecha={day}" in f}


def test_a_run_for_one_day_leaves_the_others_alone(spark, scratch):
    made_up_raw(spark, scratch, [order("A", at(1)), order("B", at(2)), order("C", at(2), status="cancelado"), order("D", at(3))])
    database = catalog.open_database(spark)
    rows = {(r.tabla, r.fecha and r.fecha.day): (r.filas, r.total) for r in publish.publish_gold_tables(spark, scratch, database=database).collect()}
    assert rows == {("top_productos_diarios", 1): (1, 20.0), ("top_productos_diarios", 2): (1, 20.0), ("top_productos_diarios", 3): (1, 20.0),
                    ("ventas_diarias", 1): (1, 20.0), ("ventas_diarias", 2): (1, 40.0), ("ventas_diarias", 3): (1, 20.0),
                    ("kpis_ventas_diarias", 1): (1, 20.0), ("kpis_ventas_diarias", 2): (1, 40.0), ("kpis_ventas_diarias", 3): (1, 20.0),
                    ("rfm_scores", None): (1, 60.0), ("recomendaciones_producto", None): (0, None)}
    tables = [f"{database}.{name}" for name in publish.DAILY]
    before = {(t, d): files(spark, t, f"2024-03-0{d}") for t in tables for d in (1, 2, 3)}
    publish.publish(spark, database, date(2024, 3, 2))
    for (table, day), old in before.items():
        assert old and (files(spark, table, f"2024-03-0{day}") == old) == (day != 2)

    # A day that lost its sales disappears; growth still finds the day a year earlier.
    made_up_raw(spark, scratch, [order("A", at(1)), order("Z", at(1) - timedelta(days=365))])
    publish.sinks.overwrite_table(publish.consolidated_silver(spark, scratch), f"{database}.{publish.SILVER}", ["fecha"])
    for day in (1, 3):
        publish.publish(spark, database, date(2024, 3, day))
    growth = {r.fecha.day: r.ventas_anterior for r in spark.table(f"{database}.ventas_diarias").collect()}
    assert growth == {1: 20.0, 2: None}


def test_purge_leaves_no_expired_file(spark, scratch):
    old, older = at(1) - timedelta(days=365), at(1) - timedelta(days=1095)
    made_up_raw(spark, scratch, [order("A", at(1)), order("B", old + timedelta(days=1)), order("C", old), order("D", older)],
                [(1, old, "broken"), (2, at(5), "{}")])
    database = catalog.open_database(spark)
    publish.fill_layers(spark, scratch, database)
    left = date(2023, 3, 3)
    expected = {"bronze_pos": (0, 0, None), "bronze_web": (2, 2, left), "bronze_app": (1, 1, date(2024, 3, 5)),
                "silver_ventas": (2, 2, left), "gold_top_productos": (1, 3, date(2023, 3, 2))}
    first = publish.purge(spark, database, date(2024, 3, 1)).collect()
    assert {r.tabla: tuple(r)[2:] for r in first} == expected
    assert all(r.filas_borradas == 0 for r in publish.purge(spark, database, date(2024, 3, 1)).collect())
    folder = spark.sql(f"DESCRIBE DATABASE {database}").where("info_name = 'Location'").first().info_value.removeprefix("file:")
    kept = [path for path, _, names in os.walk(folder) if any(n.endswith(".parquet") for n in names)]
    assert kept and not [p for p in kept if "2021-" in p or ("gold" not in p and "=2023-03-02" in p)]


def test_retention_drops_expired_days(spark, scratch):
    made_up_raw(spark, scratch, [order("A", at(1)), order("B", at(1) - timedelta(days=400))])
    database = catalog.open_database(spark)
    tiers = history.apply_retention(spark, scratch, date(2024, 3, 1), database=database).collect()
    assert sorted(r.nivel for r in tiers) == ["caliente", "vencido"]
    assert [f.split("fecha=")[1][:10] for f in spark.table(f"{database}.silver_ventas").inputFiles()] == ["2024-03-01"]
