"""Landing jobs neither lose nor repeat rows.  All rows are made up for the tests."""

import os
from datetime import date, datetime

import pytest

from retailake.operators import bronze, inventory
from retailake.sources import pos, sinks, web
from retailake.streaming import alerts

AT = datetime(2024, 3, 1, 12)


def test_two_batches_of_one_instant_both_stay(spark, scratch):
    for name in "ab":
        spark.createDataFrame([(name,)], "id string").write.parquet(f"{scratch}/{name}")
    for name in "aab":
        bronze.land_bronze(spark.read.parquet(f"{scratch}/{name}"), f"{scratch}/bronze", AT)
    got = bronze.read_bronze_batch(spark, f"{scratch}/bronze", AT)
    assert sorted(r["id"] for r in got.collect()) == ["a", "b"]


def test_batches_without_files_go_by_name(spark, scratch):
    for name, value in [("one", "a"), ("two", "b"), ("one", "c")]:
        bronze.land_bronze(spark.createDataFrame([(value,)], "id string"), scratch, AT, batch=name)
    assert sorted(r["id"] for r in bronze.read_bronze_batch(spark, scratch, AT).collect()) == ["b", "c"]
    with pytest.raises(ValueError):
        bronze.land_bronze(spark.createDataFrame([("a",)], "id string"), scratch, AT)


def test_whole_reorder_points_are_not_rounded_up(spark):
    cover = spark.createDataFrame([("t", "p", 1, 116 / 28)], "tienda_id string, producto_id string, stock_actual int, demanda_diaria double")
    assert inventory.replenishment(cover, 4, 3, 0).first()["punto_reorden"] == 29


def test_repeated_pull_that_reaches_further_adds_nothing_twice(spark, scratch):
    days = [datetime(2024, 1, d) for d in range(1, 6)]
    orders = spark.createDataFrame([(f"W{i}", t) for i, t in enumerate(days)], "order_id string, updated_at timestamp")
    cursor = f"{scratch}/cursor"
    # The first run stops before its cursor is saved: only a throw-away one is.
    web.incremental_pull(spark, orders, f"{scratch}/bronze", f"{scratch}/lost", days[2])
    web.incremental_pull(spark, orders, f"{scratch}/bronze", cursor, days[4])
    assert spark.read.parquet(f"{scratch}/bronze").count() == 5
    assert web.read_cursor(spark, cursor) == days[4]


def test_unknown_header_is_kept_as_invalid(spark, scratch):
    folder = scratch.replace("file:", "") + "/2024"
    os.makedirs(folder)
    with open(f"{folder}/odd.csv", "w") as file:
        file.write("shop,when,what,many,price\nT1,2024-03-01 10:00:00,P1,1,5\n")
    with open(f"{folder}/upper.csv", "w") as file:
        file.write("Tienda_ID,Fecha_Venta,cod_producto,cantidad,precio\nT1,2024-03-01 10:00:00,P1,1,5\n")
    log = {r["archivo"].split("/")[-1]: r for r in pos.ingestion_log(pos.read_pos_csv(spark, folder)).collect()}
    assert (log["odd.csv"]["formato"], log["odd.csv"]["lineas"], log["odd.csv"]["lineas_invalidas"]) == ("desconocido", 2, 2)
    assert (log["upper.csv"]["formato"], log["upper.csv"]["lineas"], log["upper.csv"]["lineas_invalidas"]) == ("formato1", 1, 0)


def test_snapshot_keeps_blanks(spark, scratch):
    df = spark.createDataFrame([("T1 ", " P")], "tienda_id string, producto_id string")
    sinks.export_snapshot(df, f"{scratch}/foto", date(2024, 3, 1))
    back = spark.read.option("header", "true").csv(f"{scratch}/foto").first()
    assert (back["tienda_id"], back["producto_id"]) == ("T1 ", " P")


def test_whole_days_of_cover_are_whole(spark):
    stock = spark.createDataFrame([("T1", "P1", 7)], "tienda_id string, producto_id string, stock_actual int")
    sales = spark.createDataFrame([("T1", "P1", date(2024, 3, 1), 28)],
                                  "tienda_id string, producto_id string, fecha date, cantidad int")
    row = inventory.days_of_stock(stock, sales, date(2024, 3, 1)).first()
    assert row["dias_stock"] == 7.0 and row["alerta"] is False


def test_late_stock_reading_still_alerts(spark):
    readings = spark.createDataFrame([("T1", "P1", date(2024, 3, 20), 1), ("T1", "P1", date(2024, 3, 1), 2)],
                                     "tienda_id string, producto_id string, fecha date, stock int")
    products = spark.createDataFrame([("P1", 5)], "producto_id string, stock_minimo int")
    assert alerts.low_stock_alerts(readings, products).count() == 2
