"""Product validity periods against states of the change log, and stock transfers."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from retailake.operators import inventory, validity
from retailake.plans import history
from retailake.plans import inventory as stock_jobs
from retailake.plans.omnichannel import products
from retailake.sources.tables import read_raw

from tests.helpers import duck, rows_of, sql_rows

COLUMNS = ["producto_id", *history.ATTRIBUTES]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_give_the_state_at_any_instant(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    table = history.product_dimension_history(spark, root).checkpoint()
    assert rows_of(table.where("valido_hasta IS NULL").select(*COLUMNS)) == rows_of(products(spark, root).select(*COLUMNS))
    changes = read_raw(spark, root, "productos")
    for at in (datetime(2023, 9, 5, tzinfo=timezone.utc), datetime(2024, 8, 1, 7, tzinfo=timezone.utc)):
        held = table.where((F.col("valido_desde") <= F.lit(at)) & F.coalesce(F.col("valido_hasta") > F.lit(at), F.lit(True)))
        known = history.history.as_of_timestamp(changes, ["producto_id"], at)
        assert rows_of(held.select("producto_id", "precio_lista", "marca")) == rows_of(known.select("producto_id", "precio_lista", "marca"))
    once = history.product_dimension_history(spark, root, [datetime(2030, 1, 1, tzinfo=timezone.utc)])
    assert rows_of(once) == rows_of(table)


def test_periods_by_hand(spark):
    def at(day):
        return datetime(2024, 5, 1) + timedelta(days=day)
    ddl = "k string, desde timestamp, version long, borrado boolean, v int"
    log = [("a", at(0), 1, False, 5), ("a", at(0), 1, False, 5), ("a", at(1), 2, False, 5), ("a", at(2), 3, False, None),
           ("a", at(3), 4, True, None), ("a", at(5), 6, False, 7), ("a", at(5), 7, False, 8), ("a", at(6), 5, False, 9), ("b", at(4), 1, False, 1)]
    expected = sorted([("a", at(0), at(2), 5), ("a", at(2), at(3), None), ("a", at(5), None, 8), ("b", at(4), None, 1)], key=str)
    for cut in (at(9), at(0), at(3), at(5)):
        table = validity.periods(spark.createDataFrame([c for c in log if c[1] <= cut], ddl), "k", ["v"])
        table = validity.extend(table, spark.createDataFrame([c for c in log if c[1] > cut], ddl), "k", ["v"])
        rows = table.where("not borrado").select("k", "valido_desde", "valido_hasta", "v").collect()
        assert sorted(map(tuple, rows), key=str) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transfers_match_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert rows_of(stock_jobs.stock_transfers(spark, root)) == sql_rows(duck(root), stock_jobs.STOCK_TRANSFERS_SQL)


def test_transfers_by_hand(spark):
    stock = spark.createDataFrame([("A", "p", 19), ("B", "p", 14), ("C", "p", 3), ("D", "p", 5), ("E", "p", 10), ("F", "p", 0), ("G", "p", 99)],
                                  "tienda_id string, producto_id string, stock_actual int")
    limits = spark.createDataFrame([("p", 10), ("q", None)], "producto_id string, stock_minimo int")
    stores = spark.createDataFrame([(s, "Sur") for s in "ABCDE"] + [("F", "Norte"), ("G", None)], "tienda_id string, region string")
    moved = {tuple(r)[2:] for r in inventory.stock_transfers(stock, limits, stores).collect()}
    # A can spare 9 and B 4; C lacks 7 and D 5.
    assert moved == {("A", "C", 7), ("A", "D", 2), ("B", "D", 3)}
