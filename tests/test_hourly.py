"""Hourly upkeep of Silver against a rebuild from all rows."""

import hashlib
import os
from datetime import timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from retailake.plans import hourly
from retailake.plans.omnichannel import consolidated_silver, unified_sales
from retailake.operators.consolidate import split_valid
from retailake.sources import catalog

from tests.helpers import at, made_up_raw, rows_of


def rebuilt(spark, root):
    return rows_of(consolidated_silver(spark, root).select(*hourly.OUTPUT_COLUMNS))


@pytest.mark.parametrize("folder,schedules", [("sf0.001", [[2, 1, 0]]), ("odd", [[24 * 200, 24 * 30, 0]])])
def test_schedules_equal_a_rebuild(spark, data_root, folder, schedules):
    root = os.path.join(data_root, folder)
    end = hourly.newest_arrival(spark, root)
    expected = rebuilt(spark, root)
    for hours in schedules:
        database = catalog.open_database(spark)
        instants = [end - timedelta(hours=h) for h in hours]
        assert rows_of(hourly.hourly_silver_load(spark, root, instants, database)) == expected
        rejected = spark.table(f"{database}.{hourly.QUARANTINE}")
        assert rejected.count() == split_valid(unified_sales(spark, root))[1].count()


def test_changes_reach_only_their_days(spark, scratch):
    orders = [("A", "p", at(1), at(1), 1, D(10), None, None, "pendiente"), ("A", "p", at(1), at(5), 2, D(10), None, None, "completado"),
              ("B", "p", at(1), at(1), 1, D(10), None, None, "completado"), ("B", "p", at(1), at(6), 0, D(10), None, None, "completado"),
              ("C", "p", at(2), at(2), 1, D(10), None, None, "completado"),
              # The order moves to another day.
              ("D", "p", at(3), at(3), 1, D(10), None, None, "completado"), ("D", "p", at(4), at(6), 1, D(10), None, None, "completado")]
    event = '{"event_id": "e", "timestamp": "2024-03-02T10:00:00Z", "event_type": "purchase", "product_id": "q", "quantity": %d, "price": 5}'
    events = [(1, at(2), event % 1), (2, at(7), event % 9)]
    line = ("t1", "2024-03-02 10:00:00", "p", "1", "5", "f.csv")
    lines = [(*line, at(2)), (*line, at(5)), (*line, at(5))]
    made_up_raw(spark, scratch, orders, events, lines)
    database = catalog.open_database(spark)
    table = f"{database}.{hourly.SILVER}"

    def state(day):
        hourly.hourly_run(spark, scratch, at(day), database)
        found = spark.table(table).select("canal", F.dayofmonth("fecha"), "cantidad", "metadata.order_id", "estado").collect()
        return sorted(map(tuple, found), key=str)

    app, pos, c = ("APP", 2, 1, None, "completado"), ("POS", 2, 1, None, "completado"), ("WEB", 2, 1, "C", "completado")
    assert state(4) == [app, pos, ("WEB", 1, 1, "A", "pendiente"), ("WEB", 1, 1, "B", "completado"), c, ("WEB", 3, 1, "D", "completado")]
    files = {f for f in spark.table(table).inputFiles() if "fecha=2024-03-02/canal=WEB" in f or "canal=APP" in f}
    assert state(5) == [app, pos, pos, ("WEB", 1, 1, "B", "completado"), ("WEB", 1, 2, "A", "completado"), c, ("WEB", 3, 1, "D", "completado")]
    assert files <= set(spark.table(table).inputFiles())
    last = [app, pos, pos, ("WEB", 1, 2, "A", "completado"), c, ("WEB", 4, 1, "D", "completado")]
    assert state(8) == last == state(8)
    assert rows_of(spark.table(table).select(*hourly.OUTPUT_COLUMNS)) == rebuilt(spark, scratch)


def test_a_stopped_run_is_repeated(spark, scratch, monkeypatch):
    made_up_raw(spark, scratch, [(order, "p", at(1), at(day), amount, D(10), None, None, "completado")
                                 for order, day, amount in [("A", 1, 1), ("A", 3, 0), ("B", 1, 0), ("B", 3, 2), ("C", 3, 1)]])
    database = catalog.open_database(spark)
    hourly.hourly_run(spark, scratch, at(2), database)
    replace = catalog.replace_partitions

    def stopping(rows, table, *rest):
        if table.endswith(hourly.QUARANTINE):
            raise RuntimeError("stopped")
        replace(rows, table, *rest)
    monkeypatch.setattr(catalog, "replace_partitions", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        hourly.hourly_run(spark, scratch, at(4), database)
    monkeypatch.undo()
    assert rows_of(hourly.hourly_silver_load(spark, scratch, [at(4)], database)) == rebuilt(spark, scratch)
    assert [r.clave for r in spark.table(f"{database}.{hourly.QUARANTINE}").collect()] == [digest_of("A", "p")]


def digest_of(order, product):
    return hashlib.sha256(f"WEB\u241f{order}\u241f{product}".encode()).hexdigest()
