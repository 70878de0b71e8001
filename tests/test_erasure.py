"""Erasure of members against SQL, and file by file on rows made up for the test."""

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from retailake.operators import channels
from retailake.plans import erasure
from retailake.plans.omnichannel import landed_pos
from retailake.session import settings
from retailake.sources import app_events, catalog, sinks

from tests.helpers import at, duck, made_up_raw, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert rows_of(erasure.erase_members(spark, root)) == sql_rows(duck(root), erasure.ERASE_MEMBERS_SQL)


def test_no_file_names_an_erased_member(spark, scratch):
    def order(name, customer, quantity=1):
        return name, "p", at(1), at(2), quantity, Decimal(10), None, customer, "completado"
    event = '{"event_id": "%s", "event_type": "purchase", "timestamp": "2024-03-01T10:00:00Z", "product_id": "p", "quantity": 1, "price": 5, "user_id": "%s"'
    # Events 3 and 4 are cut short; the id in 4 only begins like the member's.
    made_up_raw(spark, scratch, [order("A", "gone"), order("B", "stays"), order("C", None), order("D", "gone", 0)],
                [(1, at(2), event % ("a", "gone") + "}"), (2, at(3), event % ("b", "stays") + "}"), (3, at(3), event % ("c", "gone")),
                 (4, at(3), event % ("d", "gone2")), (5, at(3), "gone")])
    database = catalog.open_database(spark)
    report = {r.tabla: (r.filas_borradas, r.filas_quedan) for r in erasure.erase_members(spark, scratch, ["gone"], database).collect()}
    assert report == {"bronze_miembros": (0, 0), "bronze_web": (2, 2), "bronze_app": (2, 3), "silver_ventas": (2, 3),
                      "silver_rechazadas": (1, 0), "gold_rfm": (1, 1)}
    members = spark.createDataFrame([("gone",)], "cliente_id string")
    assert all(r.filas_borradas == 0 for r in erasure.erase(spark, database, members).collect())

    def names_member(path):
        return any('"gone"' in str(v) or v == "gone" for row in pq.ParquetFile(path).read().to_pylist()
                   for c, v in row.items() if c in ("cliente_id", "customer_id", "user_id") or (c == "payload" and v != "gone"))
    work = os.path.dirname(scratch)
    made = [os.path.join(path, f) for path, _, files in os.walk(work) for f in files
            if f.endswith(".parquet") and (database in path.replace("-", "_") or "quedan_" in path)]
    assert made and not [f for f in made if names_member(f)]
    rebuilt = channels.unify_channels(landed_pos(spark, scratch), spark.table(f"{database}.bronze_web"), spark.table(f"{database}.bronze_app"))
    assert rebuilt.where("cliente_id = 'gone'").count() == 0 < rebuilt.count()


def test_payloads_are_parsed_once_and_days_rewritten_without_a_copy(spark, data_root, monkeypatch):
    parsed, copied = [], []
    parse, materialize = app_events.parse_events, sinks.materialize
    monkeypatch.setattr(app_events, "parse_events", lambda raw: parsed.append(1) or parse(raw))
    monkeypatch.setattr(sinks, "materialize", lambda session, rows, path: copied.append(rows.columns) or materialize(session, rows, path))
    report = erasure.erase_members(spark, os.path.join(data_root, "sf0.001")).collect()
    assert sum(r.filas_borradas > 0 for r in report) >= 4
    assert len(parsed) == 1
    assert copied and not [c for c in copied if "dia" in c or "fecha" in c]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_rewriting_days_keeps_all_others(spark, mode):
    table = f"{catalog.open_database(spark)}.dias"
    sinks.overwrite_table(spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "n int, dia string"), table, ["dia"])
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        catalog.rewrite_partitions(spark.table(table).where("dia = 'a' and n > 1"), table, ["dia"], [("c",)])
        catalog.replace_partitions(spark.createDataFrame([(5, "d")], "n int, dia string"), table, ["dia"], [("d",)])
    assert sorted(map(tuple, spark.table(table).collect())) == [(2, "a"), (3, "b"), (5, "d")]
