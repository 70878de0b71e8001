import csv
import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from retailake.operators import quality
from retailake.sources import app_events, media, pos, web


def _write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def test_pos_csv_layout_comes_from_each_files_header(spark, scratch):
    root = scratch.replace("file:", "")
    f1 = "landing/pos/2024/03/01/10/T0001_20240301_1000.csv"
    f2 = "landing/pos/2024/03/01/10/T0009_20240301_1000.csv"
    # Made-up drops: one per layout, with junk values and a blank field.
    rows1 = [["T0001", "2024-03-01 10:00:00", "P1", "2", "100.00"], ["T0001", "ayer", "P2", "dos", ""]]
    rows2 = [["T0009", "01/03/2024 10:05", "P3", "1", "1990"], ["t0009 ", "01/03/2024 10:06", "P4", "3", "N/A"]]
    _write_csv(os.path.join(root, f1), pos.LAYOUTS["formato1"], rows1)
    _write_csv(os.path.join(root, f2), pos.LAYOUTS["formato2"], rows2)
    got = pos.read_pos_csv(spark, root)
    rows = sorted((r["formato"], r["archivo"], r["tienda_id"], r["fecha_venta"], r["cod_producto"],
                   r["cantidad"], r["precio"]) for r in got.collect())
    expected = sorted([("formato1", f1, *r) for r in rows1] + [("formato2", f2, *r) for r in rows2])
    expected = [tuple(None if v == "" else v for v in r) for r in expected]
    assert rows == expected
    assert got.where(F.col("leido_en").isNull()).count() == 0


def test_json_event_files_keep_bad_lines(spark, scratch):
    root = scratch.replace("file:", "")
    os.makedirs(root, exist_ok=True)
    with open(os.path.join(root, "events.json"), "w") as fh:
        fh.write(json.dumps({"event_id": "e1", "event_type": "view", "price": 5}) + "\n")
        fh.write('{"event_id": "e2", "event_ty\n')
    got = {r["event_id"]: r for r in app_events.read_json_events(spark, root).collect()}
    assert got["e1"]["price"] == "5" and got["e1"]["user_id"] is None
    assert got[None]["_corrupt_record"].startswith('{"event_id": "e2"')


def test_incremental_pulls_partition_the_table(spark, scratch):
    ts = [datetime(2024, 1, d) for d in range(1, 11)]
    orders = spark.createDataFrame([(f"W{i}", "P1", t, t) for i, t in enumerate(ts)],
                                   "order_id string, product_id string, created_at timestamp, updated_at timestamp")
    cursor, bronze = scratch + "/cursor", scratch + "/bronze"
    web.save_cursor(spark, cursor, datetime(2023, 12, 31))
    a = web.incremental_pull(spark, orders, bronze, cursor, datetime(2024, 1, 4))
    b = web.incremental_pull(spark, orders, bronze, cursor, datetime(2024, 1, 8))
    again = web.incremental_pull(spark, orders, bronze, cursor, datetime(2024, 1, 8))
    assert sorted(r[0] for r in a.collect()) == ["W0", "W1", "W2", "W3"]
    assert sorted(r[0] for r in b.collect()) == ["W4", "W5", "W6", "W7"]
    assert again.count() == 0
    assert spark.read.parquet(bronze).count() == 8


def test_media_catalogue_counts_copies(spark):
    files = spark.createDataFrame([("a/x.PDF", datetime(2024, 1, 1), 3, b"abc"),
                                   ("a/y.jpg", datetime(2024, 1, 1), 3, b"abc"),
                                   ("a/noext", datetime(2024, 1, 1), 1, b"z")],
                                  "path string, modification_time timestamp, length long, content binary")
    got = {r["path"]: (r["bytes"], r["tipo"], r["copias"]) for r in media.catalog_files(files).collect()}
    assert got == {"a/x.PDF": (3, "pdf", 2), "a/y.jpg": (3, "jpg", 2), "a/noext": (1, None, 1)}


def test_filter_and_deduplicate(spark):
    df = spark.createDataFrame([("k1", 1, "a"), ("k1", 2, "b"), (None, 3, "c"), ("k2", 1, "d")],
                               "k string, v int, s string")
    assert [r["s"] for r in quality.filter_equals(df, k="k1", v=2).collect()] == ["b"]
    got = sorted((r["k"], r["s"]) for r in quality.deduplicate(df, ["k"], ["v"]).collect())
    assert got == [("k1", "b"), ("k2", "d")]


def test_catalog_and_path_tables(spark, scratch):
    from retailake.sources import sinks, tables
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    sinks.overwrite_path(df, scratch + "/p", by=["k"])
    assert sorted(tables.read_path(spark, scratch + "/p").select("k", "v").collect()) == [("a", 1), ("b", 2)]
    name = "prueba_tabla_" + os.path.basename(scratch).replace("-", "_")
    sinks.overwrite_table(df, name, by=["k"])
    sinks.overwrite_table(df.where("v = 1"), name, by=["k"])
    assert tables.read_table(spark, name).count() == 1


def test_read_landed_files_and_pos_folder(spark, scratch):
    root = scratch.replace("file:", "")
    os.makedirs(os.path.join(root, "media"), exist_ok=True)
    with open(os.path.join(root, "media", "f.txt"), "wb") as fh:
        fh.write(b"hola")
    files = media.read_files(spark, os.path.join(root, "media"))
    assert [(r["length"], r["content"]) for r in files.collect()] == [(4, bytearray(b"hola"))]
    f1 = "landing/pos/2024/03/01/10/T0001_20240301_1000.csv"
    _write_csv(os.path.join(root, "pos", f1), pos.LAYOUTS["formato1"],
               [["T0001", "2024-03-01 10:00:00", "P1", "2", "100.00"]])
    landed = pos.land_pos_files(spark, os.path.join(root, "pos"), datetime(2025, 1, 1))
    assert landed.columns == list(pos.LANDED_COLUMNS)
    assert landed.first()["archivo"] == f1


def test_cleaning_counts(spark, sample_dir):
    from retailake.plans import basic
    from retailake.session import run_folder
    path = run_folder(spark, "silver")
    basic.silver_basic(spark, sample_dir, path=path)
    row = basic.cleaning_counts(spark, sample_dir, path).first()
    assert row["filas_antes"] >= row["filas_despues"] > 0


def test_snapshot_rewrite_replaces_only_its_day(spark, scratch):
    from datetime import date
    from retailake.sources import sinks
    a = spark.createDataFrame([("T1", 5)], "tienda_id string, stock_actual int")
    b = spark.createDataFrame([("T2", 7), ("T3", 9)], "tienda_id string, stock_actual int")
    sinks.export_snapshot(a, scratch, date(2024, 1, 1))
    sinks.export_snapshot(a, scratch, date(2024, 1, 2))
    sinks.export_snapshot(b, scratch, date(2024, 1, 2))
    back = spark.read.schema("tienda_id string, stock_actual int, fecha_snapshot date") \
        .option("header", "true").csv(scratch)
    got = sorted((r["fecha_snapshot"], r["tienda_id"]) for r in back.collect())
    assert got == [(date(2024, 1, 1), "T1"), (date(2024, 1, 2), "T2"), (date(2024, 1, 2), "T3")]
