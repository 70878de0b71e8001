from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from retailake.operators import channels, consolidate, quality
from retailake.sources import app_events, pos

AT = datetime(2025, 1, 1, tzinfo=timezone.utc)
R1 = datetime(2024, 3, 1, 13, 5, tzinfo=timezone.utc)
R2 = datetime(2024, 3, 1, 16, 0, tzinfo=timezone.utc)

F1 = ["tienda_id", "fecha_venta", "cod_producto", "cantidad", "precio", "archivo", "leido_en"]
F2 = ["store_id", "sale_date", "item_code", "qty", "amount", "archivo", "leido_en"]


def _layout1(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in F1[:-1]) + ", leido_en timestamp")


def _layout2(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in F2[:-1]) + ", leido_en timestamp")


def test_pos_reread_counts_once_but_twin_sales_stay(spark):
    f = "landing/pos/2024/03/01/10/T0001_20240301_1000.csv"
    line = ("T0001", "2024-03-01 10:00:00", "P1", "2", "100.00", f)
    other = (" t0001 ", "2024-03-01 10:01:00", "p2 ", " 1 ", "50", f)
    # The same file read twice; within each read the first line repeats.
    l1 = _layout1(spark, [line + (R1,), line + (R1,), other + (R1,),
                          line + (R2,), line + (R2,), other + (R2,)])
    l2 = _layout2(spark, [])
    sales = channels.pos_sales(pos.land_pos(l1, l2, AT))
    rows = sales.collect()
    assert len(rows) == 3
    assert len({r["transaction_id"] for r in rows}) == 3
    cleaned = [r for r in rows if r["producto_id"] == "P2"][0]
    assert cleaned["tienda_id"] == "T0001" and cleaned["cantidad"] == 1
    assert cleaned["monto_unitario"] == Decimal("50.00") and cleaned["metadata"] == {"archivo": f}
    assert cleaned["fecha_hora"] == datetime(2024, 3, 1, 13, 1)


def test_ingestion_log_flags_bad_lines(spark):
    f = "landing/pos/2024/03/01/10/T0009_20240301_1000.csv"
    l2 = _layout2(spark, [
        ("T0009", "01/03/2024 10:00", "P1", "2", "1990", f, R1),
        ("T0009", "ayer", "P1", "2", "1990", f, R1),
        ("T0009", "01/03/2024 10:00", " ", "2", "1990", f, R1),
        ("T0009", "01/03/2024 10:00", "P1", "dos", "1990", f, R1),
        ("T0009", "01/03/2024 10:00", "P1", "2", "19.990,00", f, R1),
        ("T0009", "01/03/2024 10:00", "P1", "-1", "10.5", f, R1),
    ])
    log = pos.ingestion_log(pos.land_pos(_layout1(spark, []), l2, AT)).first()
    assert (log["lineas"], log["lineas_invalidas"]) == (6, 4)


def test_enforce_layout2_marks_uncastable_values(spark):
    l2 = _layout2(spark, [("t1 ", "01/03/2024 10:00", "p1", "2", "10", "a", R1),
                          ("T1", None, "P1", None, None, "a", R1),
                          ("T1", "32/03/2024 10:00", "P1", "x", "1,5", "a", R1)])
    rows = pos.enforce_layout2(l2).collect()
    assert [r["valido"] for r in rows] == [True, True, False]
    assert rows[0]["store_id"] == "T1" and rows[0]["item_code"] == "P1"
    assert rows[2]["qty"] is None and rows[2]["amount"] is None


def test_enforce_layout2_requires_columns(spark):
    import pytest
    l2 = _layout2(spark, []).drop("qty")
    with pytest.raises(ValueError):
        pos.enforce_layout2(l2)


def test_web_latest_version_wins(spark):
    t0, t1 = datetime(2024, 1, 1, 10), datetime(2024, 1, 2, 10)
    orders = spark.createDataFrame([
        ("W1", "P1", t0, t0, 1, Decimal("10.00"), None, "C1", "pendiente"),
        ("W1", "P1", t0, t1, 2, Decimal("10.00"), Decimal("1.00"), "C1", " Completado "),
        ("W1", "P1", t0, t1, 2, Decimal("10.00"), Decimal("1.00"), "C1", " Completado "),
        ("W1", "P2", t0, t0, 1, Decimal("5.00"), None, None, "pendiente"),
    ], "order_id string, product_id string, created_at timestamp, updated_at timestamp, "
       "quantity int, unit_price decimal(10,2), descuento decimal(10,2), customer_id string, estado string")
    got = {r["producto_id"]: r for r in channels.web_sales(orders).collect()}
    assert got["P1"]["cantidad"] == 2 and got["P1"]["estado"] == "completado"
    assert got["P1"]["monto_total"] == Decimal("20.00") and got["P1"]["descuento"] == Decimal("1.00")
    assert got["P2"]["descuento"] == Decimal("0.00") and got["P2"]["cliente_id"] is None


def test_app_events_parse_and_dedupe(spark):
    # A made-up purchase event, delivered twice.
    ok = '{"event_id":"e1","timestamp":"2024-03-01T10:00:00-03:00","event_type":"purchase","product_id":"P1","quantity":2,"price":"1500","user_id":"C1","session_id":"s","ciudad":"X"}'
    raw = spark.createDataFrame([
        (1, datetime(2024, 3, 1, 13), ok),
        (2, datetime(2024, 3, 1, 14), ok),
        # A truncated payload, made up for the test.
        (3, datetime(2024, 3, 1, 14), '{"event_id":"e2","timestamp":"2024-03-01T1'),
        (4, datetime(2024, 3, 1, 14), '[1, 2]'),
    ], "offset long, received_at timestamp, payload string")
    parsed = app_events.parse_events(raw)
    flags = [r["corrupto"] for r in parsed.orderBy("offset").collect()]
    assert flags == [False, False, True, True]
    assert parsed.where("corrupto").where(F.col("event_id").isNotNull()).count() == 0
    sales = channels.app_sales(parsed).collect()
    assert len(sales) == 1
    s = sales[0]
    assert s["monto_unitario"] == Decimal("1500.00") and s["monto_total"] == Decimal("3000.00")
    assert s["metadata"] == {"event_id": "e1", "session_id": "s", "ciudad": "X"}
    assert s["fecha_hora"] == datetime(2024, 3, 1, 13)


def test_line_total_overflow_is_null(spark):
    df = spark.createDataFrame([(1000, Decimal("99999999.99")), (2, Decimal("1.50")), (None, Decimal("1"))],
                               "q int, u decimal(10,2)")
    got = [r[0] for r in df.select(channels.line_total(F.col("q"), F.col("u"))).collect()]
    assert got == [None, Decimal("3.00"), None]


def test_quarantine_lists_every_failed_rule_in_order(spark):
    rows = [("id1", datetime(2024, 1, 1), "P1", 1000, Decimal("10000000.00")),
            ("id2", datetime(2024, 1, 1), "P1", 1001, Decimal("10000000.01")),
            (None, None, None, None, None),
            ("id4", datetime(2024, 1, 1), "P1", 0, Decimal("-1.00"))]
    df = spark.createDataFrame(rows, "transaction_id string, fecha_hora timestamp, producto_id string, "
                                     "cantidad int, monto_total decimal(10,2)")
    valid, rejected = quality.quarantine(df, quality.sales_rules())
    assert [r[0] for r in valid.collect()] == ["id1"]
    motivos = {r["transaction_id"]: r["motivos"] for r in rejected.collect()}
    assert motivos["id2"] == ["monto_total_maximo", "cantidad_maxima"]
    assert motivos[None] == ["transaction_id_presente", "monto_total_positivo", "monto_total_maximo",
                             "cantidad_positiva", "cantidad_maxima", "fecha_hora_presente",
                             "producto_presente"]
    assert motivos["id4"] == ["monto_total_positivo", "cantidad_positiva"]
    assert valid.count() + rejected.count() == df.count()


def test_enrichment_keeps_unmatched_and_does_not_fan_out(spark):
    sales = spark.createDataFrame([("x", "P1", "T1", "C1"), ("y", "P9", None, None)],
                                  "transaction_id string, producto_id string, tienda_id string, cliente_id string")
    products = spark.createDataFrame([("P1", "Leche", "Lácteos", "M")],
                                     "producto_id string, nombre string, categoria string, marca string")
    stores = spark.createDataFrame([("T1", "Sur", "grande")], "tienda_id string, region string, tamano string")
    members = spark.createDataFrame([("C1", "oro")], "cliente_id string, segmento string")
    out = (consolidate.enrich_product(sales, products).transform(lambda d: consolidate.enrich_store(d, stores))
           .transform(lambda d: consolidate.enrich_customer(d, members)))
    got = {r["transaction_id"]: r for r in out.collect()}
    assert len(got) == 2 and out.count() == 2
    assert got["x"]["categoria"] == "Lácteos" and got["x"]["region"] == "Sur"
    assert got["y"]["nombre_producto"] is None and got["y"]["segmento_cliente"] is None


def test_expectations_one_row_per_check(spark):
    df = spark.createDataFrame([("a", Decimal("5"), "completado"), (None, Decimal("-1"), "raro"),
                                ("c", None, None)],
                               "transaction_id string, monto_total decimal(10,2), estado string")
    got = {r["regla"]: (r["total"], r["fallidos"], r["aprobados"])
           for r in quality.run_expectations(df, quality.default_sales_expectations()).collect()}
    assert got == {"id_presente": (3, 1, 2), "monto_en_rango": (3, 1, 2), "estado_valido": (3, 1, 2)}


def test_normalize_sales(spark):
    df = spark.createDataFrame([("2024-03-01 10:00:00", Decimal("1.005"), " web ", " Completado ")],
                               "fecha_hora string, monto_total decimal(12,3), canal string, estado string")
    row = channels.normalize_sales(df).first()
    assert row["fecha_hora"] == datetime(2024, 3, 1, 13, 0)
    assert row["monto_total"] == Decimal("1.01")
    assert (row["canal"], row["estado"]) == ("WEB", "completado")


def test_threshold_alerts(spark):
    from retailake.streaming.alerts import threshold_alerts
    readings = spark.createDataFrame([("s1", 5), ("s1", 50), ("s2", 7), ("s3", 1)], "sensor string, v int")
    limits = spark.createDataFrame([("s1", 10, 40), ("s2", None, 5)], "sensor string, minimo int, maximo int")
    got = sorted((r["sensor"], r["v"], r["alerta"]) for r in
                 threshold_alerts(readings, limits, ["sensor"], "v").collect())
    assert got == [("s1", 5, "bajo_minimo"), ("s1", 50, "sobre_maximo"), ("s2", 7, "sobre_maximo")]


def test_broadcast_only_under_the_byte_budget(spark):
    from retailake.operators.dimensions import bounded_broadcast, estimated_bytes
    dim = spark.createDataFrame([("P1", "x" * 300, 5), ("P2", None, 7)], "id string, nombre string, n int")
    size = estimated_bytes(dim)
    assert size == 2 * (16 + 4) + 4 + 300

    def plan(d):
        return spark.range(3).selectExpr("concat('P', id) AS id").join(d, "id")._jdf \
            .queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan(bounded_broadcast(dim, max_bytes=size))
    assert "strategy=broadcast" not in plan(bounded_broadcast(dim, max_bytes=size - 1))
