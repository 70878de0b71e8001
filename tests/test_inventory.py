from datetime import date, timedelta

from retailake.operators import inventory

INV = "tienda_id string, producto_id string, fecha date, stock int, recibido int"
SALES = "tienda_id string, producto_id string, fecha date, cantidad int"
D = date(2024, 3, 1)


def test_current_stock_takes_lowest_recount_of_latest_day(spark):
    inv = spark.createDataFrame([("T1", "P1", D, 10, 0), ("T1", "P1", D + timedelta(7), 8, 0),
                                 ("T1", "P1", D + timedelta(7), 5, 0), ("T1", "P1", D + timedelta(14), None, 0),
                                 ("T1", "P1", D + timedelta(30), 99, 0)], INV)
    row = inventory.current_stock(inv, D + timedelta(20)).first()
    assert (row["fecha_conteo"], row["stock_actual"]) == (D + timedelta(7), 5)


def test_discrepancies_match_brute_force(spark):
    counts = [(D, 100, 0), (D + timedelta(7), 90, 0), (D + timedelta(14), 120, 40), (D + timedelta(21), 110, None)]
    sales = [(D, 3), (D + timedelta(1), 4), (D + timedelta(7), 6), (D + timedelta(9), 5), (D + timedelta(20), 10)]
    inv = spark.createDataFrame([("T1", "P1", d, s, r) for d, s, r in counts], INV)
    sold = spark.createDataFrame([("T1", "P1", d, q) for d, q in sales], SALES)
    got = {r["fecha"]: (r["fecha_anterior"], r["esperado"], r["diferencia"])
           for r in inventory.inventory_discrepancies(inv, sold).collect()}
    expected = {}
    for (pd, ps, _), (cd, cs, cr) in zip(counts, counts[1:]):
        vendido = sum(q for d, q in sales if pd < d <= cd)
        esperado = ps + (cr or 0) - vendido
        if esperado != cs:
            expected[cd] = (pd, esperado, esperado - cs)
    assert got == expected


def test_cover_projection_and_reorder(spark):
    stock = spark.createDataFrame([("T1", "P1", D, 14), ("T1", "P2", D, 0), ("T1", "P3", D, 5)],
                                  "tienda_id string, producto_id string, fecha_conteo date, stock_actual int")
    sold = spark.createDataFrame([("T1", "P1", D - timedelta(3), 28), ("T1", "P2", D, 56),
                                  ("T1", "P1", D - timedelta(28), 999)], SALES)
    cover = {r["producto_id"]: r for r in inventory.days_of_stock(stock, sold, D).collect()}
    assert cover["P1"]["demanda_diaria"] == 1.0 and cover["P1"]["dias_stock"] == 14.0
    assert cover["P1"]["alerta"] is False and cover["P2"]["alerta"] is True
    assert cover["P3"]["dias_stock"] is None and cover["P3"]["alerta"] is False
    cov = inventory.days_of_stock(stock, sold, D)
    proj = {r["producto_id"]: r["fecha_quiebre"] for r in inventory.stockout_projection(cov, D).collect()}
    assert proj == {"P1": D + timedelta(14), "P2": D, "P3": None}
    reorder = {r["producto_id"]: (r["punto_reorden"], r["pedido_sugerido"])
               for r in inventory.replenishment(cov, 3, 2, 7).collect()}
    assert reorder == {"P1": (5, 0), "P2": (10, 24), "P3": (0, 0)}
