"""Restatements against a rebuild as of each report, prices against SQL and by hand."""

import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailake.operators import prices
from retailake.plans.omnichannel import CONSOLIDATED_SILVER_CTE

from tests.helpers import at, duck

ARRIVALS = {"pos_formato1": "leido_en", "pos_formato2": "leido_en", "pedidos_web": "updated_at", "eventos_app": "received_at"}


def day_totals(folder, day=None):
    """(canal: rows, revenue) of completed Silver sales, of one day as known at its report."""
    con = duck(folder)
    if day:
        made = datetime(day.year, day.month, day.day, 4, tzinfo=timezone.utc) + timedelta(days=1)
        for table, arrival in ARRIVALS.items():
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet') "
                        f"WHERE {arrival} < TIMESTAMPTZ '{made.isoformat()}'")
    where = f"AND fecha = DATE '{day}'" if day else ""
    found = con.execute(f"WITH {CONSOLIDATED_SILVER_CTE} SELECT fecha, canal, count(*), CAST(sum(monto_total) AS DOUBLE) FROM silver "
                        f"WHERE estado = 'completado' {where} GROUP BY ALL").fetchall()
    return {(fecha, canal): (n, total) for fecha, canal, n, total in found}


def test_later_price_changes_leave_earlier_sales_alone(spark):
    def at(day):
        return datetime(2024, 5, day, tzinfo=timezone.utc)
    changes = [("p", 1, at(2), "I", Decimal(10)), ("p", 1, at(2), "I", Decimal(10)), ("p", 3, at(5), "U", Decimal(20)),
               ("p", 2, at(6), "U", Decimal(99)), ("p", 4, at(8), "D", None), ("q", 1, at(2), "I", None)]
    sales = [(product, at(day), 2, Decimal(15)) for product, day in [("p", 1), ("p", 2), ("p", 4), ("p", 5), ("p", 7), ("p", 9), ("q", 9), ("r", 9)]]
    silver = (spark.createDataFrame(sales, "producto_id string, fecha_hora timestamp, cantidad int, monto_unitario decimal(10,2)")
              .withColumns({"fecha": F.to_date("fecha_hora"), "canal": F.lit("POS"), "tienda_id": F.lit(None).cast("string"),
                            "estado": F.lit("completado")}))
    ddl = "producto_id string, version long, changed_at timestamp, op string, precio_lista decimal(10,2)"

    def audit(upto):
        rows = prices.list_price_audit(silver, spark.createDataFrame([c for c in changes if c[1] <= upto], ddl)).collect()
        return [tuple(r)[3:] for r in rows]
    # Days 2 and 4 cost 10, 5 and 7 cost 20; before day 2 and after the delete there is no price.
    assert audit(4) == [(8, 4, 2, 2, 20.0, 20.0)]
    assert audit(1) == [(8, 3, 5, 0, 50.0, 0.0)]
