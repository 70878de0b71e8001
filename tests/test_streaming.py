from datetime import date, datetime, timedelta
from decimal import Decimal
from retailake.sources import catalog
from retailake.streaming import dashboard

SCHEMA = ("transaction_id string, fecha_hora timestamp, fecha date, canal string, "
          "cliente_id string, monto_total decimal(10,2), lote int")
T = datetime(2024, 3, 1, 12, 0)


def _rows():
    def r(i, t, c="POS", cli=None, m="10.00", lote=0):
        return (f"t{i}", t, t.date(), c, cli, Decimal(m), lote)
    return [
        r(1, T, cli="C1"), r(2, T + timedelta(seconds=59), cli="C1"),
        r(3, T + timedelta(minutes=1), c="WEB", cli="C2"),            # on a window edge
        r(4, T + timedelta(minutes=5), lote=1),
        r(5, T + timedelta(minutes=3, seconds=30), lote=2),           # late, window still open
        r(6, T + timedelta(seconds=30), cli="C3", lote=3),            # late, window closed: dropped
        r(7, T + timedelta(minutes=10), lote=3),
    ]


def test_late_rows_are_counted_by_minute_of_arrival(spark):
    def at(minutes, seconds=0):
        return T + timedelta(minutes=minutes, seconds=seconds)
    rows = [(at(0), at(0)), (at(5, 10), at(5)), (at(5, 20), at(0)),  # same trigger: not late yet
            (at(6), at(3)), (at(6), at(2, 59)), (at(6), at(1)),      # watermark 12:03
            (at(1440), at(2)), (at(1440), at(1440)), (at(1441), at(1430))]
    got = dashboard.late_rows(spark.createDataFrame(rows, "received_at timestamp, fecha_hora timestamp")).orderBy("lote").collect()
    assert [(r["filas_entrada"], r["filas_descartadas"]) for r in got] == [(1, 0), (2, 0), (3, 2), (2, 1), (1, 1)]
