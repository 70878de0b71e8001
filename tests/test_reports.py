from datetime import date

from retailake.operators import reports


def test_yoy_growth_day_and_calendar_offsets(spark):
    rows = [(date(2023, 12, 3), "Sur", "Hogar", 100.0), (date(2024, 12, 2), "Sur", "Hogar", 150.0),
            (date(2024, 12, 3), "Sur", "Hogar", 120.0), (date(2024, 2, 29), None, None, 10.0),
            (date(2025, 3, 1), None, None, 20.0), (date(2024, 3, 1), None, None, 0.0),
            (date(2025, 3, 2), None, None, 5.0)]
    df = spark.createDataFrame(rows, "fecha date, region string, categoria string, ventas_totales double")
    days = {r["fecha"]: (r["ventas_anterior"], r["crecimiento_yoy_pct"])
            for r in reports.yoy_growth(df).collect()}
    assert days[date(2024, 12, 2)] == (100.0, 50.0)
    assert days[date(2025, 3, 1)] == (0.0, None)      # 365 days after 2024-03-01, zero before
    cal = {r["fecha"]: r["ventas_anterior"] for r in reports.yoy_growth(df, calendar_year=True).collect()}
    assert cal[date(2024, 12, 3)] == 100.0 and cal[date(2024, 12, 2)] is None
    assert cal[date(2025, 3, 1)] == 0.0
