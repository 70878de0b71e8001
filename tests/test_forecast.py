"""Demand forecast: error on weeks it hasn't seen, and independence from later sales."""

import os
from datetime import date, timedelta

from pyspark.sql import functions as F

from retailake.operators.forecast import demand_forecast
from retailake.plans import purchasing
from retailake.plans.basic import basic_silver

from tests.helpers import rows_of


def test_error_is_well_below_that_of_the_last_weeks(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    silver = basic_silver(spark, root)
    end = silver.agg(F.max("fecha")).first()[0]
    real = silver.where(F.col("fecha") > F.lit(end - timedelta(days=28))).groupBy("producto_id").agg(F.sum("cantidad").alias("real"))
    rows = purchasing.demand_forecast(spark, root).join(real, "producto_id", "left").fillna(0, ["real"]).collect()
    assert len(rows) > 400 and min(r.unidades_previstas for r in rows) >= 0
    assert sum(abs(r.unidades_previstas - r.real) for r in rows) <= 0.9 * sum(abs(r.unidades_previas - r.real) for r in rows)


def test_later_sales_change_nothing(spark, sample_dir):
    silver, day = basic_silver(spark, sample_dir), date(2024, 9, 1)
    assert rows_of(demand_forecast(silver, day)) == rows_of(demand_forecast(silver.where(F.col("fecha") <= F.lit(day)), day))


def test_few_or_no_sales(spark):
    day = date(2024, 3, 1)
    sales = spark.createDataFrame([("p", day, 3), ("q", day - timedelta(days=364), 5), ("r", day - timedelta(days=365), 5), (None, day, 1),
                                   ("s", None, 1)], "producto_id string, fecha date, cantidad int")
    rows = {r.producto_id: r for r in demand_forecast(sales, day).collect()}
    assert set(rows) == {"p", "q"} and rows["p"].unidades_previas == 3 and rows["q"].unidades_previas == 0
    assert all(r.unidades_previstas >= 0 for r in rows.values())
    assert demand_forecast(sales.where("false"), day).count() == 0
