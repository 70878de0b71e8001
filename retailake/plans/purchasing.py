"""Forecasts for purchasing."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailake.operators import forecast
from retailake.plans.basic import basic_silver


def demand_forecast(spark: SparkSession, root: str, as_of: date | None = None, horizon: int = 28) -> DataFrame:
    """Units of each product expected in the ``horizon`` days after ``as_of``.

    By default the last ``horizon`` days of sales are left out, so that the
    forecast can be compared with them.
    """
    silver = basic_silver(spark, root).select("producto_id", "fecha", "cantidad")
    if as_of is None:
        last = silver.agg(F.max("fecha")).first()[0]
        as_of = (last or date(1970, 1, 1) + timedelta(days=horizon)) - timedelta(days=horizon)
    return forecast.demand_forecast(silver, as_of, horizon)
