"""Demand forecast per product from its sales history.

How much the last weeks, the last months and the year say about the coming
weeks is learned from the past: at earlier days, the same measures are set
against the units that then sold.  This gives each product's share; the total
follows the season, from the same weeks a year ago.  All measures of all these
days come from one aggregate over daily sales.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the past windows, in days; each gives the mean units a day.
WINDOWS = (28, 91, 182, 364)
#: Earlier days to learn from, one horizon apart.
LESSONS = 4
#: A year back in whole weeks, so that weekdays match.
YEAR = 364


def _measures(daily: DataFrame, as_of: date, horizon: int) -> DataFrame:
    """Per product and day ``hasta``: mean units a day of each window and the units sold after it."""
    days = [as_of - timedelta(days=horizon * k) for k in range(LESSONS + 1)]
    rows = daily.withColumn("hasta", F.explode(F.array(*map(F.lit, days))))
    age = F.datediff("hasta", "fecha")

    def units(first: int, last: int, column: str = "unidades") -> Column:
        return F.coalesce(F.sum(F.when(age.between(first, last), F.col(column))), F.lit(0))
    return rows.groupBy("producto_id", "hasta").agg(
        units(0, horizon - 1).alias("previas"), units(0, horizon - 1, "vendidas").alias("vendidas"),
        units(-horizon, -1).alias("siguientes"), units(0, YEAR).alias("anio"),
        units(YEAR - horizon, YEAR - 1).alias("siguientes_ant"), units(YEAR, YEAR + horizon - 1).alias("previas_ant"),
        F.max(age).alias("edad"),
        *[(units(0, n - 1) / F.lit(n)).alias(f"media_{n}") for n in WINDOWS])


def _season(measures: DataFrame, as_of: date, horizon: int) -> float | None:
    """Total units expected in the next ``horizon`` days, or None without sales of a year before."""
    row = measures.where(F.col("hasta") == F.lit(as_of)).agg(
        F.sum("previas"), F.sum("siguientes_ant"), F.sum("previas_ant"), F.max("edad")).first()
    if row[3] is None or row[3] < YEAR + horizon - 1 or not all(row[:3]):
        return None
    return row[0] * row[1] / row[2]


def demand_forecast(silver: DataFrame, as_of: date, horizon: int = 28) -> DataFrame:
    """Units that each product sold in the last ``horizon`` days and will sell in the next.

    Only sales up to ``as_of`` count, and products with a sale in the year
    before it get a forecast.  Of a single large order, only as much counts as 99%
    of all sales stay below: such orders don't repeat.  The weights fit the relative error, as large
    demand varies more; without lessons, the mean of the past year holds.
    """
    sales = silver.where((F.col("fecha") <= F.lit(as_of)) & F.col("producto_id").isNotNull())
    usual = sales.agg(F.percentile_approx("cantidad", 0.99)).first()[0] or 0
    daily = sales.groupBy("producto_id", "fecha").agg(
        F.sum("cantidad").alias("vendidas"), F.sum(F.least("cantidad", F.lit(usual))).alias("unidades"))
    names = [f"media_{n}" for n in WINDOWS]
    measures = (VectorAssembler(inputCols=names, outputCol="medidas").transform(_measures(daily, as_of, horizon))
                .withColumn("peso", 1 / (1 + F.col("anio"))).checkpoint())
    found = measures.where((F.col("hasta") == F.lit(as_of)) & (F.col("anio") > 0))
    lessons = (measures.where((F.col("hasta") < F.lit(as_of)) & (F.col("anio") > 0))
               .withColumn("diaria", F.col("siguientes") / horizon))
    forecast = F.col("anio") * horizon / (YEAR + 1)
    if not lessons.isEmpty():
        model = LinearRegression(featuresCol="medidas", labelCol="diaria", weightCol="peso", predictionCol="prevista",
                                 fitIntercept=False, standardization=False, regParam=1e-6).fit(lessons)
        found, forecast = model.transform(found), F.greatest(F.col("prevista") * horizon, F.lit(0.0))
    found = found.withColumn("_unidades", forecast.cast("double"))
    total, season = found.agg(F.sum("_unidades")).first()[0], _season(measures, as_of, horizon)
    level = season / total if season and total else 1.0
    return found.select("producto_id", F.col("vendidas").cast("long").alias("unidades_previas"),
                        (F.col("_unidades") * level).alias("unidades_previstas"))
