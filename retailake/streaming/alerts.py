"""Stream alerts: unusual app purchases and low stock readings.

Both are stateless stream-static joins against a small, size-checked
profile or limit table, so each event is scored as soon as it arrives.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailake.functions import local_hour
from retailake.operators.dimensions import bounded_broadcast


COMPLETED = "completado"


def customer_habits(silver: DataFrame, cutoff: date) -> DataFrame:
    """Per customer, from completed app sales before ``cutoff``: mean and
    sample standard deviation of the amount and the usual city (most
    frequent; ties go to the smallest name)."""
    app = silver.where((F.col("canal") == "APP") & (F.col("estado") == COMPLETED)
                       & F.col("cliente_id").isNotNull() & (F.col("fecha") < F.lit(cutoff)))
    amounts = app.groupBy("cliente_id").agg(
        F.try_divide(F.sum("monto_total").cast("double"), F.count("monto_total")).alias("media"),
        F.stddev_samp(F.col("monto_total").cast("double")).alias("desviacion"))
    cities = (app.select("cliente_id", F.col("metadata")["ciudad"].alias("ciudad"))
              .where(F.col("ciudad").isNotNull())
              .groupBy("cliente_id", "ciudad").agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("cliente_id")
              .agg(F.min_by("ciudad", F.struct(-F.col("_n"), F.col("ciudad"))).alias("ciudad_habitual")))
    return amounts.join(cities, "cliente_id", "left")


def fraud_rules():
    return [
        ("monto_alto", F.col("monto_total").cast("double")
         > F.col("media") + F.lit(3.0) * F.col("desviacion")),
        ("lugar_inusual", F.col("metadata")["ciudad"] != F.col("ciudad_habitual")),
        ("hora_inusual", local_hour(F.col("fecha_hora")).between(0, 5)),
    ]


def score_fraud(stream: DataFrame, habits: DataFrame, cutoff: date, min_rules: int = 2) -> DataFrame:
    """App sales from ``cutoff`` on that break two or more habits.

    A rule whose inputs are NULL does not fire.
    """
    rules = fraud_rules()
    fired = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                      for name, cond in rules]))
    app = stream.where((F.col("canal") == "APP") & (F.col("fecha") >= F.lit(cutoff)))
    return (app.join(habits, "cliente_id", "left")
            .withColumn("motivos", fired)
            .where(F.size("motivos") >= min_rules)
            .select("transaction_id", "cliente_id", "fecha_hora", "monto_total", "motivos"))


def low_stock_alerts(readings: DataFrame, products: DataFrame) -> DataFrame:
    """An alert for each reading below its product's minimum stock.

    Readings count however late they arrive, so no watermark applies and no
    state is kept.  Recounts repeat an alert; readers of the sink drop repeats.
    """
    from retailake.operators.inventory import stock_alerts

    return stock_alerts(readings, products)


def threshold_alerts(readings: DataFrame, limits: DataFrame, keys: list[str], value: str,
                     low: str = "minimo", high: str = "maximo") -> DataFrame:
    """One alert row per reading outside its key's bounds (stream or batch).

    ``limits`` holds the keys and optional ``low``/``high`` bounds; a NULL
    bound never fires.  The limit table is broadcast after a size check.
    """
    joined = readings.join(bounded_broadcast(limits.select(*keys, low, high)), keys, "inner")
    below = F.coalesce(F.col(value) < F.col(low), F.lit(False))
    above = F.coalesce(F.col(value) > F.col(high), F.lit(False))
    return (joined.where(below | above)
            .withColumn("alerta", F.when(below, F.lit("bajo_minimo")).otherwise(F.lit("sobre_maximo"))))
