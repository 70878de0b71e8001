"""A dimension with validity periods, kept current from a change log.

The table covers each key from its first change on without a gap; deleted
stretches are kept as marked rows.  Its last, open row holds the greatest
version so far, which is all that a later load needs to know of the past.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailake.operators.dimensions import bounded_broadcast


def periods(changes: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Periods of equal attributes from changes (key, desde, version, borrado, attributes).

    At each instant the greatest version so far holds.  A change that a greater
    version precedes, that another one replaces at the same instant, or that
    alters nothing starts no period.
    """
    order = Window.partitionBy(key).orderBy("desde", "version")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    state = F.struct("borrado", *attributes)
    kept = (changes.withColumn("_antes", F.max("version").over(before))
            .where(F.coalesce(F.col("version") > F.col("_antes"), F.lit(True)))
            .withColumn("_sigue", F.lead("desde").over(order)).where(~F.col("_sigue").eqNullSafe(F.col("desde")))
            .withColumn("_nueva", (~state.eqNullSafe(F.lag(state).over(order))).cast("int"))
            .withColumn("_periodo", F.sum("_nueva").over(order)))
    return (kept.groupBy(key, "_periodo").agg(F.min("desde").alias("valido_desde"), F.max("version").alias("version"),
                                              F.first(state).alias("_s"))
            .withColumn("valido_hasta", F.lead("valido_desde").over(Window.partitionBy(key).orderBy("_periodo")))
            .select(key, "valido_desde", "valido_hasta", "version", "_s.*"))


def extend(table: DataFrame, changes: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """The dimension after newer changes: only open rows of changed keys are replaced."""
    touched = bounded_broadcast(changes.select(key).distinct())
    is_open = F.col("valido_hasta").isNull()
    current = table.where(is_open).join(touched, key, "left_semi").withColumnRenamed("valido_desde", "desde")
    new = periods(current.select(*changes.columns).unionByName(changes), key, attributes)
    kept = table.where(~is_open).unionByName(table.where(is_open).join(touched, key, "left_anti"))
    return kept.unionByName(new.select(*table.columns))
