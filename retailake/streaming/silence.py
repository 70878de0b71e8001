"""Stores that stopped sending sales files.

Each batch of POS lines adds the files it saw, per store, to a folder of its own.
Alerts are worked out from all files seen so far whenever the watch runs, so a
silence is reported as soon as it lasts too long, gets its end once the store is
back, and a file that arrives late can still explain it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailake.functions import clean_code


def files_seen(lines: DataFrame) -> DataFrame:
    """First and last read of each file, per store named in it (NULL without a code)."""
    return (lines.groupBy("archivo", clean_code("tienda_id").alias("tienda_id"))
            .agg(F.min("leido_en").alias("primera"), F.max("leido_en").alias("ultima")))


def silences(seen: DataFrame, stores: DataFrame, limit: timedelta) -> DataFrame:
    """Silences longer than ``limit``: tienda_id, silencio_desde, silencio_hasta.

    A silence without end is measured up to the newest read of any file.
    Known ``stores`` that never sent a file have a row without times.
    """
    first = seen.groupBy("archivo").agg(F.min("primera").alias("senal"))
    named = F.col("tienda_id").isNotNull() & (F.col("tienda_id") != "")
    signs = seen.where(named).select("archivo", "tienda_id").distinct().join(first, "archivo").select("tienda_id", "senal").distinct()
    newest = seen.agg(F.max("ultima").alias("ahora"))
    after = F.lead("senal").over(Window.partitionBy("tienda_id").orderBy("senal"))
    found = (signs.select("tienda_id", F.col("senal").alias("silencio_desde"), after.alias("silencio_hasta"))
             .join(F.broadcast(newest))
             .where(F.coalesce("silencio_hasta", "ahora") > F.col("silencio_desde") + F.lit(limit)).drop("ahora"))
    mute = (stores.select(clean_code("tienda_id").alias("tienda_id")).where(named).distinct()
            .join(signs, "tienda_id", "left_anti"))
    return found.unionByName(mute, allowMissingColumns=True)
