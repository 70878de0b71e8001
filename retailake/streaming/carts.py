"""Carts that app users leave without buying, from the event stream.

The first query keeps one event per id, the one with the lowest offset.  The
second keeps, per user and product, the additions to the cart and the times of
the purchases, and passes on every addition whose pair got news, with whether a
purchase settled it.  The sink keeps the newest word on each addition, so a
purchase that arrives late withdraws a reminder.  Both keep their state and
place in a checkpoint and resume from there.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, BOUGHT = "add_to_cart", "purchase"
EVENT_COLUMNS = ("event_time", "event_type", "user_id", "product_id", "quantity", "price")


def unique_events(events: DataFrame) -> DataFrame:
    """One row per event id, from parsed events that name time, user and product."""
    known = events.where(~F.col("corrupto"))
    for column in ("event_id", "event_time", "user_id", "product_id"):
        known = known.where(F.col(column).isNotNull())
    return (known.groupBy("event_id").agg(F.min_by(F.struct(*EVENT_COLUMNS), F.col("offset")).alias("e"))
            .select("event_id", "e.*"))


def cart_additions(events: DataFrame, within: timedelta) -> DataFrame:
    """Every addition to a cart with whether the product was bought ``within`` that time.

    Takes the rows of :func:`unique_events`; a row delivered again changes nothing.
    """
    added, bought = F.col("event_type") == ADDED, F.col("event_type") == BOUGHT
    addition = F.struct("event_id", F.col("event_time").alias("agregado_en"), F.col("quantity").alias("cantidad"),
                        (F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast("decimal(20,2)").alias("monto"))
    pairs = (events.where(added | bought).groupBy("user_id", "product_id")
             .agg(F.collect_set(F.when(added, addition)).alias("additions"),
                  F.collect_set(F.when(bought, F.col("event_time"))).alias("purchases")))
    end = F.col("a.agregado_en") + F.lit(within)
    return (pairs.select("user_id", "product_id", "purchases", F.explode("additions").alias("a"))
            .select("a.event_id", "user_id", "product_id", "a.agregado_en", "a.cantidad", "a.monto", end.alias("vence_en"),
                    F.exists("purchases", lambda t: t.between(F.col("a.agregado_en"), end)).alias("comprado")))


def reminders(additions: DataFrame, newest) -> DataFrame:
    """Additions that nobody bought and whose time was over before the ``newest`` event."""
    return additions.where(~F.col("comprado") & (F.col("vence_en") < newest)).select(
        "event_id", "user_id", "product_id", "agregado_en", "cantidad", "monto")
