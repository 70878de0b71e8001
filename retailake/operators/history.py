"""Row changes and table history as DataFrame operators over Parquet.

History is an append-only change table: key columns, payload, ``version``,
``changed_at`` and ``op`` ('I', 'U' or 'D').  Table states at a version or an
instant, pruning of old states, upserts and conditional updates and deletes
are ordinary Spark jobs whose output goes to a new location.  One writer per
table is assumed; there is no commit protocol.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailake.operators.dimensions import bounded_broadcast, latest_by


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on matching rows; every right-hand side sees the old row."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove matching rows; a NULL condition keeps the row, as in SQL."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def check_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Raise when distinct rows share a key (identical copies are fine)."""
    clash = df.distinct().groupBy(*keys).count().where(F.col("count") > 1)
    if clash.limit(1).count() > 0:
        raise ValueError(f"{what} has different rows for the same key {list(keys)}")


def _source_keys(source: DataFrame, on) -> tuple[DataFrame, list[str]]:
    """Key names as a list; a mapping {target key: source key} renames the
    source's keys to the target's names first."""
    if isinstance(on, Mapping):
        renamed = source.withColumnsRenamed({src: tgt for tgt, src in on.items()})
        return renamed, list(on)
    return source, list(on)


def upsert(target: DataFrame, source: DataFrame, on) -> DataFrame:
    """Matched keys take the source row entirely (NULLs included), new keys
    are inserted, target keys absent from the source stay.

    ``on`` lists the key columns, or maps target key names to the source's
    own names.  Written as ``target - matched keys + source``: the (small)
    source keys are broadcast after a size check, so the large target is
    filtered in place and never shuffled.  Repeated source keys raise.
    """
    source, on = _source_keys(source, on)
    check_unique_keys(source, on)
    keys = source.select(*on).distinct()
    kept = target.join(bounded_broadcast(keys), list(on), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def change_rows(target: DataFrame, source: DataFrame, on, version: int,
                at: datetime) -> DataFrame:
    """Change-table rows for an upsert: 'U' for matched keys, 'I' for new ones."""
    source, on = _source_keys(source, on)
    keys = source.select(*on).distinct()
    matched = (target.join(bounded_broadcast(keys), list(on), "left_semi")
               .select(*on).distinct().withColumn("_m", F.lit(True)))
    return (source.join(matched, list(on), "left")
            .withColumn("op", F.when(F.col("_m"), F.lit("U")).otherwise(F.lit("I")))
            .withColumn("version", F.lit(version).cast("long"))
            .withColumn("changed_at", F.lit(at).cast("timestamp"))
            .drop("_m"))


def state_at(changes: DataFrame, keys: Sequence[str], upto: Column) -> DataFrame:
    """Latest change per key among rows satisfying ``upto``, deletes dropped."""
    latest = latest_by(changes.where(upto), list(keys), ["version"])
    return latest.where(F.col("op") != "D")


def as_of_version(changes: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """Table state at a version of its change log."""
    return state_at(changes, keys, F.col("version") <= F.lit(version))


def as_of_timestamp(changes: DataFrame, keys: Sequence[str], ts: datetime) -> DataFrame:
    """Table state at an instant: changes made at or before ``ts``."""
    return state_at(changes, keys, F.col("changed_at") <= F.lit(ts).cast("timestamp"))


def prune_history(changes: DataFrame, keys: Sequence[str], now: datetime,
                  retain_hours: int = 168) -> DataFrame:
    """Forget states older than the retention period.

    Keeps every change after the cutoff plus, per key, the last change at or
    before it unless that change is a delete.  Any state at an instant at or
    after the cutoff is the same on the pruned log as on the full log.
    """
    cutoff = F.lit(now - timedelta(hours=retain_hours)).cast("timestamp")
    unique = changes.distinct()
    recent = unique.where(F.col("changed_at") > cutoff)
    base = latest_by(unique.where(F.col("changed_at") <= cutoff), list(keys), ["version"])
    return recent.unionByName(base.where(F.col("op") != "D"))


def retention_tier(day: Column, as_of: date, cold_days: int = 90, keep_days: int = 365) -> Column:
    """'caliente' under ``cold_days`` old (future rows too), 'frio' under
    ``keep_days``, else 'vencido'."""
    age = F.datediff(F.lit(as_of), day)
    return (F.when(age < cold_days, "caliente").when(age < keep_days, "frio")
            .otherwise("vencido"))


def apply_retention(df: DataFrame, as_of: date, cold_days: int = 90, keep_days: int = 365,
                    day: str = "fecha") -> DataFrame:
    """Tag every row with its retention tier."""
    return df.withColumn("nivel", retention_tier(F.col(day), as_of, cold_days, keep_days))
