"""Data-quality rules, quarantine, duplicate accounting and expectations.

Rules are named boolean Columns.  A row fails a rule when the rule is false
*or NULL*, so a missing value never slips through.  Everything is computed
in one pass: the list of failed rules is one array expression, and an
expectation suite is one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sales validation limits.
MAX_AMOUNT = 10_000_000
MAX_QTY = 1000
#: Allowed sale statuses.
STATUSES = ("completado", "cancelado", "pendiente")


def sales_rules(max_amount: int = MAX_AMOUNT, max_qty: int = MAX_QTY) -> list[tuple[str, Column]]:
    """The consolidated-sales rules, in reporting order."""
    return [
        ("transaction_id_presente", F.col("transaction_id").isNotNull()),
        ("monto_total_positivo", F.col("monto_total") > 0),
        ("monto_total_maximo", F.col("monto_total") <= max_amount),
        ("cantidad_positiva", F.col("cantidad") > 0),
        ("cantidad_maxima", F.col("cantidad") <= max_qty),
        ("fecha_hora_presente", F.col("fecha_hora").isNotNull()),
        ("producto_presente", F.col("producto_id").isNotNull()),
    ]


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of failed rules, in rule order (empty when valid)."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name))
                                     for name, cond in rules]))


def check(df: DataFrame, rules: Sequence[tuple[str, Column]], col: str = "motivos") -> DataFrame:
    """Add the failed-rule array to every row."""
    return df.withColumn(col, failed_rules(rules))


def quarantine(df: DataFrame, rules: Sequence[tuple[str, Column]],
               col: str = "motivos") -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected); rejected rows list every failed rule."""
    checked = check(df, rules, col)
    valid = checked.where(F.size(col) == 0).drop(col)
    rejected = checked.where(F.size(col) > 0)
    return valid, rejected


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows that have every listed column."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal the given values (a pushed-down filter)."""
    cond = F.lit(True)
    for c, v in values.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest in ``order_by`` (remaining columns break
    ties), rows with a NULL key dropped.  An aggregate, not a sorted window."""
    from retailake.operators.dimensions import latest_by

    return latest_by(require_not_null(df, keys), list(keys), list(order_by))


def validate_sales(df: DataFrame, max_amount: int = MAX_AMOUNT, max_qty: int = MAX_QTY) -> DataFrame:
    """Only rows passing every sales rule (one conjunctive filter)."""
    cond = F.lit(True)
    for _, rule in sales_rules(max_amount, max_qty):
        cond = cond & F.coalesce(rule, F.lit(False))
    return df.where(cond)


def duplicate_counts(keys: DataFrame, group: str = "canal") -> DataFrame:
    """Per group: keyed rows, duplicates (rows - distinct keys) and percentage.

    ``keys`` holds the group column plus the key columns.  Distinct keys are
    counted by a two-level aggregate (per key, then per group), which stays
    map-side combinable for hot keys.
    """
    key_cols = [c for c in keys.columns if c != group]
    per_key = keys.groupBy(group, *key_cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.groupBy(group)
            .agg(F.sum("_n").alias("filas"), F.count(F.lit(1)).alias("_distintas"))
            .select(group, F.col("filas").cast("long").alias("filas"),
                    (F.col("filas") - F.col("_distintas")).cast("long").alias("duplicados"))
            .withColumn("porcentaje", F.try_divide(F.col("duplicados") * 100.0, F.col("filas"))))


def duplicate_report(spark, keys: DataFrame, groups=("POS", "WEB", "APP")) -> DataFrame:
    """:func:`duplicate_counts` with a row for every channel, even one that
    received nothing (0 rows, percentage NULL)."""
    report = duplicate_counts(keys)
    all_groups = spark.createDataFrame([(g,) for g in groups], "canal string")
    return (all_groups.join(report, "canal", "left")
            .select("canal", F.coalesce("filas", F.lit(0)).alias("filas"),
                    F.coalesce("duplicados", F.lit(0)).alias("duplicados"), "porcentaje"))


# -- Expectations -------------------------------------------------------------

def expect_not_null(col: str) -> Column:
    """Failing rows: the value is NULL."""
    return F.col(col).isNull()


def expect_between(col: str, lo=0, hi=MAX_AMOUNT) -> Column:
    """Failing rows: outside [lo, hi]; NULL is not counted as failing."""
    return F.coalesce(~F.col(col).between(lo, hi), F.lit(False))


def expect_in_set(col: str, values: Sequence[str] = STATUSES) -> Column:
    """Failing rows: not one of ``values``; NULL is not counted as failing."""
    return F.coalesce(~F.col(col).isin(*values), F.lit(False))


def default_sales_expectations() -> list[tuple[str, Column]]:
    return [("id_presente", expect_not_null("transaction_id")),
            ("monto_en_rango", expect_between("monto_total", 0, MAX_AMOUNT)),
            ("estado_valido", expect_in_set("estado", STATUSES))]


def run_expectations(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """One scan; one row per check with total, failed and passed rows."""
    aggs = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(fails).alias(f"_f{i}") for i, (_, fails) in enumerate(checks)]
    stacked = ", ".join(f"'{name}', _f{i}" for i, (name, _) in enumerate(checks))
    return (df.agg(*aggs)
            .selectExpr("total", f"stack({len(checks)}, {stacked}) AS (regla, fallidos)")
            .select("regla", "total", F.col("fallidos").cast("long").alias("fallidos"),
                    (F.col("total") - F.col("fallidos")).alias("aprobados")))


def alerts(results: DataFrame) -> DataFrame:
    """Alert rows for checks that failed at least once."""
    return results.where(F.col("fallidos") > 0).withColumn(
        "alerta", F.concat(F.lit("expectativa fallida: "), F.col("regla")))


def rejection_trend(checked: DataFrame, day, col: str = "motivos") -> DataFrame:
    """Per day and rule: rows failing the rule, rows of the day and their share.

    ``checked`` carries the failed-rule array of every row (:func:`check`).
    Failures are exploded and counted per (day, rule); day totals come from
    the same scan; both are aggregates, so a hot day costs one row per task.
    """
    dated = checked.withColumn("_dia", day)
    totals = dated.groupBy("_dia").agg(F.count(F.lit(1)).alias("filas"))
    fails = (dated.select("_dia", F.explode(col).alias("regla"))
             .groupBy("_dia", "regla").agg(F.count(F.lit(1)).alias("rechazadas")))
    return (fails.join(totals, fails["_dia"].eqNullSafe(totals["_dia"]))
            .select(fails["_dia"].alias("fecha"), "regla", "rechazadas", "filas",
                    (F.col("rechazadas") / F.col("filas")).alias("proporcion")))
