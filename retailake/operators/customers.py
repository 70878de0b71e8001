"""Customer analytics: RFM, RFM segments, churn scoring and profiles.

RFM is one aggregate per customer.  Quintile cut points are exact order
statistics taken from a distributed sort (no single task ever holds all
customers); only the twelve cut values reach the driver.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailake.operators.ranking import global_running_sum

COMPLETED = "completado"
#: Quintile cut points of the RFM scores.
QUINTILES = (0.2, 0.4, 0.6, 0.8)


def completed_until(silver: DataFrame, as_of: date) -> DataFrame:
    return silver.where((F.col("estado") == COMPLETED) & F.col("cliente_id").isNotNull()
                        & (F.col("fecha") <= F.lit(as_of)))


def rfm_with_lifetime(silver: DataFrame, as_of: date, days: int = 90) -> DataFrame:
    """Per customer, in one aggregate: days since the last completed sale,
    count and sum of completed sales from ``as_of - days`` (inclusive) to
    ``as_of``, and the sum of all completed sales up to ``as_of``.

    Later rows are ignored.  Monetary is NULL for a customer with no sale in
    the window, while frequency is 0.
    """
    start = as_of - timedelta(days=days)
    recent = F.col("fecha") >= F.lit(start)
    return (completed_until(silver, as_of).groupBy("cliente_id")
            .agg(F.datediff(F.lit(as_of), F.max("fecha")).alias("recency"),
                 F.count_if(recent).alias("frequency"),
                 F.sum(F.when(recent, F.col("monto_total"))).cast("double").alias("monetary"),
                 F.sum("monto_total").cast("double").alias("valor_lifetime")))


def rfm(silver: DataFrame, as_of: date, days: int = 90) -> DataFrame:
    """Recency, frequency and monetary value per customer (see
    :func:`rfm_with_lifetime`)."""
    return rfm_with_lifetime(silver, as_of, days).drop("valor_lifetime")


def lifetime_value(silver: DataFrame, as_of: date) -> DataFrame:
    """Sum of all of a customer's completed sales up to ``as_of``."""
    return rfm_with_lifetime(silver, as_of).select("cliente_id", "valor_lifetime")


def exact_percentiles_by_column(df: DataFrame, cols, fractions=QUINTILES) -> dict[str, list]:
    """Percentiles of several columns by linear interpolation between order
    statistics, from one distributed sort.

    The columns are stacked into (column, value) rows and counted, so a value
    that most rows share is one row of the sort.  Only the values at the needed
    positions (at most two per fraction and column) reach the driver.
    """
    long = (df.select(F.explode(F.array(*[
                F.struct(F.lit(i).alias("m"), F.col(c).cast("double").alias("v"))
                for i, c in enumerate(cols)])).alias("x"))
            .select("x.m", "x.v").where(F.col("v").isNotNull()))
    counted = long.groupBy("m", "v").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_running_sum(counted, [F.asc("m"), F.asc("v")], "n", "_last")
    counts = {r["m"]: r["n"] for r in ranked.groupBy("m").agg(F.sum("n").alias("n")).collect()}
    starts, acc = {}, 0
    for i in range(len(cols)):
        starts[i] = acc
        acc += counts.get(i, 0)
    wanted = set()
    for i in range(len(cols)):
        n = counts.get(i, 0)
        for p in fractions:
            if n:
                h = int(p * (n - 1))
                wanted.update({starts[i] + h + 1, starts[i] + min(h + 2, n)})
    positions = F.array(*map(F.lit, sorted(wanted))).cast("array<long>")
    held = F.filter(positions, lambda p: (p > F.col("_last") - F.col("n")) & (p <= F.col("_last")))
    picked = {r["p"]: r["v"] for r in ranked.select("v", F.explode(held).alias("p")).collect()}
    out = {}
    for i, c in enumerate(cols):
        n = counts.get(i, 0)
        cuts = []
        for p in fractions:
            if not n:
                cuts.append(None)
                continue
            h = p * (n - 1)
            lo = int(h)
            a, b = picked[starts[i] + lo + 1], picked[starts[i] + min(lo + 2, n)]
            cuts.append(a + (h - lo) * (b - a))
        out[c] = cuts
    return out


def exact_percentiles(df: DataFrame, col: str, fractions=QUINTILES) -> list[float]:
    """Percentiles of one column (see :func:`exact_percentiles_by_column`)."""
    return exact_percentiles_by_column(df, [col], fractions)[col]


def _below(col: str, cuts: list[float]):
    return sum((F.when(F.col(col) > F.lit(c), 1).otherwise(0) for c in cuts if c is not None),
               F.lit(0))


def segment_customers(rfm_df: DataFrame) -> DataFrame:
    """Quintile scores R, F, M (equal values score alike), the code 'RFM'
    and lifetime value.  Recent customers score high on R.

    ``rfm_df`` comes from :func:`rfm_with_lifetime`.  Cut points need three
    passes over it, so it should be a written table rather than a plan that
    recomputes Silver each time.
    """
    base = rfm_df.withColumn("monetary", F.coalesce("monetary", F.lit(0.0)))
    cuts = exact_percentiles_by_column(base, ["recency", "frequency", "monetary"])
    scored = base.select(
        "cliente_id", "valor_lifetime",
        (F.lit(5) - _below("recency", cuts["recency"])).cast("int").alias("r"),
        (F.lit(1) + _below("frequency", cuts["frequency"])).cast("int").alias("f"),
        (F.lit(1) + _below("monetary", cuts["monetary"])).cast("int").alias("m"))
    return (scored.withColumn("segmento_rfm", F.concat(F.col("r").cast("string"),
                                                       F.col("f").cast("string"),
                                                       F.col("m").cast("string")))
            .select("cliente_id", "r", "f", "m", "segmento_rfm", "valor_lifetime"))


def churn_training_set(silver: DataFrame, as_of: date, horizon: int = 90) -> DataFrame:
    """RFM at ``as_of - horizon`` labelled 1 when the customer then made no
    completed sale in (as_of - horizon, as_of]."""
    t = as_of - timedelta(days=horizon)
    features = rfm(silver, t)
    later = (completed_until(silver, as_of).where(F.col("fecha") > F.lit(t))
             .select("cliente_id").distinct().withColumn("_bought", F.lit(1)))
    return (features.join(later, "cliente_id", "left")
            .withColumn("label", F.when(F.col("_bought").isNull(), 1.0).otherwise(0.0))
            .drop("_bought"))


def _assembled(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    filled = df.withColumns({"recency": F.col("recency").cast("double"),
                             "frequency": F.col("frequency").cast("double"),
                             "monetary": F.coalesce(F.col("monetary"), F.lit(0.0))})
    return VectorAssembler(inputCols=["recency", "frequency", "monetary"],
                           outputCol="features").transform(filled)


def fit_churn_model(training: DataFrame):
    """Logistic regression of the churn label on recency, frequency, monetary."""
    from pyspark.ml.classification import LogisticRegression

    return LogisticRegression(featuresCol="features", labelCol="label",
                              maxIter=50, regParam=0.0).fit(_assembled(training))


def score_churn(model, current: DataFrame) -> DataFrame:
    """Probability of churn for every customer of the current RFM table."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_assembled(current))
    return scored.select("cliente_id",
                         vector_to_array("probability")[1].alias("probabilidad_churn"))


def churn_probability(silver: DataFrame, as_of: date, horizon: int = 90) -> DataFrame:
    model = fit_churn_model(churn_training_set(silver, as_of, horizon))
    return score_churn(model, rfm(silver, as_of))


def latest_member_rows(members: DataFrame) -> DataFrame:
    """Rows at each member's greatest ``updated_at`` (several if tied)."""
    last = members.groupBy("cliente_id").agg(F.max("updated_at").alias("_u"))
    return (members.join(last, (members.cliente_id == last.cliente_id)
                         & (members.updated_at == last._u), "left_semi"))


def customer_profile(members: DataFrame, rfm_df: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per member: current segment and region, RFM values, RFM
    segment and lifetime value (NULL without completed sales).

    Fails when a member has several rows at its latest instant that differ in
    any column, as received.
    """
    latest = latest_member_rows(members).distinct()
    conflicts = latest.groupBy("cliente_id").count().where(F.col("count") > 1)
    if conflicts.limit(1).count() > 0:
        raise ValueError("members with conflicting rows at their latest update")
    return (latest.select("cliente_id", F.lower(F.trim("segmento")).alias("segmento"), "region")
            .join(rfm_df, "cliente_id", "left")
            .join(segments.select("cliente_id", "segmento_rfm", "valor_lifetime"),
                  "cliente_id", "left")
            .select("cliente_id", "segmento", "region", "recency", "frequency", "monetary",
                    "segmento_rfm", "valor_lifetime"))


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Monthly cohorts: customers grouped by the month of their first
    completed sale; for each later month, how many of them bought again.

    Two aggregates (distinct customer-months, then cohort sizes) and a join
    on the customer; never a customer x month grid.
    """
    active = (silver.where((F.col("estado") == COMPLETED) & F.col("cliente_id").isNotNull()
                           & F.col("fecha").isNotNull())
              .select("cliente_id", F.trunc("fecha", "month").alias("mes")).distinct())
    first = active.groupBy("cliente_id").agg(F.min("mes").alias("cohorte"))
    sizes = first.groupBy("cohorte").agg(F.count(F.lit(1)).alias("tamano_cohorte"))
    offsets = (active.join(first, "cliente_id")
               .withColumn("meses", F.months_between("mes", "cohorte").cast("int"))
               .groupBy("cohorte", "meses").agg(F.count(F.lit(1)).alias("clientes")))
    return (offsets.join(sizes, "cohorte")
            .select("cohorte", "meses", "clientes", "tamano_cohorte",
                    (F.col("clientes") / F.col("tamano_cohorte")).alias("retencion")))
