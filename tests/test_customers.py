from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailake.operators import customers

AS_OF = date(2024, 12, 31)
SCHEMA = ("transaction_id string, cliente_id string, fecha date, estado string, "
          "monto_total decimal(10,2)")


def _sales(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_rfm_window_bounds(spark):
    def d(n):
        return AS_OF - timedelta(days=n)

    rows = [("1", "A", d(90), "completado", Decimal("10")),
            ("2", "A", d(91), "completado", Decimal("20")),
            ("3", "A", AS_OF + timedelta(days=1), "completado", Decimal("40")),
            ("4", "B", d(200), "completado", Decimal("5")),
            ("5", "C", d(1), "cancelado", Decimal("7")),
            ("6", None, d(1), "completado", Decimal("7"))]
    got = {r["cliente_id"]: r for r in customers.rfm(_sales(spark, rows), AS_OF).collect()}
    assert set(got) == {"A", "B"}
    assert (got["A"]["recency"], got["A"]["frequency"], got["A"]["monetary"]) == (90, 1, 10.0)
    assert (got["B"]["recency"], got["B"]["frequency"], got["B"]["monetary"]) == (200, 0, None)


def test_exact_percentiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 50, 997).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7)
    got = customers.exact_percentiles(df, "x")
    assert got == pytest.approx(list(np.percentile(values, [20, 40, 60, 80])))


def test_segments_score_equal_values_alike(spark):
    rows = [(f"c{i}", 10 * (i % 5), i % 3, float(i % 4) if i % 6 else None) for i in range(60)]
    rfm = spark.createDataFrame(rows, "cliente_id string, recency int, frequency long, monetary double")
    seg = customers.segment_customers(rfm.withColumn("valor_lifetime", F.lit(1.0))).collect()
    by_key = {}
    for r, src in zip(sorted(seg, key=lambda r: int(r["cliente_id"][1:])), rows):
        assert r["segmento_rfm"] == f"{r['r']}{r['f']}{r['m']}"
        assert 1 <= r["r"] <= 5 and 1 <= r["f"] <= 5 and 1 <= r["m"] <= 5
        by_key.setdefault((src[1], src[2], src[3] or 0.0), set()).add(r["segmento_rfm"])
    assert all(len(v) == 1 for v in by_key.values())


def test_churn_model_separates_planted_customers(spark):
    # Made-up customers: loyal ones buy every week, lapsed ones stopped early.
    rows = []
    for c in range(40):
        loyal = c % 2 == 0
        last = 0 if loyal else 200
        for k in range(12):
            rows.append((f"{c}-{k}", f"C{c}", AS_OF - timedelta(days=last + 7 * k), "completado",
                         Decimal("100")))
    silver = _sales(spark, rows)
    training = customers.churn_training_set(silver, AS_OF, 90)
    model = customers.fit_churn_model(training)
    scored = customers.score_churn(model, customers.rfm(silver, AS_OF - timedelta(days=90)))
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    joined = scored.join(training.select("cliente_id", "label"), "cliente_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probabilidad_churn",
                                        labelCol="label").evaluate(joined)
    assert auc >= 0.6
    probs = [r[0] for r in customers.churn_probability(silver, AS_OF).select("probabilidad_churn").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


@pytest.mark.parametrize("other", [("plata", date(2020, 1, 1)), ("oro ", date(2020, 1, 1)), ("oro", date(2020, 1, 2))])
def test_customer_profile_fails_on_conflicting_latest_rows(spark, other):
    from datetime import datetime
    t = datetime(2024, 1, 1)
    members = spark.createDataFrame([("C1", "oro", "Sur", date(2020, 1, 1), t),
                                     ("C1", other[0], "Sur", other[1], t)],
                                    "cliente_id string, segmento string, region string, "
                                    "fecha_alta date, updated_at timestamp")
    empty = spark.createDataFrame([], "cliente_id string, recency int, frequency long, monetary double")
    segs = spark.createDataFrame([], "cliente_id string, segmento_rfm string, valor_lifetime double")
    with pytest.raises(ValueError):
        customers.customer_profile(members, empty, segs)


def test_percentiles_of_several_columns_in_one_sort(spark):
    rng = np.random.default_rng(11)
    a = rng.normal(size=501)
    b = rng.integers(0, 4, 501).astype(float)
    df = spark.createDataFrame([(float(x), float(y), None) for x, y in zip(a, b)],
                               "a double, b double, c double").repartition(5)
    got = customers.exact_percentiles_by_column(df, ["a", "b", "c"])
    assert got["a"] == pytest.approx(list(np.percentile(a, [20, 40, 60, 80])))
    assert got["b"] == pytest.approx(list(np.percentile(b, [20, 40, 60, 80])))
    assert got["c"] == [None] * 4
