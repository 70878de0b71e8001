from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from retailake.operators import history

CHANGES = "producto_id string, version long, changed_at timestamp, op string, precio int"
T0 = datetime(2024, 1, 1)


def _changes(spark):
    rows = [("A", 1, T0, "I", 10), ("A", 2, T0 + timedelta(days=1), "U", 11),
            ("B", 1, T0, "I", 20), ("B", 3, T0 + timedelta(days=3), "D", None),
            ("B", 5, T0 + timedelta(days=5), "I", 25), ("C", 2, T0 + timedelta(days=1), "I", 30),
            ("C", 2, T0 + timedelta(days=1), "I", 30)]
    return spark.createDataFrame(rows, CHANGES)


def _state(df):
    return sorted((r["producto_id"], r["version"], r["precio"]) for r in df.collect())


def test_as_of_version_and_time(spark):
    ch = _changes(spark)
    assert _state(history.as_of_version(ch, ["producto_id"], 3)) == [("A", 2, 11), ("C", 2, 30)]
    assert _state(history.as_of_version(ch, ["producto_id"], 5)) == [("A", 2, 11), ("B", 5, 25), ("C", 2, 30)]
    assert _state(history.as_of_timestamp(ch, ["producto_id"], T0)) == [("A", 1, 10), ("B", 1, 20)]


def test_pruning_keeps_every_later_state(spark):
    ch = _changes(spark)
    now = T0 + timedelta(days=6)
    pruned = history.prune_history(ch, ["producto_id"], now, retain_hours=24 * 4)
    cutoff = now - timedelta(days=4)
    for h in range(0, 24 * 5, 6):
        ts = cutoff + timedelta(hours=h)
        assert _state(history.as_of_timestamp(pruned, ["producto_id"], ts)) == \
            _state(history.as_of_timestamp(ch, ["producto_id"], ts))
    assert pruned.count() < ch.count()


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark):
    target = spark.createDataFrame([("k1", 1, "a"), ("k2", 2, "b")], "k string, n int, s string")
    source = spark.createDataFrame([("k2", None, "B"), ("k3", 3, "c")], "k string, n int, s string")
    merged = history.upsert(target, source, ["k"])
    assert sorted(merged.collect()) == sorted([("k1", 1, "a"), ("k2", None, "B"), ("k3", 3, "c")])
    again = history.upsert(merged, source, ["k"])
    assert sorted(again.collect()) == sorted(merged.collect())
    ops = {r["k"]: r["op"] for r in history.change_rows(target, source, ["k"], 1, T0).collect()}
    assert ops == {"k2": "U", "k3": "I"}


def test_upsert_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([("k1", 1)], "k string, n int")
    source = spark.createDataFrame([("k1", 2), ("k1", 3)], "k string, n int")
    with pytest.raises(ValueError):
        history.upsert(target, source, ["k"])


def test_update_and_delete_where(spark):
    df = spark.createDataFrame([("a", 1, 10), ("b", None, 20), ("c", 3, 30)], "k string, x int, y int")
    upd = history.update_where(df, F.col("x") > 1, {"x": F.col("y"), "y": F.col("x")})
    assert sorted(upd.collect()) == [("a", 1, 10), ("b", None, 20), ("c", 30, 3)]
    kept = history.delete_where(df, F.col("x") > 1)
    assert sorted(r["k"] for r in kept.collect()) == ["a", "b"]


def test_retention_tiers(spark):
    from datetime import date
    as_of = date(2024, 12, 31)
    df = spark.createDataFrame([(as_of + timedelta(days=5),), (as_of - timedelta(days=89),),
                                (as_of - timedelta(days=90),), (as_of - timedelta(days=364),),
                                (as_of - timedelta(days=365),)], "fecha date")
    tiers = [r["nivel"] for r in history.apply_retention(df, as_of).collect()]
    assert tiers == ["caliente", "caliente", "frio", "frio", "vencido"]


def test_upsert_with_differently_named_keys(spark):
    target = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, n int")
    source = spark.createDataFrame([("k2", 20), ("k3", 30)], "clave string, n int")
    merged = history.upsert(target, source, {"k": "clave"})
    assert sorted(merged.collect()) == [("k1", 1), ("k2", 20), ("k3", 30)]
    ops = {r["k"]: r["op"] for r in history.change_rows(target, source, {"k": "clave"}, 2, T0).collect()}
    assert ops == {"k2": "U", "k3": "I"}



def test_tied_web_versions_resolve_by_quantity_then_price(spark):
    from retailake.operators.channels import latest_web_lines

    noon, later = datetime(2024, 5, 1, 12), datetime(2024, 5, 1, 13)
    rows = [("o1", "p1", later, noon, 2, 5.0, None, "c1", "pagado"),
            ("o1", "p1", noon, noon, 3, None, None, "c1", "pagado"),
            ("o1", "p1", noon, noon, 3, 1.0, None, "c1", "pagado"),
            ("o1", "p1", later, noon, None, 9.0, 1.0, "c9", "pagado")]
    df = spark.createDataFrame(rows, "order_id string, product_id string, created_at timestamp, updated_at timestamp, "
                                     "quantity int, unit_price double, descuento double, customer_id string, estado string")
    row = latest_web_lines(df).collect()
    assert [(r["quantity"], r["unit_price"]) for r in row] == [(3, 1.0)]


def test_change_log_takes_the_next_version(spark, sample_dir, scratch):
    from retailake.plans import history as jobs

    for _ in range(2):
        jobs.correct_product_prices(spark, sample_dir, folder=scratch)
    log = spark.read.parquet(scratch + "/cambios_productos")
    first, second = sorted(r["version"] for r in log.select("version").distinct().collect())
    assert second == first + 1


def test_expired_rows_leave_no_amounts_behind(spark, sample_dir, scratch):
    from retailake.plans import history as jobs
    from retailake.sources import catalog

    database = catalog.open_database(spark)
    levels = jobs.apply_retention(spark, sample_dir, folder=scratch, database=database)
    expired = levels.where("nivel = 'vencido'").select("transaction_id")
    assert not expired.isEmpty()
    for left in (spark.table(f"{database}.silver_ventas"), *(spark.read.parquet(f"{scratch}/{name}") for name in ("hot", "cold"))):
        assert left.join(expired, "transaction_id", "left_semi").isEmpty()
