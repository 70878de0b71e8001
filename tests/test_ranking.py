import random

from pyspark.sql import functions as F

from retailake.operators.ranking import global_row_number, top_k_per_group


def test_global_row_number_matches_a_sort(spark):
    rng = random.Random(7)
    rows = [(f"p{i:04d}", rng.choice([1, 2, 3, 5, 8, None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(13)
    # Keep many range partitions so the per-partition offsets really matter.
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        ranked = global_row_number(df, [F.desc_nulls_last("v"), F.asc("id")], "pos")
        parts = ranked.select(F.spark_partition_id()).distinct().count()
        got = sorted((r["pos"], r["id"]) for r in ranked.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert parts > 1
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [g[1] for g in got] == [e[0] for e in expected]
    assert [g[0] for g in got] == list(range(1, 3001))


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 2), ("b", 5)], "g string, v int")
    got = sorted((r["g"], r["v"], r["ranking"]) for r in
                 top_k_per_group(df, ["g"], [F.desc("v")], 2).collect())
    assert got == [("a", 2, 2), ("a", 3, 1), ("b", 5, 1)]
