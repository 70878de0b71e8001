import random
from datetime import date, timedelta

from pyspark.sql import functions as F
from retailake.sources import sinks


def _table(spark, path, writers=6, n=3000):
    rng = random.Random(5)
    rows = [(f"t{i}", date(2024, 1, 1) + timedelta(days=i % 4), f"P{rng.randint(0, 300):03d}",
             rng.randint(1, 9), f"T{rng.randint(0, 20):02d}") for i in range(n)]
    df = spark.createDataFrame(rows, "transaction_id string, fecha date, producto_id string, "
                                     "cantidad int, tienda_id string")
    df.repartition(writers).write.partitionBy("fecha").parquet(path)
    return spark.read.parquet(path)


def test_replace_partitions_empties_days_without_rows(spark, scratch):
    df = spark.createDataFrame([(date(2024, 1, 1), "A", 1), (date(2024, 1, 2), "A", 2),
                                (date(2024, 1, 3), "B", 3)], "fecha date, canal string, v int")
    df.write.partitionBy("fecha", "canal").parquet(scratch + "/t")
    new = spark.createDataFrame([(date(2024, 1, 1), "A", 10)], "fecha date, canal string, v int")
    new.write.partitionBy("fecha", "canal").parquet(scratch + "/staged")
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    for _ in range(2):
        sinks.replace_partitions(spark, scratch + "/staged", scratch + "/t", ["fecha", "canal"],
                                 F.col("fecha").isin(days))
    got = sorted((r["fecha"], r["canal"], r["v"]) for r in spark.read.parquet(scratch + "/t").collect())
    assert got == [(date(2024, 1, 1), "A", 10), (date(2024, 1, 3), "B", 3)]
