"""Nightly uploads through named tables against reports over all sales at once."""

import os

import pytest
from pyspark.sql import functions as F
from retailake.plans import nightly
from retailake.plans.basic import basic_silver
from retailake.sources import catalog


def test_every_task_writes_its_part_of_an_upload(spark):
    database = catalog.open_database(spark)
    sales = spark.range(0, 400, 1, 4).selectExpr(
        "string(id) AS transaction_id", "'2024-01-01' AS fecha", "'A' AS tienda_id", "string(id % 7) AS producto_id",
        "1 AS cantidad", "CAST(1 AS decimal(10,2)) AS monto")
    for upload in ("monday", "tuesday"):
        nightly.nightly_run(sales, upload, database)
        assert len(spark.table(f"{database}.{nightly.BRONZE}").where(F.col("carga") == upload).inputFiles()) == 4


def test_a_partition_written_from_another_one_and_written_again(spark):
    table = f"{catalog.open_database(spark)}.t"
    catalog.write_partition(spark.range(3), table, "run", 1)
    for _ in range(2):
        catalog.write_partition(spark.table(table).where("run = 1").select("id"), table, "run", 2)
    assert sorted(map(tuple, spark.table(table).collect())) == [(i, run) for i in range(3) for run in (1, 2)]
    catalog.write_partition(spark.range(0), table, "run", 2)
    assert {r.run for r in spark.table(table).collect()} == {1}
