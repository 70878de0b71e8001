"""Physical-plan checks: the shape Spark runs, not only the rows it returns."""

import re
from datetime import date

from pyspark.sql import functions as F
from retailake.plans import basic, omnichannel, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filters_reach_the_scan(spark, sample_dir):
    plan = _plan(basic.basic_silver(spark, sample_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThan(monto,0" in scan and "GreaterThan(cantidad,0" in scan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_filter_prunes_silver_partitions(spark, sample_dir, scratch):
    basic.write_silver(basic.basic_silver(spark, sample_dir), scratch)
    df = basic.read_silver(spark, scratch).where(F.col("fecha") == date(2024, 3, 1))
    plan = _plan(df)
    assert re.search(r"PartitionFilters: \[[^\]]*fecha", plan)


def test_consolidation_has_no_cartesian_and_python_only_on_products(spark, sample_dir):
    silver = omnichannel.consolidated_silver(spark, sample_dir)
    plan = _plan(silver)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("ArrowEvalPython") + plan.count("BatchEvalPython") == 1
    assert "BroadcastHashJoin" in plan


def test_recommendations_join_on_keys_only(spark, sample_dir):
    plan = _plan(reports.recommend_by_profile(spark, sample_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
