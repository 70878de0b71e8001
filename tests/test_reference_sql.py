"""Jobs compared with their reference SQL, run by DuckDB over the same tables.

Both the small sample and the copy with NULLs, repeated rows and repeated
keys are used.
"""

import os

import pytest

from retailake.plans import history, omnichannel, reports

from tests.helpers import duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_matches_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = rows_of(history.merge_web_orders(spark, root))
    assert got == sql_rows(duck(root), history.MERGE_WEB_ORDERS_SQL)


def test_star_schema_fact_and_dates(spark, data_root):
    from pyspark.sql import functions as F

    root = os.path.join(data_root, "sf0.001")
    fact = reports.star_schema(spark, root)
    silver = omnichannel.consolidated_silver(spark, root)
    assert fact.count() == silver.count()
    from retailake.operators import star
    dates = star.date_dimension(silver)
    assert fact.join(dates, "fecha", "left_anti").count() == 0
    assert dates.agg(F.count_distinct("fecha")).first()[0] == dates.count()
