from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from retailake.operators import bronze, silver
from retailake.plans import basic

from tests.helpers import duck, rows_of, sql_rows

AT = datetime(2025, 1, 1, 6, tzinfo=timezone.utc)

# Hand-made raw sales: a repeated row, NULL stores, an impossible day, and
# zero, negative, zero-quantity and NULL amounts.
RAW = [
    ("t01", "2024-03-01", "S1", "P1", 2, "20.00"),
    ("t02", "2024-03-01", "S1", "P2", 1, "30.00"),
    ("t03", "2024-03-01", "S2", "P1", 3, "10.00"),
    ("t04", "2024-03-02", "S1", "P3", 2, "2.01"),
    ("t04", "2024-03-02", "S1", "P3", 2, "2.01"),
    ("t05", "2024-03-02", None, "P4", 1, "5.00"),
    ("t06", "2024-03-03", None, "P4", 1, "7.00"),
    ("t07", "2024-02-30", "S2", "P5", 1, "1.00"),
    ("t08", "2024-03-01", "S1", "P1", 1, "0.00"),
    ("t09", "2024-03-01", "S1", "P1", 1, "-5.00"),
    ("t10", "2024-03-01", "S1", "P1", 0, "5.00"),
    ("t11", "2024-03-01", "S1", "P1", 1, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [r[:5] + (None if r[5] is None else Decimal(r[5]),) for r in RAW]
    return spark.createDataFrame(rows, "transaction_id string, fecha string, tienda_id string, "
                                       "producto_id string, cantidad int, monto decimal(10,2)")


@pytest.fixture(scope="module")
def cleaned(raw):
    return silver.clean_sales(bronze.stamp_ingest(raw, AT), AT).cache()


def test_cleaning_keeps_eight_rows(cleaned):
    ids = sorted(r[0] for r in cleaned.select("transaction_id").collect())
    assert ids == ["t01", "t02", "t03", "t04", "t04", "t05", "t06", "t07"]
    by_id = {r["transaction_id"]: r for r in cleaned.collect()}
    assert by_id["t07"]["fecha"] is None
    assert by_id["t03"]["monto_unitario"] == Decimal("3.33")
    assert by_id["t04"]["monto_unitario"] == Decimal("1.01")
    assert cleaned.columns == list(silver.SILVER_COLUMNS)


def test_bronze_rerun_records_batch_once(spark, raw, scratch):
    bronze.land_bronze(raw, scratch, AT, batch="monday")
    bronze.land_bronze(raw, scratch, AT, batch="monday")
    back = bronze.read_bronze_batch(spark, scratch, AT)
    assert back.count() == raw.count()
    assert rows_of(back.select(*raw.columns)) == rows_of(raw)


@pytest.mark.parametrize("name", ["daily_sales", "product_sales", "store_sales",
                                  "executive_dashboard", "product_ranking", "store_analysis",
                                  "store_product_matrix"])
def test_gold_matches_reference_sql(spark, sample_dir, name):
    got = rows_of(getattr(basic, name)(spark, sample_dir))
    expected = sql_rows(duck(sample_dir), getattr(basic, name.upper() + "_SQL"))
    assert got == expected


def test_silver_job_writes_and_counts(spark, sample_dir):
    back = basic.silver_basic(spark, sample_dir)
    expected = sql_rows(duck(sample_dir), basic.SILVER_BASIC_SQL)
    assert rows_of(back) == expected
