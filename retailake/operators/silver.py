"""Basic Silver: the cleaning step of store sales.

Keeps positive amounts and quantities, types the business day, derives the
unit price and stamps the processing instant.  It deliberately does not
deduplicate or drop NULL ids: that is the consolidated Silver's job.  Every
step is a narrow transformation, so the whole clean-up runs in one stage
with no shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailake.functions import strict_date

#: Columns of basic Silver, in order.
SILVER_COLUMNS = ("transaction_id", "fecha", "tienda_id", "producto_id", "cantidad",
                  "monto", "monto_unitario", "processed_at")


def keep_positive(df: DataFrame, amount: str = "monto", qty: str = "cantidad") -> DataFrame:
    """Rows with amount > 0 and quantity > 0; NULL in either drops the row."""
    return df.where((F.col(amount) > 0) & (F.col(qty) > 0))


def parse_day(df: DataFrame, col: str = "fecha", fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Business-day text to a date; malformed or impossible days become NULL."""
    return df.withColumn(col, strict_date(col, fmt))


def unit_price(df: DataFrame, amount: str = "monto", qty: str = "cantidad",
               out: str = "monto_unitario") -> DataFrame:
    """Unit price = amount / quantity, rounded half up to 2 places."""
    return df.withColumn(out, F.round(F.try_divide(F.col(amount), F.col(qty)), 2)
                         .cast("decimal(10,2)"))


def project_silver(df: DataFrame, at: datetime) -> DataFrame:
    """Add ``processed_at`` and keep the Silver columns, dropping Bronze lineage."""
    return (df.withColumn("processed_at", F.lit(at).cast("timestamp"))
            .select(*SILVER_COLUMNS))


def clean_sales(bronze: DataFrame, at: datetime) -> DataFrame:
    """Bronze (or raw) store sales -> basic Silver."""
    return (bronze.transform(keep_positive)
            .transform(parse_day)
            .transform(unit_price)
            .transform(lambda d: project_silver(d, at)))
