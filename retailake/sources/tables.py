"""Scans of landed tables.

Raw inputs live as one Parquet dataset per table under a root folder
(``<root>/<name>.parquet``).  Scans are lazy: Catalyst pushes filters and
column pruning into the Parquet reader, so a report that needs two columns
reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Raw tables of the retail chain, as their landing jobs receive them.
RAW_TABLES = (
    "ventas_raw", "pos_formato1", "pos_formato2", "pedidos_web", "eventos_app",
    "productos", "tiendas", "miembros", "inventario", "devoluciones", "gastos",
    "archivos_media",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table under ``root`` by name."""
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by plain or qualified name."""
    return spark.table(name)


def read_path(spark: SparkSession, path: str, fmt: str = "parquet",
              schema=None, **options) -> DataFrame:
    """A table stored at a location, in any format Spark reads."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
