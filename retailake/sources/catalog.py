"""Named tables that outlive a run.

Jobs that keep tables up to date find them through the catalog by name, in a
database of their own.  A table can be replaced as a whole or partition by
partition; partitions left without rows are dropped, so their files go too.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailake.session import run_folder, settings
from retailake.sources import sinks


def open_database(spark: SparkSession, name: str | None = None) -> str:
    """The named database, created if missing; without a name, a new one in the work folder."""
    if name is None:
        folder = run_folder(spark, "tablas")
        name = folder.rsplit("/", 1)[-1].replace("-", "_")
        spark.sql(f"CREATE DATABASE `{name}` LOCATION '{folder}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def partition_keys(df: DataFrame, by: Sequence[str]) -> set[tuple]:
    """Distinct partition values of a frame: as many as there are folders."""
    return set(map(tuple, df.select(*by).distinct().collect()))


def in_partitions(keys: Iterable[tuple], by: Sequence[str]) -> Column:
    """Rows of the given partitions, as a filter that prunes folders."""
    *outer, inner = by
    groups: dict[tuple, list] = {}
    for key in keys:
        groups.setdefault(key[:-1], []).append(key[-1])
    found = F.lit(False)
    for values, last in groups.items():
        own = F.col(inner).isin([v for v in last if v is not None])
        own = own | F.col(inner).isNull() if None in last else own
        found = found | reduce(lambda cond, pair: cond & F.col(pair[0]).eqNullSafe(F.lit(pair[1])), zip(outer, values), own)
    return found


def drop_partitions(spark: SparkSession, table: str, by: Sequence[str], keys: Iterable[tuple]) -> None:
    """Drop partitions of a table together with their files."""
    def value(v) -> str:
        return "null" if v is None else "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"
    specs = [f"PARTITION ({', '.join(f'`{c}`={value(v)}' for c, v in zip(by, key))})" for key in keys]
    for start in range(0, len(specs), 500):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs[start:start + 500])}")


def replace_partitions(rows: DataFrame, table: str, by: Sequence[str], keys: Iterable[tuple]) -> None:
    """Make the partitions ``keys`` of a table hold exactly ``rows``; others keep their files.

    ``rows`` must lie within these partitions and must not be read from the
    table itself.  The table is created if it doesn't exist.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        return sinks.overwrite_table(rows, table, by)
    rewrite_partitions(rows, table, by, set(keys) - partition_keys(rows, by))


def rewrite_partitions(rows: DataFrame, table: str, by: Sequence[str], emptied: Iterable[tuple] = ()) -> None:
    """Replace the partitions of a table that ``rows`` fall in, and drop the partitions ``emptied``.

    ``rows`` may be read from the same partitions: their old files stay until
    all new ones are written.
    """
    spark = rows.sparkSession
    # Inserts into a catalog table take the mode from the session and ignore the writer's options.
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        rows.select(*spark.table(table).columns).hint("rebalance", *by).write.mode("overwrite").insertInto(table)
    drop_partitions(spark, table, by, emptied)


def write_partition(rows: DataFrame, table: str, column: str, value) -> None:
    """Make the partition ``column=value`` of a table hold exactly ``rows``.

    ``rows`` may be read from other partitions of the table, which is created
    if it doesn't exist.  One partition needs no shuffle: each task writes its
    own file, so writing and the next reading are shared by all tasks.
    """
    spark = rows.sparkSession
    rows = rows.withColumn(column, F.lit(value))
    if not spark.catalog.tableExists(table):
        rows.write.mode("overwrite").partitionBy(column).saveAsTable(table)
        return
    drop_partitions(spark, table, [column], [(value,)])
    rows.select(*spark.table(table).columns).write.mode("append").insertInto(table)


def table_folder(spark: SparkSession, table: str) -> str:
    """Folder that holds the files of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return rows.first()["data_type"]
