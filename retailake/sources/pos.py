"""Point-of-sale CSV drops.

Stores upload a CSV every 15 minutes under
``landing/pos/YYYY/MM/DD/HH/<store>_<yyyyMMdd>_<HHmm>.csv``.  Two layouts
exist and a store's header decides which one it sends:

* layout 1: ``tienda_id, fecha_venta ('yyyy-MM-dd HH:mm:ss'), cod_producto,
  cantidad, precio ('12345.00')``
* layout 2: ``store_id, sale_date ('dd/MM/yyyy HH:mm'), item_code, qty,
  amount (whole pesos)``

Both carry the file path (``archivo``) and the instant the landing agent
read it (``leido_en``).  Bronze keeps every line as text under shared names.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailake.functions import (business_day, clean_code, local_hour, parse_decimal_text,
                                 parse_int_text, parse_local_timestamp)

#: Shared Bronze names, in order, and each layout's own header for them.
SHARED_FIELDS = ("tienda_id", "fecha_venta", "cod_producto", "cantidad", "precio")
LAYOUTS = {
    "formato1": ("tienda_id", "fecha_venta", "cod_producto", "cantidad", "precio"),
    "formato2": ("store_id", "sale_date", "item_code", "qty", "amount"),
}
#: Layout given to files whose header is not known.
UNKNOWN_LAYOUT = "desconocido"
#: Local time pattern of each layout.
TIME_PATTERNS = {"formato1": "yyyy-MM-dd HH:mm:ss", "formato2": "dd/MM/yyyy HH:mm"}

LANDED_COLUMNS = ("formato",) + SHARED_FIELDS + ("archivo", "leido_en", "ingested_at")


def read_pos_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read every POS CSV drop under ``root`` (year/month/day/hour folders).

    Both layouts have five fields with the same meaning by position, so all
    files are read in one scan as five text columns without a header.  Each
    file's own first line (its header) names its layout: the header rows
    give a small per-file layout table, which is joined back and the header
    rows dropped; case and blanks around the names do not matter.  All lines
    of a file without a known header are kept under the layout
    ``desconocido`` and count as invalid.  ``archivo`` is the file path relative to ``root`` and
    ``leido_en`` the file's modification time.
    """
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(5)])
    rows = (spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", "true").csv(root)
            .select("*", F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_modification_time").alias("leido_en")))
    first, second = (F.lower(F.trim(F.col(c))) for c in ("_c0", "_c1"))
    layout = F.lit(None).cast("string")
    for name, fields in LAYOUTS.items():
        layout = F.when((first == fields[0]) & (second == fields[1]), name).otherwise(layout)
    is_header = layout.isNotNull()
    per_file = rows.where(is_header).select("_path", layout.alias("formato")).distinct()
    base = root.rstrip("/") + "/"
    base = base[len("file:"):] if base.startswith("file:") else base
    rel = F.substring(F.col("_path"), F.locate(base, F.col("_path")) + len(base), 1 << 30)
    return (rows.where(~is_header).join(per_file, "_path", "left")
            .select(F.coalesce("formato", F.lit(UNKNOWN_LAYOUT)).alias("formato"), *[F.col(f"_c{i}").alias(n) for i, n in enumerate(SHARED_FIELDS)],
                    rel.alias("archivo"), "leido_en"))


def to_shared_names(df: DataFrame, layout: str) -> DataFrame:
    """Rename a layout's fields by position to the shared Bronze names."""
    src = LAYOUTS[layout]
    return df.select(F.lit(layout).alias("formato"),
                     *[F.col(s).cast("string").alias(d) for s, d in zip(src, SHARED_FIELDS)],
                     "archivo", "leido_en")


def land_pos(layout1: DataFrame, layout2: DataFrame, at: datetime) -> DataFrame:
    """Both layouts as one Bronze frame: text kept as received, lineage kept."""
    return (to_shared_names(layout1, "formato1")
            .unionByName(to_shared_names(layout2, "formato2"))
            .withColumn("ingested_at", F.lit(at).cast("timestamp")))


def land_pos_files(spark: SparkSession, root: str, at: datetime) -> DataFrame:
    """CSV drops under ``root`` as one Bronze frame (see :func:`read_pos_csv`)."""
    return read_pos_csv(spark, root).withColumn("ingested_at", F.lit(at).cast("timestamp"))


def with_read_partitions(landed: DataFrame) -> DataFrame:
    """Add year, month, day and hour of ``leido_en`` in business time (UTC-3),
    computed from the instant itself so the session time zone does not matter."""
    day = business_day(F.col("leido_en"))
    return landed.withColumns({"anio": F.year(day), "mes": F.month(day),
                               "dia": F.dayofmonth(day), "hora": local_hour(F.col("leido_en"))})


def parsed_time(landed: DataFrame) -> Column:
    """Sale instant of a landed line, read in its own layout's pattern."""
    return (F.when(F.col("formato") == "formato1",
                   parse_local_timestamp(F.col("fecha_venta"), TIME_PATTERNS["formato1"]))
            .otherwise(parse_local_timestamp(F.col("fecha_venta"), TIME_PATTERNS["formato2"])))


def _code_missing(col: str) -> Column:
    return F.coalesce(F.trim(F.col(col)) == "", F.lit(True))


def invalid_line(landed: DataFrame) -> Column:
    """True when a landed line fails to parse in any field."""
    return (~F.col("formato").isin(*LAYOUTS) | _code_missing("tienda_id") | _code_missing("cod_producto")
            | parse_int_text("cantidad").isNull()
            | parse_decimal_text("precio").isNull()
            | parsed_time(landed).isNull())


def ingestion_log(landed: DataFrame) -> DataFrame:
    """Per file read: lines received and lines that fail to parse."""
    return (landed.groupBy("formato", "archivo", "leido_en")
            .agg(F.count(F.lit(1)).alias("lineas"),
                 F.count_if(invalid_line(landed)).alias("lineas_invalidas")))


def enforce_layout2(df: DataFrame) -> DataFrame:
    """Hold layout-2 text to its typed schema.

    Codes are trimmed and upper-cased; the time is read as local UTC-3;
    quantity and amount are parsed strictly.  A NULL field stays NULL and is
    not a failure; a non-NULL value that fails to cast gives NULL and
    ``valido = false``.  A missing required column fails the job.
    """
    typed = {
        "store_id": clean_code("store_id"),
        "sale_date": parse_local_timestamp(F.col("sale_date"), TIME_PATTERNS["formato2"]),
        "item_code": clean_code("item_code"),
        "qty": parse_int_text("qty"),
        "amount": parse_decimal_text("amount"),
    }
    return enforce_schema(df, typed, required=LAYOUTS["formato2"] + ("archivo", "leido_en"),
                          keep=("archivo", "leido_en"))


def enforce_schema(df: DataFrame, casts: dict, required=(), keep=(),
                   flag: str = "valido") -> DataFrame:
    """Hold text fields to a typed schema.

    ``casts`` maps each column to the typed expression that parses it (NULL
    when it cannot).  A missing required column fails the job; a NULL field
    stays NULL and is not a failure; a non-NULL value that fails its cast
    gives NULL and marks the row ``flag = false``.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")
    failed = F.lit(False)
    for c, typed in casts.items():
        failed = failed | (F.col(c).isNotNull() & typed.isNull())
    return df.select(*[typed.alias(c) for c, typed in casts.items()], *keep,
                     (~failed).alias(flag))
