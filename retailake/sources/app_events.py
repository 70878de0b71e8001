"""Mobile-app events: JSON payloads from the message stream.

Each row carries an increasing ``offset``, the arrival instant and the raw
JSON payload.  Parsing keeps every row: a payload that is not a JSON object
is flagged ``corrupto`` and its parsed fields are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailake.functions import parse_int_text, parse_iso_event_time

#: Payload fields read as text; typed afterwards so that one odd value
#: (a price sent as a string, say) never voids the whole record.
PAYLOAD_FIELDS = ("event_id", "timestamp", "event_type", "product_id", "quantity", "price",
                  "user_id", "session_id", "ciudad")
_CORRUPT = "_corrupt_record"
PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS]
                              + [T.StructField(_CORRUPT, T.StringType())])

PARSED_COLUMNS = ("offset", "received_at", "event_id", "event_time", "event_type", "product_id",
                  "quantity", "price", "user_id", "session_id", "ciudad", "corrupto", "payload")


def read_json_events(spark: SparkSession, root: str, schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """JSON-lines event files under ``root`` with optional or missing fields.

    Every declared field is read (missing ones as NULL); malformed lines are
    kept whole in ``_corrupt_record`` instead of failing the read.
    """
    return (spark.read.schema(schema).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", _CORRUPT).option("recursiveFileLookup", "true")
            .json(root).withColumn("archivo", F.col("_metadata.file_path")))


def parse_events(raw: DataFrame) -> DataFrame:
    """Typed app events, one row per input row (redeliveries stay)."""
    j = F.from_json(F.col("payload"), PAYLOAD_SCHEMA,
                    {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    parsed = raw.withColumn("_j", j)
    corrupt = F.col("_j").isNull() | F.col(f"_j.{_CORRUPT}").isNotNull()
    ok = ~corrupt

    def field(name, expr=None):
        value = F.col(f"_j.{name}") if expr is None else expr
        return F.when(ok, value)

    return parsed.select(
        "offset", "received_at",
        field("event_id").alias("event_id"),
        field("timestamp", parse_iso_event_time(F.col("_j.timestamp"))).alias("event_time"),
        field("event_type").alias("event_type"),
        field("product_id").alias("product_id"),
        field("quantity", parse_int_text(F.col("_j.quantity"))).alias("quantity"),
        field("price", F.trim(F.col("_j.price")).try_cast("decimal(10,2)")).alias("price"),
        field("user_id").alias("user_id"),
        field("session_id").alias("session_id"),
        field("ciudad").alias("ciudad"),
        corrupt.alias("corrupto"),
        "payload")


def first_delivery(events: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event id: the earliest offset wins; rows without id stay.

    One aggregate (min_by over the offset), so redeliveries collapse map-side
    before the shuffle; a row without id is grouped by its own offset and so
    stays on its own.
    """
    cols = [c for c in events.columns if c not in (key, "offset")]
    group = F.struct(F.col(key), F.when(F.col(key).isNull(), F.col("offset")).alias("_o"))
    return (events.groupBy(group.alias("_g"))
            .agg(F.min("offset").alias("offset"),
                 F.min_by(F.struct(*cols), F.col("offset")).alias("_r"))
            .select(F.col(f"_g.{key}").alias(key), "offset", "_r.*")
            .select(*events.columns))
