"""Helpers to add columns computed by Python from one text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def add_columns(df: DataFrame, source: str, fields: dict[str, str],
                compute: Callable[[pa.Array], list[pa.Array]], rows_at_once: int | None = None) -> DataFrame:
    """Add ``fields`` (name to Spark type), computed batch by batch from ``source``.

    ``compute`` gets the source column of one Arrow batch and returns one
    array per field.  A field replaces an existing column of the same name.
    ``rows_at_once`` cuts batches into smaller ones, for results that are
    large beside their source.
    """
    kept = [c for c in df.columns if c not in fields]
    added = T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in fields.items()))
    schema = T.StructType([df.schema[c] for c in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _cut(whole, rows_at_once)):
            made = compute(batch.column(batch.schema.get_field_index(source)))
            old = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays(old + made, names=[*kept, *fields])

    return df.mapInArrow(run, schema)


def _cut(batch: pa.RecordBatch, rows: int | None) -> Iterator[pa.RecordBatch]:
    step = rows or max(len(batch), 1)
    return (batch.slice(start, step) for start in range(0, len(batch), step))


def text_key(text: Column) -> Column:
    """128 bits that name a text: rows with equal texts share all results."""
    return F.struct(F.xxhash64(text).alias("a"),
                    F.xxhash64(F.lit("salt"), text).alias("b"))
