"""Deterministic row identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*parts) -> Column:
    """Hex SHA-256 of the parts, each rendered as text with a NULL marker.

    The same natural key gives the same id on every rerun and on every
    machine, unlike a random UUID or an engine-specific hash.
    """
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"),
                       F.lit("␀")) for p in parts]
    return F.sha2(F.concat_ws("␟", *cols), 256)
