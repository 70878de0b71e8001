"""Money stays decimal until it is reported.

Decimal arithmetic is exact, so sums and half-up rounding do not depend on
the order rows arrive in.  Reports expose money as double at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column, places: int | None = None) -> Column:
    """numerator / denominator, NULL on a zero or NULL denominator; rounded
    half up (``round``, not banker's ``bround``) when ``places`` is given."""
    q = F.try_divide(numerator, denominator)
    return q if places is None else F.round(q, places)


def money(col: Column) -> Column:
    """Report a decimal amount as double."""
    return col.cast("double")
