"""Text clean-up for codes and dimension attributes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def clean_code(col) -> Column:
    """Store and product codes: surrounding blanks removed, upper case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def capitalize_first(col) -> Column:
    """'LÁCTEOS' -> 'Lácteos': trimmed, first letter upper, rest lower."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


@pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(col) -> Column:
    """Unicode NFC form, so composed and decomposed accents compare equal.

    Spark has no built-in normaliser; this Arrow-batched helper is meant for
    dimension rows (one per product), never for fact rows.
    """
    return _nfc(F.col(col) if isinstance(col, str) else col)
