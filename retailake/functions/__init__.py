"""Column expressions shared by the operators.

All of them are built from Spark built-ins so they stay inside whole-stage
code generation; the one exception is Unicode normalisation, which Spark has
no built-in for and which runs as an Arrow-batched pandas UDF on dimension
rows only.
"""

from retailake.functions.parsing import (
    BUSINESS_OFFSET,
    business_day,
    local_hour,
    parse_decimal_text,
    parse_int_text,
    parse_local_timestamp,
    parse_iso_event_time,
    strict_date,
)
from retailake.functions.money import money, ratio
from retailake.functions.text import capitalize_first, clean_code, nfc
from retailake.functions.ids import digest

__all__ = [
    "BUSINESS_OFFSET", "business_day", "local_hour", "parse_decimal_text",
    "parse_int_text", "parse_local_timestamp", "parse_iso_event_time",
    "strict_date", "money", "ratio", "capitalize_first",
    "clean_code", "nfc", "digest",
]
