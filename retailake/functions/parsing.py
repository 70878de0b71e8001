"""Strict parsing of the text fields that landing files carry.

Business time is UTC-3.  Local times are parsed by appending the offset to
the text and parsing it as an instant, and business days are derived from
epoch microseconds, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Fixed offset of business time from UTC.
BUSINESS_OFFSET = "-03:00"
_OFFSET_MICROS = 3 * 3600 * 1_000_000
_DAY_MICROS = 86_400 * 1_000_000

# Accepted text shapes.
_DATE_RE = r"^\d{4}-\d{2}-\d{2}\z"
_INT_RE = r"^-?\d+$"
_DECIMAL_RE = r"^\d+(\.\d{1,2})?$"
_ISO_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_ZONE_RE = r"(Z|[+-]\d{2}:\d{2})$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_date(col, fmt: str = "yyyy-MM-dd") -> Column:
    """Date from text in exactly ``yyyy-MM-dd`` form, else NULL.

    Impossible days ('2024-02-30'), other layouts ('31/12/2024'), empty text
    and text with surrounding blanks all give NULL.
    """
    c = _c(col)
    # The cast reads the usual layout in less than half the time of a pattern.
    day = c.try_cast("date") if fmt == "yyyy-MM-dd" else F.try_to_date(c, fmt)
    return F.when(c.rlike(_DATE_RE), day)


def parse_int_text(col) -> Column:
    """Integer from an optional minus sign and digits, blanks around ignored."""
    t = F.trim(_c(col))
    return F.when(t.rlike(_INT_RE), t.try_cast("int"))


def parse_decimal_text(col, precision: int = 10, scale: int = 2) -> Column:
    """Decimal from digits with an optional '.' and 1-2 decimals, else NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(_DECIMAL_RE), t.try_cast(f"decimal({precision},{scale})"))


def parse_local_timestamp(col, fmt: str, offset: str = BUSINESS_OFFSET) -> Column:
    """Instant from local time text in pattern ``fmt`` at a fixed UTC offset."""
    return F.try_to_timestamp(F.concat(_c(col), F.lit(" " + offset)),
                              F.lit(fmt + " XXX"))


def parse_iso_event_time(col, offset: str = BUSINESS_OFFSET) -> Column:
    """Instant from ISO text with an offset or 'Z'; text without zone is local.

    Both ``yyyy-MM-ddTHH:mm:ss`` and ``yyyy-MM-dd HH:mm:ss`` are accepted,
    with optional fractional seconds; anything else gives NULL.
    """
    t = _c(col)
    zoned = F.when(t.rlike(_ZONE_RE), t).otherwise(F.concat(t, F.lit(offset)))
    return F.when(t.rlike(_ISO_RE), zoned.try_cast("timestamp"))


def _local_micros(ts, offset_micros: int = _OFFSET_MICROS) -> Column:
    return F.unix_micros(_c(ts)) - F.lit(offset_micros)


def business_day(ts) -> Column:
    """Calendar day of an instant in business time (UTC-3)."""
    return F.date_from_unix_date(
        F.floor(_local_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def local_hour(ts) -> Column:
    """Hour of day, 0-23, of an instant in business time (UTC-3)."""
    return F.pmod(F.floor(_local_micros(ts) / F.lit(3600 * 1_000_000)), F.lit(24)).cast("int")
