"""Scalar column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer written plainly: optional minus sign, then digits.
INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_prefix(c) -> Column:
    """First four characters of a year-first date text: the order year."""
    return F.substring(_col(c), 1, 4)


def month_prefix(c) -> Column:
    """First seven characters of a year-first date text: ``YYYY-MM``."""
    return F.substring(_col(c), 1, 7)


def day_prefix(c) -> Column:
    """First ten characters of a year-first date text: ``YYYY-MM-DD``."""
    return F.substring(_col(c), 1, 10)


def clean_status(c) -> Column:
    """Status with surrounding blanks removed and letters upper-cased;
    null when the value is null or blank."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(F.upper(trimmed))


def lenient_long(c) -> Column:
    """The text as a 64-bit integer when it is exactly a base-10 integer
    that fits; otherwise null. Blanks around the digits make it null."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def is_calendar_date(text) -> Column:
    """True when the text is a real calendar date ``YYYY-MM-DD``."""
    t = _col(text)
    return t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(t, "yyyy-MM-dd").isNotNull()


def utc_hour(ts) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time
    zone (plain epoch arithmetic, no calendar lookup)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))
