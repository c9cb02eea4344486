"""Column expressions shared by the reports: date prefixes, status cleaning,
lenient number parsing and date validation. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from ledgerline.functions.columns import (
    clean_status,
    day_prefix,
    is_calendar_date,
    lenient_long,
    month_prefix,
    utc_hour,
    year_prefix,
)

__all__ = [
    "clean_status",
    "day_prefix",
    "is_calendar_date",
    "lenient_long",
    "month_prefix",
    "utc_hour",
    "year_prefix",
]
