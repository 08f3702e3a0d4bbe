"""Instants, local calendar fields and elapsed time as Spark column expressions.

Source timestamps are text with an offset ('2025-09-30 21:30:00-03:00' or
'2025-10-01T00:30:00Z'). They are read as instants. Calendar fields (month, local date)
are taken in the dealer's zone without touching the session time zone, and elapsed time
is real time in seconds, so a span across a daylight-saving change is not a whole day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date-time text with a mandatory offset or Z
_INSTANT_TEXT = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\s*(Z|z|[+-]\d{2}(:?\d{2})?)\s*$"


def is_instant_text(col: Column) -> Column:
    """True when the text is a date-time that exists and carries an offset or Z."""
    return F.coalesce(parse_instant(col).isNotNull(), F.lit(False))


def parse_instant(col: Column) -> Column:
    """Read offset-carrying text as an instant; anything else gives null."""
    return F.when(col.rlike(_INSTANT_TEXT), F.try_to_timestamp(F.trim(col)))


def local_wall_clock(ts: Column, zone: str) -> Column:
    """Wall-clock time of an instant in `zone`, as TIMESTAMP_NTZ (session zone independent)."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def local_month(ts: Column, zone: str) -> Column:
    """'YYYY-MM' of an instant in the dealer's zone."""
    return F.date_format(local_wall_clock(ts, zone), "yyyy-MM")


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of an instant in the dealer's zone."""
    return F.to_date(local_wall_clock(ts, zone))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Real seconds from start to end (may be negative)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def elapsed_days(start: Column, end: Column, digits: int | None = 2) -> Column:
    """Real elapsed days, rounded half away from zero unless digits is None."""
    days = (F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000.0)
    return days if digits is None else F.round(days, digits)


def elapsed_hours(start: Column, end: Column, digits: int | None = 2) -> Column:
    """Real elapsed hours, rounded half away from zero unless digits is None."""
    hours = (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)
    return hours if digits is None else F.round(hours, digits)
