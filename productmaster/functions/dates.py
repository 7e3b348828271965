"""Calendar helpers that work on UTC instants whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def start_of_next_month_micros(month: Column) -> Column:
    """Microseconds since the epoch of the first UTC instant of the month after ``month``."""
    return F.unix_date(F.add_months(F.trunc(month, "month"), 1)).cast("long") * F.lit(MICROS_PER_DAY)
