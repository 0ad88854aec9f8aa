"""UTC date arithmetic that does not depend on the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC on ``day``."""
    return F.timestamp_seconds(F.lit(calendar.timegm(day.timetuple())))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of 24-hour days from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_DAY


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def in_year(date_col: str, year: int) -> Column:
    """Check whether a date is in ``year``, using a range to allow Parquet predicate pushdown."""
    return F.col(date_col).between(date(year, 1, 1), date(year, 12, 31))


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end``, inclusive."""
    offsets = F.sequence(F.lit(0), F.datediff(end, start))
    return F.transform(offsets, lambda offset: F.date_add(start, offset))


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month start dates covering ``start`` through ``end``, inclusive."""
    offsets = F.sequence(F.lit(0), calendar_months_between(start, end))
    return F.transform(
        offsets, lambda offset: F.add_months(F.trunc(start, "month"), offset)
    )
