"""Arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_from_unix_date, lit, pmod, trunc

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def micros(value: int) -> Column:
    """Return a timestamp or duration in microseconds as a 64-bit literal."""
    return lit(value).cast("long")


def whole_units(duration: Column, unit: int | Column) -> Column:
    """Divide `duration` by `unit`, truncating toward zero. Integer division avoids a conversion to double."""
    return call_function("div", duration, lit(unit))


def floor_to(timestamp: Column, unit: int) -> Column:
    """Round `timestamp` down to a multiple of `unit`. Also correct for timestamps before 1970."""
    return timestamp - pmod(timestamp, micros(unit))


def ceil_to(timestamp: Column, unit: int) -> Column:
    """Round `timestamp` up to a multiple of `unit`."""
    return timestamp + pmod(-timestamp, micros(unit))


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(whole_units(floor_to(timestamp, DAY), DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    return trunc(date, "week")
