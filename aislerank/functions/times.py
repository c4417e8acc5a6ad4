"""Date and timestamp expressions. Days and months use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    isnotnull,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    regexp_replace,
    timestamp_millis,
    trunc,
    unix_micros,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
HOUR_MICROS = 1000 * HOUR_MS
DAY_MICROS = 24 * HOUR_MICROS

TIME_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_OFFSET = "(?:Z|[+-][0-9]{2}:[0-9]{2})"
_TIME_TEXT = rf"(?U)\A\s*+({_DATE}(?:{_CLOCK}{_OFFSET}?)?)\s*+\z"


def parse_timestamp(text: Column | str, strict: bool = False) -> Column:
    """Parse an ISO-8601 date, or a datetime with an optional offset. Values without an offset are treated as UTC.

    Malformed strings and invalid dates return null, or raise an error if ``strict`` is set.
    """
    well_formed = regexp_extract(text, _TIME_TEXT, 1)
    with_time = regexp_replace(well_formed, r"^.{10}$", "$0 00:00:00")
    parsed = regexp_replace(with_time, r"^.{19}[.0-9]*$", "$0Z").try_cast("timestamp")
    if not strict:
        return parsed
    return coalesce(
        parsed,
        when(isnotnull(text), raise_error(concat(lit("Unreadable time: "), text))),
    )


def is_unreadable_time(text: Column | str) -> Column:
    """Check whether a string fails to parse as a timestamp. Nulls count as missing and return false."""
    return isnotnull(text) & parse_timestamp(text).isNull()


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert Unix epoch milliseconds to a timestamp."""
    return timestamp_millis(millis)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounding down, so a difference of -1 hour returns -1."""
    return floor_div(unix_micros(end) - unix_micros(start), DAY_MICROS)


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(moment), DAY_MICROS).cast("int"))


def utc_month(moment: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(moment), "month")
