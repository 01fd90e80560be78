"""UTC date and time arithmetic that is independent of the session time zone.

Instants are integer microseconds since the Unix epoch. Durations are also in microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_FIRST_MONDAY_OFFSET = 4 * DAY


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / (DAY // SECOND))
    return F.date_from_unix_date(epoch_days.cast("int"))


def week_of(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return week_of(utc_date(timestamp))


def shift_timestamp(timestamp: Column | str, duration: int) -> Column:
    """Add a duration in microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration)


def slot_start(epoch_micros: Column, width: Column | int) -> Column:
    """Floor an instant to the start of its fixed-width time slot, with slots aligned to a Monday midnight."""
    return epoch_micros - F.pmod(epoch_micros - _FIRST_MONDAY_OFFSET, width)


def mondays_between(first_day: Column, last_day: Column) -> Column:
    """Return an array of the Mondays of all weeks that overlap `first_day` to `last_day`, inclusive."""
    first_monday = F.unix_date(week_of(first_day))
    last_monday = F.unix_date(week_of(last_day))
    return F.transform(
        F.sequence(first_monday, last_monday, F.lit(7)),
        lambda day: F.date_from_unix_date(day),
    )
