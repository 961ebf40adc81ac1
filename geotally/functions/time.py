"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_DAY = 86_400
# The greatest day number of a date and second of a timestamp, which counts microseconds.
_MOST_DAYS = (1 << 31) - 1
_MOST_SECONDS = 9_223_372_036_854

# 'YYYY-MM-DD HH:MM:SS', optionally followed by a fraction.
_TAKEN_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_day(seconds: Column) -> Column:
    """UTC calendar date of a BIGINT count of epoch seconds; null beyond what a date holds."""
    days = F.floor(seconds / F.lit(_SECONDS_PER_DAY))
    return F.when(days.between(-_MOST_DAYS - 1, _MOST_DAYS), F.date_from_unix_date(days.cast("int")))


def epoch_timestamp(seconds: Column) -> Column:
    """Timestamp of a BIGINT count of epoch seconds; null beyond what a timestamp holds."""
    return F.when(seconds.between(-_MOST_SECONDS, _MOST_SECONDS), F.timestamp_seconds(seconds))


def taken_month(raw: Column) -> Column:
    """'YYYY-MM' of a date-taken field, or null when it is not a usable date.

    The field must have the form 'YYYY-MM-DD HH:MM:SS' with an optional
    fraction, the date must exist in the calendar and the year must not be
    0000.
    """
    date_part = F.substring(raw, 1, 10)
    valid = (
        raw.rlike(_TAKEN_PATTERN)
        & (F.substring(raw, 1, 4) != "0000")
        & F.try_to_timestamp(date_part, F.lit("yyyy-MM-dd")).isNotNull()
    )
    return F.when(valid, F.substring(raw, 1, 7))


def taken_second(raw: Column) -> Column:
    """The date and time of a date-taken field to the second, read as UTC, or null when it is not usable.

    The rules are those of :func:`taken_month`; the time must exist too.
    """
    day = F.substring(raw, 1, 10).try_cast("date")
    usable = raw.rlike(_TAKEN_PATTERN) & (F.substring(raw, 1, 4) != "0000") & day.isNotNull()
    hour, minute, second = (F.substring(raw, start, 2).try_cast("int") for start in (12, 15, 18))
    seconds = F.unix_date(day).cast("long") * _SECONDS_PER_DAY + hour * 3600 + minute * 60 + second
    return F.when(usable & (hour < 24) & (minute < 60) & (second < 60), F.timestamp_seconds(seconds))
