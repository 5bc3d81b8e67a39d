"""Time keys the forecasting jobs derive from a timestamp (session time zone UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings carry 'yyyy-MM-dd HH:mm:ss' with a space or 'T' separator and an
# optional trailing 'Z'; nothing else is a readable event time.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z?$"


def parse_event_time(text: Column) -> Column:
    """Timestamp of an event-time text, or null when it does not match the pattern."""
    normalised = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    return F.when(text.rlike(EVENT_TIME_PATTERN),
                  F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd HH:mm:ss")))


def hour_floor(ts: Column) -> Column:
    """The timestamp floored to its hour (calendar year, not week year)."""
    return F.date_trunc("hour", ts)


def hour_of_day(ts: Column) -> Column:
    """Hour of day 0-23 as an int."""
    return F.hour(ts)


def hour_text(ts: Column) -> Column:
    """Hour of day as two digits, '00'-'23'."""
    return F.date_format(ts, "HH")


def weekday_name(ts: Column) -> Column:
    """English three-letter day name, Mon..Sun."""
    return F.date_format(ts, "EEE")


def epoch_millis_minute(ts: Column) -> Column:
    """Epoch milliseconds of the timestamp floored to the minute (the window sort key)."""
    return F.unix_millis(F.date_trunc("minute", ts))


def day_hour_key(ts: Column) -> Column:
    """A 'yyyy-MM-dd:HH' label."""
    return F.date_format(ts, "yyyy-MM-dd:HH")


def epoch_seconds_ceil(ts: Column) -> Column:
    """Epoch seconds rounded up; '1970-01-01 00:00:00.000001' gives 1."""
    micros = F.unix_micros(ts)
    seconds = F.floor(micros / F.lit(1_000_000)).cast("long")
    return seconds + F.when(micros % F.lit(1_000_000) != 0, F.lit(1)).otherwise(F.lit(0))


def from_epoch_millis(ms: Column) -> Column:
    """A UTC instant from epoch milliseconds."""
    return F.timestamp_millis(ms.cast("long"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(ts)


def day_key(ts: Column, pattern: str = "dd/MM/yyyy") -> Column:
    """A date label such as 'dd/MM/yyyy' (weather) or 'MM/dd/yyyy' (prices).

    Labels are for display; joins use dates, since a day-first and a month-first
    label of the same day differ.
    """
    return F.date_format(ts, pattern)
