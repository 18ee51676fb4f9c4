"""Epoch, date and week helpers. All use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Epoch seconds of 10000-01-01. Values outside 1970 to 9999 indicate wrong units or faulty clocks.
_EPOCH_SECONDS_UPPER_BOUND = 253_402_300_800


def _is_valid_epoch(epoch: Column, units_per_second: int = 1) -> Column:
    return (epoch >= 0) & (epoch < _EPOCH_SECONDS_UPPER_BOUND * units_per_second)


def time_from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to whole seconds; null outside the years 1970 to 9999."""
    return F.when(_is_valid_epoch(seconds), F.timestamp_seconds(seconds.cast("bigint")))


def time_from_fractional_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp rounded to the nearest microsecond; null outside the years 1970 to 9999."""
    micros = F.floor(seconds) * MICROS_PER_SECOND + F.rint(
        seconds % 1 * MICROS_PER_SECOND
    ).cast("bigint")
    return F.when(_is_valid_epoch(seconds), F.timestamp_micros(micros))


def time_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1970 to 9999."""
    return F.when(_is_valid_epoch(millis, 1000), F.timestamp_millis(millis))


def time_bucket_index(time: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width `seconds` that contains `time`."""
    return F.floor(F.unix_seconds(time) / seconds)


def time_bucket_start(time: Column | str, seconds: int) -> Column:
    """Round `time` down to the nearest multiple of `seconds`."""
    return F.timestamp_seconds(time_bucket_index(time, seconds) * seconds)


def add_duration(time: Column | str, seconds: int = 0, micros: int = 0) -> Column:
    """Add an exact duration to `time`."""
    return F.timestamp_micros(
        F.unix_micros(time) + (seconds * MICROS_PER_SECOND + micros)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference between two timestamps after truncating each to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference between two timestamps in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at 00:00 UTC on `date`."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * DAY)


def start_of_week(date: Column) -> Column:
    """Return the Monday of the week containing `date`."""
    return F.date_sub(date, F.weekday(date))


def _week_label(year: Column, date: Column) -> Column:
    return F.concat(year.cast("string"), F.lit("-"), F.weekofyear(date).cast("string"))


def week_part(date: Column) -> Column:
    """Build a partition value from the calendar year and ISO week: 2023-01-01 gives '2023-52'."""
    return _week_label(F.year(date), date)


def iso_week(date: Column) -> Column:
    """Build a label from the week-based year and ISO week: 2023-01-01 gives '2022-52'."""
    return _week_label(F.extract(F.lit("YEAROFWEEK"), date), date)
