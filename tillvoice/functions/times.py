"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp formats for events and validation run keys.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
RUN_TIME_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS'Z'"

PERIODS = ("day", "week", "month", "quarter", "year")


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def format_utc(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because, unlike ``date_format``, it accepts a time zone option."""
    return F.when(
        timestamp.isNotNull(),
        F.to_csv(F.struct(timestamp), {"timeZone": "UTC", "timestampFormat": pattern}),
    )


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its UTC-aligned interval, such as the hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_microseconds(interval))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    one_day = timedelta(days=1)
    return F.date_from_unix_date(
        (F.unix_seconds(floor_time(timestamp, one_day)) / one_day.total_seconds()).cast(
            "int"
        )
    )


def period_start(date: Column | str, period: str) -> Column:
    """Truncate a date to the first day of its period. Weeks start on Monday."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")
    return F.to_date(date) if period == "day" else F.trunc(date, period)
