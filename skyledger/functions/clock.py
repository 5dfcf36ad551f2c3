"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(micros: int | None) -> datetime | None:
    """Convert microseconds since the epoch to a UTC datetime."""
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def truncate_to_month(day: date) -> date:
    """Return the first day of the month containing ``day``."""
    return date(day.year, day.month, 1)


def month_range(start_date: date, end_date: date) -> list[date]:
    """Return the first day of every month from ``start_date`` to ``end_date``, including both months."""
    start_index, end_index = (
        day.year * 12 + day.month - 1 for day in (start_date, end_date)
    )
    return [
        date(index // 12, index % 12 + 1, 1)
        for index in range(start_index, end_index + 1)
    ]


def timestamp_lit(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(to_micros(aware_dt - EPOCH)))


def utc_midnight_lit(day: date) -> Column:
    """Return 00:00 UTC on ``day`` as a timestamp literal."""
    return timestamp_lit(datetime(day.year, day.month, day.day))


def period_index(time: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of ``duration`` between the epoch and ``time``."""
    return F.floor(F.unix_seconds(time) / duration.total_seconds())


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given :func:`period_index`."""
    return F.timestamp_micros(index * to_micros(duration))


def utc_hour(time: Column | str) -> Column:
    """Truncate ``time`` to the start of its UTC hour."""
    return period_start(period_index(time, HOUR), HOUR)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of the UTC month containing ``time``."""
    return F.trunc(utc_date(time), "month")


def utc_text(time: Column | str) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(time), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return utc_ntz.cast("string")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds. Subtracting timestamps would be affected by DST in the session time zone."""
    return F.unix_micros(end) - F.unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed minutes, rounded down."""
    return F.floor(micros_between(start, end) / to_micros(MINUTE))


def sunday_week(day: Column | str) -> Column:
    """Return the week of the year, 0 to 53. Weeks start on Sunday; days before the first Sunday are in week 0."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7)


def is_weekend(day: Column | str) -> Column:
    """Return whether ``day`` is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def date_sequence(start_date: Column, end_date: Column) -> Column:
    """Return the inclusive date range as an array, or null if ``end_date`` is null or before ``start_date``."""
    return F.when(end_date >= start_date, F.sequence(start_date, end_date))
