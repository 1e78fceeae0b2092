"""UTC time arithmetic based on epoch offsets, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
)

from wickline.functions.numbers import floor_to

MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Retention period for trades and minute candles, also used as the backfill lookback.
RETENTION_DAYS = 7

_FIXED_UNITS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
_CALENDAR_UNITS = ("month", "year")


def micros(span: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return span // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def epoch_ms(dt: datetime) -> int:
    """Convert ``dt`` to epoch milliseconds, rounded down."""
    return (as_utc(dt) - EPOCH) // MILLISECOND


def lookback_cutoff(as_of: datetime, days: int = RETENTION_DAYS) -> datetime:
    """Return the earliest timestamp still retained at ``as_of``. It is not aligned to a minute boundary."""
    if days < 0:
        raise ValueError(f"days must not be negative, got {days}")
    return as_utc(as_of) - days * DAY


def collect_timestamp(df: DataFrame, agg_expr: Column) -> datetime | None:
    """Collect a timestamp aggregate as a UTC datetime, regardless of the driver's time zone."""
    epoch_micros = df.agg(unix_micros(agg_expr)).first()[0]
    return (
        None if epoch_micros is None else EPOCH + timedelta(microseconds=epoch_micros)
    )


def shift(timestamp: Column | str, span: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration."""
    return timestamp_micros(unix_micros(timestamp) + micros(span))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    day_start = floor_to(unix_micros(timestamp), micros(DAY))
    return date_from_unix_date(
        call_function("div", day_start, lit(micros(DAY))).cast("int")
    )


def time_bucket(timestamp: Column | str, unit: str | timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its minute, hour, day, month, year or fixed interval."""
    if unit in _CALENDAR_UNITS:
        epoch_days = unix_date(trunc(utc_date(timestamp), unit)).cast("long")
        return timestamp_micros(epoch_days * micros(DAY))
    span = _FIXED_UNITS.get(unit, unit)
    if not isinstance(span, timedelta):
        raise ValueError(f"unknown time unit {unit!r}")
    return timestamp_micros(floor_to(unix_micros(timestamp), micros(span)))
