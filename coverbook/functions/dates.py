"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    quarter,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    year,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROS_PER_DAY = 86_400_000_000


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (as_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return timestamp_micros(lit(to_micros(dt)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date(
        call_function("div", midnight_micros, lit(_MICROS_PER_DAY)).cast("int")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def quarter_number(date_col: Column | str) -> Column:
    """Return a sequential calendar quarter index, for computing differences between quarters."""
    return year(date_col) * 4 + quarter(date_col)


def period_number(date_col: Column | str, period_days: int) -> Column:
    """Bucket dates into fixed periods of ``period_days`` days and return the sequential period index."""
    return floor(unix_date(date_col) / period_days)
