"""Helpers for UTC timestamps stored as `timestamp_ntz`.

Spark's `date_trunc`, `date_format` and `timestampdiff` convert `timestamp_ntz` values through the session
time zone, which shifts those that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    ltrim,
    make_dt_interval,
    overlay,
    substr,
    trunc,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

_EPOCH = datetime(1970, 1, 1)

_WHITESPACE = " \t\r\n"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# ISO-8601 extended format: a date, optionally with a time (minute precision or finer) and an optional offset.
_ISO_TIMESTAMP_PATTERN = rf"\A[{_WHITESPACE}]*{_DATE_PATTERN}([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?[{_WHITESPACE}]*\z"

# The subset that pollers write: times include seconds, with at most six fractional digits.
_POLLER_TIMESTAMP_PATTERN = (
    rf"\A *{_DATE_PATTERN}([T ]\d\d:\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?)? *\z"
)

_PATH_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S%f"
_MINUTE_PREFIX_LENGTH = len("yyyy-MM-ddTHH:mm")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return as_utc(datetime.now(UTC))


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def format_path_timestamp(dt: datetime) -> str:
    """Format `dt` as a UTC timestamp string for use in folder names."""
    return as_utc(dt).strftime(_PATH_TIMESTAMP_FORMAT)


def parse_path_timestamp(timestamp_str: str) -> datetime:
    """Parse a string produced by `format_path_timestamp`."""
    return datetime.strptime(timestamp_str, _PATH_TIMESTAMP_FORMAT)


def utc_literal(dt: datetime) -> Column:
    """Return `dt` as a UTC `timestamp_ntz` literal."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def instant_to_utc(instant: Column) -> Column:
    """Convert a `timestamp_ltz` column to UTC `timestamp_ntz`."""
    return utc_literal(_EPOCH) + unix_micros(instant) * lit(timedelta(microseconds=1))


def parse_utc(text: Column, *, strict: bool = False) -> Column:
    """Parse ISO-8601 text as a UTC timestamp, returning null for invalid input.

    Surrounding whitespace is ignored. An offset is applied if present; otherwise UTC is assumed.
    With `strict`, only the formats that pollers write are accepted.
    """
    trimmed = ltrim(text, lit(_WHITESPACE))
    suffix = substr(trimmed, lit(_MINUTE_PREFIX_LENGTH + 1))
    has_offset = suffix.contains("+") | suffix.contains("Z") | suffix.contains("-")
    # Spark only parses an offset that follows a seconds field.
    with_seconds = when(suffix.startswith(":"), text).otherwise(
        overlay(trimmed, lit(":00"), _MINUTE_PREFIX_LENGTH + 1, 0)
    )
    parsed = when(
        has_offset, instant_to_utc(with_seconds.try_cast("timestamp_ltz"))
    ).otherwise(text.try_cast("timestamp_ntz"))
    return when(
        text.rlike(_POLLER_TIMESTAMP_PATTERN if strict else _ISO_TIMESTAMP_PATTERN),
        parsed,
    )


def coerce_utc(value: Column, data_type: DataType) -> Column:
    """Convert a `data_type` column to UTC timestamps. Naive values are assumed UTC; invalid values become null."""
    if isinstance(data_type, TimestampNTZType | DateType):
        return value.cast("timestamp_ntz")
    if isinstance(data_type, TimestampType):
        return instant_to_utc(value)
    return parse_utc(value.cast("string"))


def to_utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return time.cast("date")


def start_of_week(time: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(to_utc_date(time), "week")


def start_of_day(day: Column) -> Column:
    """Return the timestamp at the start of the given date."""
    return day.cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    """Truncate a UTC timestamp to the hour."""
    return start_of_day(to_utc_date(time)) + make_dt_interval(hours=hour(time))


def reverse_time_key(time: Column) -> Column:
    """Return a reverse chronological sort key, so that `max` selects the earliest timestamp."""
    return utc_literal(_EPOCH) - time


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    day = to_utc_date(time)
    return unix_date(day).cast("long") * 86_400 + (time - start_of_day(day)).cast(
        "long"
    )
