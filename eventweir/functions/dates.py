"""Detect and parse date and datetime strings, and convert them to the warehouse time zone.

Timestamps are ``timestamp_ntz`` throughout: broker timestamps are in UTC, stored datetimes are in local time.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    convert_timezone,
    current_timestamp,
    expr,
    last_day,
    lit,
    pmod,
    regexp_substr,
    substring,
    timestamp_micros,
    to_timestamp_ntz,
    unix_micros,
    when,
    year,
)

from eventweir.functions.columns import ColumnOrName, full_match

LOCAL_ZONE = "America/Sao_Paulo"

# Accepted formats: ISO 8601 with an offset, or a space-separated local datetime without one. Any day up to 31
# is accepted and later clamped to the end of the month; 24:00:00 is midnight of the next day.
DATE_PATTERN = "(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIME = rf"(?:{TIME_PATTERN}|24:00:00(?!\.[0-9]*[1-9]))"
_OFFSET = "(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
DATETIME_PATTERN = rf"{DATE_PATTERN}(?:T{_TIME}(?:\.[0-9]{{1,9}})?{_OFFSET}| {_TIME}(?:\.[0-9]{{3,6}})?)"

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def is_date(text: ColumnOrName) -> Column:
    """Check whether a string matches ``yyyy-MM-dd``."""
    return full_match(text, DATE_PATTERN)


def is_datetime(text: ColumnOrName) -> Column:
    """Check whether a string matches one of the accepted datetime formats."""
    return full_match(text, DATETIME_PATTERN)


def infer_string_type(text: ColumnOrName) -> Column:
    """Infer the column type of a string value: DATETIME, DATE or STRING."""
    return (
        when(is_datetime(text), "DATETIME")
        .when(is_date(text), "DATE")
        .otherwise("STRING")
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse the date part of a date or datetime string, clamping the day to the end of the month."""
    exact_date, month_start = (
        substring(text, 1, length).try_cast("date") for length in (10, 7)
    )
    return coalesce(exact_date, last_day(month_start))


def parse_datetime(text: ColumnOrName) -> Column:
    """Parse a string accepted by ``is_datetime`` into local time, truncated to the second."""
    time_of_day = substring(text, 12, 8).try_cast("interval hour to second")
    source_zone = coalesce(regexp_substr(text, lit("Z$|[+-]..:..$")), lit(LOCAL_ZONE))
    return convert_timezone(
        source_zone, lit(LOCAL_ZONE), to_timestamp_ntz(parse_date(text)) + time_of_day
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``. Avoids ``date_format``, which uses the session time zone."""
    return substring(timestamp.cast("string"), 1, 19)


def to_local(utc: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time."""
    return convert_timezone(lit("UTC"), lit(LOCAL_ZONE), utc)


def from_local(local: ColumnOrName) -> Column:
    """Convert a local timestamp to UTC."""
    return convert_timezone(lit(LOCAL_ZONE), lit("UTC"), local)


def processing_time(utc: ColumnOrName) -> Column:
    """Format a row's UTC processing time as a local timestamp string."""
    return format_timestamp(to_local(utc))


def epoch_to_local(seconds: Column) -> Column:
    """Format epoch seconds as local time. Return null outside the years 1900-9999, e.g. for epoch milliseconds."""
    bounded_seconds = when(seconds.between(-(10**12), 10**12), seconds)
    local = to_local(timestamp_literal(_EPOCH) + bounded_seconds * timedelta(seconds=1))
    return when(year(local).between(1900, 9999), format_timestamp(local))


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp_ltz``, such as a broker timestamp, to a UTC ``timestamp_ntz``."""
    return timestamp_literal(_EPOCH) + unix_micros(instant) * _MICROSECOND


def to_instant(utc: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp_ltz`` that watermarks require."""
    return timestamp_micros(
        _integer_divide(utc - timestamp_literal(_EPOCH), _MICROSECOND)
    )


def now() -> Column:
    """Return the current UTC time. In a stream this is the micro-batch timestamp, which is stable across retries."""
    return from_instant(current_timestamp())


def time_slot_index(
    timestamp: Column, width: timedelta, origin: Column | None = None
) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from ``origin`` (default: year 1)."""
    return _integer_divide(
        timestamp - (timestamp_literal(datetime.min) if origin is None else origin),
        width,
    )


def truncate_timestamp(timestamp: Column, width: timedelta) -> Column:
    """Truncate a timestamp to a multiple of ``width``. Avoids ``date_trunc``, which uses the session time zone."""
    return timestamp_literal(datetime.min) + time_slot_index(timestamp, width) * width


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    micros = _integer_divide(end - start, _MICROSECOND)
    return call_function("div", micros - pmod(micros, 1000), lit(1000))


def _integer_divide(duration: Column, unit: timedelta) -> Column:
    return call_function("div", duration, lit(unit))
