"""UTC date arithmetic and ISO 8601 parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    lpad,
    octet_length,
    pmod,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000

_HOURS_MINUTES_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d([T ]{_HOURS_MINUTES_PATTERN}:[0-5]\d(\.\d+)?(Z|[+-]{_HOURS_MINUTES_PATTERN})?)?\z"
_DATE_LENGTH = len("YYYY-MM-DD")
_OFFSET_LENGTH = len("+hh:mm")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the Unix epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC-aligned period of ``period_seconds``."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset. Return null for any other input.

    A plain cast would also accept a bare year or a time of day, would apply the session time zone, and does not
    support offsets beyond 18 hours.
    """
    suffix = substring(text, -_OFFSET_LENGTH, _OFFSET_LENGTH)
    sign = when(suffix.startswith("+"), 1).when(suffix.startswith("-"), -1)
    hours, minutes = (substring(suffix, start, 2).try_cast("long") for start in (2, 5))
    local_micros = unix_micros(
        _parse_as_utc(left(text, length(text) - _OFFSET_LENGTH), "Z")
    )
    return (
        when(~text.rlike(_ISO_TIMESTAMP_PATTERN), None)
        .when(text.endswith("Z"), _parse_as_utc(text, ""))
        .when(octet_length(text) == _DATE_LENGTH, _parse_as_utc(text, "T00:00:00Z"))
        .when(sign.isNull(), _parse_as_utc(text, "Z"))
        .otherwise(
            timestamp_micros(
                local_micros
                - sign * (hours * HOUR + minutes * MINUTE) * MICROS_PER_SECOND
            )
        )
    )


def _parse_as_utc(text: Column, suffix: str) -> Column:
    return concat(text, lit(suffix)).try_cast("timestamp")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ss.ffffff+00:00``, omitting the fractional seconds when zero."""
    second_of_day = pmod(unix_seconds(timestamp), lit(DAY))
    time_parts = [
        floor(second_of_day / HOUR),
        floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    ]
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    return concat(
        utc_date(timestamp).cast("string"),
        lit("T"),
        concat_ws(":", *[lpad(part.cast("string"), 2, "0") for part in time_parts]),
        when(
            micros > 0, concat(lit("."), lpad(micros.cast("string"), 6, "0"))
        ).otherwise(""),
        lit("+00:00"),
    )
