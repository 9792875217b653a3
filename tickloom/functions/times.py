"""Timestamp arithmetic, parsing and formatting, independent of the session time zone.

Durations are integers in microseconds, and periods are counted from the Unix epoch.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}

# Timestamp formats used in messages. A zero UTC offset is formatted as Z.
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ssXXX"
ISO_MILLISECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
_ZONED_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:\d\d)\z"


def parse_duration(text: str) -> int:
    """Parse a duration such as ``100ms``, ``30s``, ``5m``, ``1h`` or ``2d`` into microseconds."""
    match = re.fullmatch(r"(\d+)(ms|s|m|h|d)", text)
    if match is None:
        raise ValueError(
            f"not a duration: {text!r}; expected for example 100ms, 30s, 5m or 1h"
        )
    return int(match[1]) * _UNITS[match[2]]


def format_interval(duration: int) -> str:
    """Format a duration as an interval string for watermarks, triggers and time windows."""
    return f"{duration} microseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def period_index(timestamp: Column | str, interval: int) -> Column:
    """Return the index of the period of length ``interval`` that contains ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), interval)


def period_start(index: Column, interval: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_micros(index * interval)


def floor_time(timestamp: Column | str, interval: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval)))


def is_on_grid(timestamp: Column | str, interval: int) -> Column:
    """Check whether ``timestamp`` is an exact multiple of ``interval``."""
    return F.unix_micros(timestamp) % interval == 0


def shift_time(timestamp: Column | str, duration: int) -> Column:
    """Shift ``timestamp`` by a fixed duration, regardless of daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / SECOND


def order_key(time_col: str, tiebreaker: str) -> Column:
    """Build a decimal sort key that orders by timestamp, then by a 64-bit tiebreaker.

    A struct would sort the same way, but would force a sort aggregate instead of a hash aggregate.
    """
    return F.expr(
        f"CAST(unix_micros({time_col}) AS decimal(18, 0)) * {2**64}BD + {tiebreaker}"
    )


def date_of(timestamp: Column | str, utc_offset: int = 0) -> Column:
    """Return the calendar date of a timestamp at a fixed UTC offset."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp) + utc_offset, DAY).cast("int")
    )


def timestamp_literal(text: str) -> Column:
    """Create a timestamp literal from an ISO 8601 string with a UTC offset."""
    return F.lit(text).cast("timestamp")


def parse_zoned_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset; null for other formats and invalid dates."""
    return F.when(text.rlike(_ZONED_ISO_TIME), text.try_cast("timestamp"))


def format_time(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Format a timestamp as ISO 8601 with milliseconds in the given time zone.

    Uses ``to_csv``, which accepts a time zone, because ``date_format`` always uses the session's.
    """
    options = {"timeZone": time_zone, "timestampFormat": ISO_MILLISECONDS}
    return F.when(F.isnotnull(timestamp), F.to_csv(F.struct(timestamp), options))
