"""UTC date and time arithmetic that is independent of the session time zone.

Timestamps are stored as ``timestamp_ntz`` values in UTC. Casting them to ``timestamp``, as ``date_trunc``
does implicitly, would interpret them in the session time zone, so these helpers use epoch offsets instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    try_multiply,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR
SECONDS_PER_HOUR = 3_600


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def _floor_to_units(epoch_ms: Column, unit_ms: int) -> Column:
    return call_function("div", epoch_ms - pmod(epoch_ms, lit(unit_ms)), lit(unit_ms))


def utc_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(
        _floor_to_units(epoch_ms, MILLIS_PER_DAY).try_cast("int")
    )


def epoch_ms_to_utc_hour(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a ``timestamp`` truncated to the UTC hour, or null on overflow."""
    return timestamp_micros(
        try_multiply(
            _floor_to_units(epoch_ms, MILLIS_PER_HOUR), lit(MILLIS_PER_HOUR * 1000)
        )
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz``, or a date at midnight, to epoch microseconds."""
    return call_function(
        "div", timestamp.cast("timestamp_ntz") - _epoch(), _microsecond()
    )


def interval_start(timestamp: Column, seconds: int) -> Column:
    """Round a UTC ``timestamp_ntz`` down to the start of its epoch-aligned interval of length ``seconds``."""
    return timestamp - _microsecond() * pmod(
        epoch_micros(timestamp), lit(seconds * MICROS_PER_SECOND)
    )


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` type required by watermarks and windows."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(instant), _epoch())
