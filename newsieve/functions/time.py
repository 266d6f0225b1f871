"""Date and time arithmetic on epoch values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    format_string,
    lit,
    month,
    timestamp_micros,
    unix_micros,
    year,
)

MILLIS_PER_DAY = 86_400_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def period_index(epoch_time: Column, period: int) -> Column:
    """Compute ``floor(epoch_time / period)`` exactly for all 64-bit values."""
    return call_function("div", epoch_time, lit(period)) - (
        epoch_time % period < 0
    ).cast("int")


def utc_month(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``YYYY-MM`` in UTC. Supports the years 1 to 9999."""
    day = date_from_unix_date(period_index(epoch_ms, MILLIS_PER_DAY).cast("int"))
    return format_string("%04d-%02d", year(day), month(day))


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(
        period_index(unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )
