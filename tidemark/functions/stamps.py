"""Conversions between epoch milliseconds, UTC timestamps and ISO-8601 strings.

Timestamps are `timestamp_ntz` values interpreted as UTC. `date_format`, `date_trunc` and `unix_millis`
convert such values through the session time zone, which shifts any that fall in a daylight-saving gap,
so this module uses plain arithmetic instead.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Inclusive epoch millisecond bounds for the years 1 to 9999.
MIN_EPOCH_MS = (datetime.min - EPOCH) // MILLISECOND
MAX_EPOCH_MS = (datetime.max - EPOCH) // MILLISECOND

_EPOCH_PATTERN = r"\A-?\d+(\.\d+)?\z"
_ISO_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)


def as_utc(timestamp: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    return as_utc(datetime.now(UTC))


def to_epoch_ms(timestamp: datetime) -> int:
    return (as_utc(timestamp) - EPOCH) // MILLISECOND


def to_iso_text(timestamp: datetime) -> str:
    return as_utc(timestamp).isoformat(timespec="milliseconds") + "Z"


def timestamp_literal(timestamp: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(timestamp).isoformat()}'")


def is_valid_epoch_ms(epoch_ms: Column) -> Column:
    """Check whether epoch milliseconds fall within the years 1 to 9999. Returns false for null."""
    return epoch_ms.isNotNull() & epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null if the value is null or out of range."""
    return F.when(
        is_valid_epoch_ms(epoch_ms),
        F.timestamp_add("MILLISECOND", epoch_ms, timestamp_literal(EPOCH)),
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC timestamp to epoch microseconds."""
    return (
        (timestamp - timestamp_literal(EPOCH)).cast("decimal(19, 6)") * 1_000_000
    ).cast("bigint")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def iso_utc_millis(timestamp: Column) -> Column:
    """A UTC time as text with exactly three fraction digits, like 2024-01-01T00:00:00.120Z."""
    text = timestamp.cast("string")
    fraction = F.rpad(F.substring(text, 21, 3), 3, "0")
    return F.concat(
        F.substring(text, 1, 10),
        F.lit("T"),
        F.substring(text, 12, 8),
        F.lit("."),
        fraction,
        F.lit("Z"),
    )


def parse_epoch_text(text: Column) -> Column:
    """Parse a plain decimal string as epoch milliseconds, truncating the fraction. Returns null for other input."""
    return F.when(
        text.rlike(_EPOCH_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_iso_text(text: Column) -> Column:
    """Parse an ISO-8601 string to epoch milliseconds, or null if invalid. Assumes UTC when there is no offset."""
    local_time = F.regexp_extract(text, r"\A.{19}(\.\d{1,3})?", 0).try_cast(
        "timestamp_ntz"
    )
    offset = F.regexp_substr(text, F.lit(r"[+-]\d\d:\d\d\z")).try_cast(
        "interval hour to minute"
    )
    offset_ms = F.coalesce(offset.cast("bigint"), F.lit(0)) * 60_000
    return F.when(
        text.rlike(_ISO_PATTERN), floor_div(epoch_micros(local_time), 1000) - offset_ms
    )


def next_poll_time(timestamp: Column, minute: int) -> Column:
    """Return the first poll time at or after `timestamp`, given hourly polls at `minute` past the hour."""
    wait_micros = F.pmod(
        minute * MICROS_PER_MINUTE - epoch_micros(timestamp), F.lit(MICROS_PER_HOUR)
    )
    return F.timestamp_add("MICROSECOND", wait_micros, timestamp)


def month_start(timestamp: Column) -> Column:
    """Truncate a UTC timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")
