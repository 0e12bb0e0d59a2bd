"""Date and timestamp functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clerkwork.functions.text import ColumnOrName, full_match_or_null

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date; return null if it is invalid."""
    return full_match_or_null(text, _DATE_PATTERN).try_cast("date")


def parse_utc_timestamp(text: ColumnOrName, separator: str = " ") -> Column:
    """Parse yyyy-MM-dd<separator>HH:mm:ss as a UTC timestamp; return null if it is invalid."""
    matched = full_match_or_null(text, _DATE_PATTERN + separator + _TIME_PATTERN)
    return F.concat(matched, F.lit("Z")).try_cast("timestamp")


def to_utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    hours = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(hours * SECONDS_PER_HOUR)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def format_erp_local_time(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Format a timestamp as local time in ``time_zone``, in the ERP format yyyy-MM-dd-HH.mm.ss."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    local_ntz = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_ntz)
    return F.translate(local_ntz.cast("string"), " :", "-.")
