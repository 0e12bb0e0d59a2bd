"""Lookup cache that avoids repeated registry requests for the same tax ID."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.documents import parse_json_strict
from clerkwork.functions.times import parse_utc_timestamp
from clerkwork.operators.rows import with_columns_once, last_per_key
from clerkwork.plans.registry.replies import RESULT_COLUMNS
from clerkwork.sources.tables import select_file_lines

CACHE_TTL_DAYS = 30

# Maps the string fields of a cache line to column names.
_FIELD_MAPPING = {
    "Nip": "nip",
    "Status": "status",
    "Regon": "regon",
    "Krs": "krs",
    "Name": "firm_name",
    "ErrorMessage": "error_message",
}
_LINE_SCHEMA = f"struct<{', '.join(f'{field}: string' for field in _FIELD_MAPPING)}, CheckedAt: string>"
_IS_VALID_LINE = "entry.Nip IS NOT NULL AND checked_at IS NOT NULL"


def _parse_cache_lines(tool_files: DataFrame) -> DataFrame:
    lines = with_columns_once(
        select_file_lines(tool_files, "cache"),
        entry=parse_json_strict("line_text", _LINE_SCHEMA),
    )
    return with_columns_once(
        lines, checked_at=parse_utc_timestamp("entry.CheckedAt", separator="T")
    )


def load_cache(tool_files: DataFrame) -> DataFrame:
    """Return the latest entry per tax ID, or an empty DataFrame if there are no cache lines."""
    columns = (f"entry.{field} AS {column}" for field, column in _FIELD_MAPPING.items())
    entries = (
        _parse_cache_lines(tool_files)
        .where(_IS_VALID_LINE)
        .selectExpr(*columns, "checked_at", "line_id")
    )
    return last_per_key(entries, ["nip"], ["checked_at", "line_id"]).select(
        *RESULT_COLUMNS
    )


def get_malformed_lines(tool_files: DataFrame) -> DataFrame:
    return (
        _parse_cache_lines(tool_files)
        .where(f"NOT ({_IS_VALID_LINE})")
        .drop("entry", "checked_at")
    )


def is_fresh(run_time: datetime, cache_days: int = CACHE_TTL_DAYS) -> Column:
    """Check whether an entry is within the TTL, which also applies to not-found and error results.

    A naive ``run_time`` is treated as UTC.
    """
    if cache_days < 0:
        raise ValueError("the cache life must not be negative")
    as_of = run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC)
    return F.col("checked_at") >= as_of - timedelta(days=cache_days)


def route(
    candidates: DataFrame, cache: DataFrame, fresh_condition: Column
) -> DataFrame:
    """Left join candidates to the cache and add ``route``: CACHED, EXPIRED or NEW."""
    cache_status = (
        F.when(fresh_condition, "CACHED")
        .when(F.isnotnull("checked_at"), "EXPIRED")
        .otherwise("NEW")
    )
    return candidates.join(cache, "nip", "left").withColumn("route", cache_status)
