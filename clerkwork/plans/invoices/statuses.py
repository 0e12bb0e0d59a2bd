"""Parsing and validation of the approval service's status documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.documents import parse_json_strict
from clerkwork.functions.text import parse_decimal
from clerkwork.functions.times import parse_utc_timestamp
from clerkwork.operators.rows import with_columns_once, last_per_key
from clerkwork.sources.tables import select_file_lines

RECENCY_ORDER = ["updated_at", "line_id"]

_TEXT_FIELDS = (
    "objid",
    "status",
    "provider_name",
    "invoice_number",
    "amount",
    "currency",
)
_TIMESTAMP_FIELDS = ("created_at", "accepted_at", "updated_at")
_DOCUMENT_SCHEMA = f"struct<{', '.join(f'{field}: string' for field in _TEXT_FIELDS + _TIMESTAMP_FIELDS)}>"


def parse_documents(tool_files: DataFrame) -> DataFrame:
    """Parse each status line into a ``document`` struct, setting ``reason`` if it is invalid."""
    lines = select_file_lines(tool_files, "invoice_status")
    lines = with_columns_once(
        lines, document=parse_json_strict("line_text", _DOCUMENT_SCHEMA)
    )
    reason = (
        F.when(F.isnull("document"), "UNREADABLE")
        .when(F.isnull("document.objid"), "NO_OBJID")
        .when(F.isnull("updated_at"), "BAD_UPDATE_TIME")
        .when(F.col("document.status").isin("pending", "accepted"), None)
        .otherwise("BAD_STATUS")
    )
    timestamped = with_columns_once(
        lines, updated_at=parse_utc_timestamp("document.updated_at")
    )
    return timestamped.withColumn("reason", reason)


def get_invalid_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NOT NULL").drop("document", "updated_at")


def get_valid_documents(parsed: DataFrame) -> DataFrame:
    """Return valid documents with typed columns. Unparseable amounts and timestamps become null."""
    return (
        parsed.where("reason IS NULL")
        .select(
            *(f"document.{field}" for field in _TEXT_FIELDS),
            parse_utc_timestamp("document.created_at").alias("created_at"),
            parse_utc_timestamp("document.accepted_at").alias("accepted_at"),
            *RECENCY_ORDER,
        )
        .withColumn("amount", parse_decimal("amount", "decimal(18,2)"))
    )


def get_latest_statuses(parsed: DataFrame) -> DataFrame:
    """Return the latest valid document per invoice, even if it revokes an earlier acceptance."""
    return last_per_key(get_valid_documents(parsed), ["objid"], RECENCY_ORDER).drop(
        "line_id"
    )
