"""Streaming ingestion of invoice status documents from the approval service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clerkwork.plans.invoices import statuses
from clerkwork.sinks.store import Store, Transaction
from clerkwork.sources.schemas import SCHEMAS
from clerkwork.streaming.feeds import Feed, start_idempotent_stream


def stream_statuses(store: Store, feed: Feed) -> StreamingQuery:
    """Upsert each invoice's latest status into ``statuses`` and append invalid lines to ``quarantine``."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        parsed_df = statuses.parse_documents(batch_df)
        transaction.append("quarantine", statuses.get_invalid_documents(parsed_df))
        valid_df = statuses.get_valid_documents(parsed_df).withColumn(
            "documents", F.lit(1)
        )
        transaction.merge("statuses", valid_df, ["objid"], _aggregate_latest_status)

    return start_idempotent_stream(
        feed, feed.read(store.spark, SCHEMAS["tool_files"]), store, process_batch
    )


def _aggregate_latest_status(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*statuses.RECENCY_ORDER, "status")).alias("latest")
    return (
        rows.groupBy("objid")
        .agg(latest, F.sum("documents").alias("documents"))
        .select(
            "objid", "latest.line_id", "latest.status", "latest.updated_at", "documents"
        )
    )
