"""Streaming job for company registry responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clerkwork.operators.joins import distinct_keys
from clerkwork.operators.scratch import materialize
from clerkwork.plans.registry import replies
from clerkwork.sinks.store import Store, Transaction
from clerkwork.sources.schemas import SCHEMAS
from clerkwork.streaming.feeds import Feed, start_idempotent_stream


def stream_results(store: Store, feed: Feed) -> StreamingQuery:
    """Upsert the current result for each tax id into ``results``.

    The latest ``searches`` and preferred ``reports`` are stored separately, so they can arrive in
    either order; ``lookups`` maps each report to its tax id. Each micro-batch filters the stored
    tables to the affected keys before any shuffle.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        def union_with_stored(
            table_name: str, df: DataFrame, keys: DataFrame
        ) -> DataFrame:
            return (
                df.unionByName(transaction.read(table_name, keys))
                if transaction.has(table_name)
                else df
            )

        parsed = materialize(replies.parse_calls(batch))
        searches = replies.searches(parsed)
        lookup_ids = distinct_keys(parsed, "lookup_id")
        lookups = searches.select("lookup_id", "nip").distinct()
        tax_ids = distinct_keys(
            union_with_stored("lookups", lookups, lookup_ids), "nip"
        )
        searches = union_with_stored("searches", searches, tax_ids)
        reports = union_with_stored("reports", replies.reports(parsed), lookup_ids)
        transaction.append("lookups", lookups)
        transaction.upsert("searches", replies.get_latest_searches(searches), ["nip"])
        transaction.upsert(
            "reports", replies.get_preferred_reports(reports), ["lookup_id"]
        )
        affected_searches = transaction.written("searches").join(
            lookup_ids, "lookup_id", "semi"
        )
        results = replies.enrich_searches(
            affected_searches, transaction.written("reports")
        )
        transaction.upsert("results", results, ["nip"])

    return start_idempotent_stream(
        feed, feed.read(store.spark, SCHEMAS["registry_calls"]), store, process_batch
    )
