"""Streaming whitelist checks for payment items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clerkwork.plans.whitelist.checks import compute_item_verdicts
from clerkwork.plans.whitelist.jobs import RESULT_COLUMNS, load_items_and_index
from clerkwork.sinks.store import Store, Transaction
from clerkwork.sources.schemas import SCHEMAS
from clerkwork.sources.tables import Tables
from clerkwork.streaming.feeds import Feed, start_idempotent_stream


def stream_checks(
    tables: Tables, store: Store, feed: Feed, index_store: Store | None = None
) -> StreamingQuery:
    """Check each incoming item against the whitelist for its date and upsert into ``results``.

    Each date is indexed on first use, in ``index_store`` or by default the ``index`` subfolder.
    """
    index_store = index_store or store.child("index")

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        verdicts = compute_item_verdicts(
            *load_items_and_index(tables, index_store, batch)
        )
        transaction.upsert("results", verdicts.select(*RESULT_COLUMNS), ["objid"])

    return start_idempotent_stream(
        feed, feed.read(store.spark, SCHEMAS["payment_items"]), store, process_batch
    )
