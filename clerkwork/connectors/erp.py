"""Deliver change sets to the ERP API."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.connectors import http
from clerkwork.operators.batches import iter_batches
from clerkwork.operators.filesystem import FileSystem
from clerkwork.operators.joins import distinct_keys
from clerkwork.operators.rows import union_all
from clerkwork.operators.scratch import materialize
from clerkwork.plans.admin import tax_lines
from clerkwork.plans.catalog import cleaning
from clerkwork.plans.sensors.jobs import read_outbox_after_run
from clerkwork.plans.whitelist import checks
from clerkwork.plans.whitelist.jobs import load_items_and_index
from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables

# Error messages from the ERP and its database that indicate a row lock.
LOCK_MESSAGES = ("locked by another user", "ORA-00054")

CHANGE_COLUMNS = (
    "change_id",
    "target",
    "action",
    "objid",
    "objversion",
    "attr",
    "call_mode",
)

_REPORTS_CHECKPOINT = "watcher_run_and_sendings"

Send = Callable[[dict[str, str | None]], str | None]
"""Applies one change, given as a dict of column values. Returns an error message on failure."""


@dataclass(frozen=True)
class DeliveryConfig:
    connections: int = 8
    """Maximum number of concurrent requests to the ERP."""
    attempts: int = 5
    pause_seconds: float = 2.0
    save_every: int = 1_000_000


@dataclass(frozen=True)
class ErpHttpClient:
    """HTTP client that posts each change as a JSON object."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 30.0

    def __call__(self, change: dict[str, str | None]) -> str | None:
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": change["change_id"],
        }
        response = http.request(
            self.url, self.timeout, json.dumps(change), headers | self.headers
        )
        return None if response.ok else f"status {response.status}: {response.body}"


def build_update_changes(changes: DataFrame, target: str) -> DataFrame:
    """Build MODIFY changes for an ERP entity from ``objid``, ``objversion`` and ``attr`` columns."""
    return _to_change_set(
        changes.where("attr IS NOT NULL"), target, "MODIFY", "objid", "objversion"
    )


def build_create_changes(df: DataFrame, target: str, *key_cols: str) -> DataFrame:
    """Build NEW changes, such as fault reports, from ``attr``. ``key_cols`` identify each row.

    An existing ``call_mode`` column is preserved, so a report queued as CHECK creates no record.
    """
    null_object_cols = dict.fromkeys(
        ["objid", "objversion"], F.lit(None).cast("string")
    )
    return _to_change_set(df.withColumns(null_object_cols), target, "NEW", *key_cols)


def _to_change_set(
    df: DataFrame, target: str, action: str, *key_cols: str
) -> DataFrame:
    df = df.withColumns({"target": F.lit(target), "action": F.lit(action)})
    if "call_mode" not in df.columns:
        df = df.withColumn("call_mode", F.lit("DO"))
    change_id = F.sha2(
        F.to_json(F.struct("target", *key_cols, "attr", "call_mode")), 256
    )
    return df.withColumn("change_id", change_id).select(*CHANGE_COLUMNS)


def build_routine_changes(tables: Tables, index_store: Store) -> DataFrame:
    """Build the updates for payment verdicts, cleaned catalog descriptions and tax line IDs."""
    verdicts = checks.compute_item_verdicts(*load_items_and_index(tables, index_store))
    change_sets = {
        "payment_items": checks.build_write_back_changes(verdicts),
        "sales_catalog": cleaning.build_description_fixes(tables["sales_catalog"]),
        "tax_config_det": tax_lines.match_model_ids(
            tax_lines.extract_tax_lines(tables["erp_rows"])
        ),
    }
    return union_all(
        build_update_changes(changes, target) for target, changes in change_sets.items()
    )


def deliver_routine_changes(
    tables: Tables,
    store: Store,
    send: Send,
    watcher_store: Store | None = None,
    index_store: Store | None = None,
    config: DeliveryConfig = DeliveryConfig(),
) -> None:
    """Deliver any fault reports first, as they are urgent, then the ``build_routine_changes`` output."""
    if watcher_store is not None:
        deliver_reports(watcher_store, store, send, config)
    deliver(
        build_routine_changes(tables, index_store or store.child("index")),
        store,
        send,
        config,
    )


def deliver_reports(
    watcher_store: Store,
    store: Store,
    send: Send,
    config: DeliveryConfig = DeliveryConfig(),
) -> None:
    """Send the fault reports queued since the last call and retry any undelivered ones.

    Upserts ``outcomes``, overwrites ``undelivered_reports`` and advances the outbox offset in one
    commit, so a call never rescans earlier reports or outcomes. Until that commit, progress is
    checkpointed in a subfolder of ``sendings``, from which a restart resumes. Each store is tied
    to one watcher because the offset is only valid for that watcher's outbox.
    """
    watcher_root = FileSystem(store.spark, watcher_store.root).qualified(
        watcher_store.root
    )
    saved_root, run_no, delivery_count = store.mark(_REPORTS_CHECKPOINT) or (
        watcher_root,
        0,
        0,
    )
    if saved_root != watcher_root:
        raise ValueError(
            f"{store.root} delivers the reports of {saved_root}, not those of {watcher_root}"
        )
    queued, latest_run_no = read_outbox_after_run(watcher_store, run_no)
    reports = build_create_changes(queued, "fault_report", "reading_id")
    if delivery_count:
        undelivered = store.read("undelivered_reports")
        if latest_run_no == run_no and undelivered.isEmpty():
            return
        reports = reports.union(undelivered.select(*CHANGE_COLUMNS))

    staging_store = store.child(f"sendings/{delivery_count + 1:010d}")
    deliver(reports, staging_store, send, config)
    outcomes = staging_store.read("outcomes")
    with store.transaction() as transaction:
        transaction.upsert("outcomes", outcomes, ["change_id"])
        transaction.replace(
            "undelivered_reports", outcomes.where("outcome <> 'DELIVERED'")
        )
        transaction.set_mark(
            _REPORTS_CHECKPOINT, [watcher_root, latest_run_no, delivery_count + 1]
        )


def deliver(
    changes: DataFrame,
    store: Store,
    send: Send,
    config: DeliveryConfig = DeliveryConfig(),
) -> None:
    """Send undelivered changes and upsert the results into ``outcomes`` by ``change_id``.

    An outcome is DELIVERED, FAILED or LOCKED. Locked changes are retried as a batch after a delay,
    so no connection blocks on a single row. Delivery is at-least-once: after a crash or task
    failure, changes since the last commit are resent. The API can deduplicate on ``change_id``.
    """
    http.require_speculation_disabled(store.spark)
    if store.has("outcomes"):
        changes = materialize(changes)
        previous_outcomes = store.read("outcomes", distinct_keys(changes, "change_id"))
        changes = changes.join(
            previous_outcomes.where("outcome = 'DELIVERED'"), "change_id", "anti"
        )
    for pending in iter_batches(changes, "change_id", config.save_every):
        for attempt in range(1, config.attempts + 1):
            results = _send_changes(
                pending.repartition(config.connections, "change_id"), send
            )
            outcomes = results.withColumn("attempts", F.lit(attempt))
            with store.transaction() as transaction:
                transaction.upsert("outcomes", outcomes, ["change_id"])
                pending = transaction.written("outcomes").where("outcome = 'LOCKED'")
            if attempt == config.attempts or pending.isEmpty():
                break
            time.sleep(config.pause_seconds)


def _send_changes(changes: DataFrame, send: Send) -> DataFrame:
    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = [send(change) for change in batch.to_pylist()]
            yield batch.append_column("error", pa.array(errors, pa.string()))

    schema = ", ".join(f"{name} string" for name in (*CHANGE_COLUMNS, "error"))
    is_locked = F.col("error").rlike(f"(?i){'|'.join(LOCK_MESSAGES)}")
    outcome = (
        F.when(F.isnull("error"), "DELIVERED")
        .when(is_locked, "LOCKED")
        .otherwise("FAILED")
    )
    results = changes.select(*CHANGE_COLUMNS).mapInArrow(send_batches, schema)
    return results.withColumn("outcome", outcome)
