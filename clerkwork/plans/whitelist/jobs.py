"""Jobs that maintain the whitelist index and check payments against it."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.operators import bloom
from clerkwork.operators.concurrency import run_concurrently
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.rows import apply_changes
from clerkwork.operators.scratch import materialize
from clerkwork.plans.payments.items import with_normalized_numbers, with_readiness
from clerkwork.plans.whitelist import checks, lists, reports
from clerkwork.plans.whitelist.index import (
    index_days,
    is_imported,
    retain_latest_day,
    get_ready_days,
    load_index,
    get_write_lock,
)
from clerkwork.plans.whitelist.lists import Index
from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables, filter_by_keys

RESULT_COLUMNS = (
    "objid",
    "company",
    "proposal_id",
    "check_date",
    "nip",
    "verdict",
    "used_hash",
    "used_mask",
)


def build_index(
    tables: Tables,
    store: Store,
    days: Collection[date] | None = None,
    keep_newest: bool = False,
    buckets: int | None = None,
) -> Index:
    """Incrementally index the daily whitelists, for all days or the given ones.

    Only new days and days whose documents have changed are parsed; other partitions are untouched.
    With ``keep_newest``, only the latest day with hashes stays ready. An index imported from
    published files is used without rebuilding.
    """
    with get_write_lock(store):
        if not is_imported(store):
            files = tables["whitelist_files"]
            if days is not None:
                files = files.where(F.col("list_date").isin(*days))
            indexed_versions = {
                (day, state.version)
                for day, state in get_ready_days(store, days).items()
            }
            index_days(
                store,
                files,
                dict(_compute_day_fingerprints(files) - indexed_versions),
                buckets,
            )
        if keep_newest:
            retain_latest_day(store)
        return load_index(store, days)


def _compute_day_fingerprints(files: DataFrame) -> set[tuple[date, str]]:
    """Return (day, fingerprint) pairs. A fingerprint changes when the day's set of file IDs does."""
    documents = files.select("list_date", "file_id").distinct()
    daily_stats = documents.groupBy("list_date").agg(
        F.count("*"), F.bit_xor(F.xxhash64("file_id"))
    )
    return {(day, f"{count}:{digest}") for day, count, digest in daily_stats.collect()}


def audit_days(tables: Tables, store: Store, index_store: Store | None = None) -> None:
    """Run data quality checks to report whether each day's whitelist is usable for payment checks.

    Overwrites ``days`` with the audit results, ``misdated`` with the misdated documents and their
    stated dates, and ``quarantine`` with the unreadable documents.
    """
    index = build_index(tables, index_store or store.child("index"))
    daily_audit = lists.day_audit(index, tables["payment_items"])
    store.publish(
        days=daily_audit, misdated=index.misdated, quarantine=index.quarantine
    )


def load_items_and_index(
    tables: Tables, index_store: Store, items: DataFrame | None = None
) -> tuple[DataFrame, Index]:
    """Return the items (default: all) with readiness, and their dates' index, built if needed."""
    items = tables["payment_items"] if items is None else items

    def prepare_items() -> DataFrame:
        return materialize(with_readiness(items, tables["party_info"]))

    def prepare_index() -> Index:
        days = [day for (day,) in items.select("check_date").distinct().collect()]
        return build_index(tables, index_store, days)

    return tuple(run_concurrently(tables.spark, prepare_items, prepare_index))


def check_payments(
    tables: Tables,
    store: Store,
    company: str | None = None,
    proposal_id: int | None = None,
    index_store: Store | None = None,
) -> None:
    """Check the payments of all proposals, or of one company's proposal, against the whitelist.

    Upserts ``results`` by item, and overwrites ``skipped`` (no tax ID) and ``totals`` with this
    run's output. The index is stored in ``index_store``, by default the ``index`` subfolder.
    """
    if (company is None) != (proposal_id is None):
        raise ValueError("give both a company and a proposal, or neither")
    items = filter_by_keys(
        tables["payment_items"], company=company, proposal_id=proposal_id
    )
    # Fail fast: a mistyped proposal ID would otherwise be reported as having no issues.
    if company is not None and items.isEmpty():
        raise ValueError(f"company {company!r} has no proposal {proposal_id}")

    items, index = load_items_and_index(
        tables, index_store or store.child("index"), items
    )
    skipped = items.where("readiness = 'NO_TAX_ID'")
    with store.transaction() as transaction:
        transaction.replace(
            "skipped", skipped.select("objid", "company", "proposal_id")
        )
        results = checks.compute_item_verdicts(items, index).select(*RESULT_COLUMNS)
        transaction.upsert("results", results, ["objid"])
        transaction.replace(
            "totals", reports.count_outcomes(items, transaction.written("results"))
        )


def write_back_verdicts(
    tables: Tables, store: Store, index_store: Store | None = None
) -> None:
    """Write each payment's verdict and evidence back to its item.

    Overwrites ``changes``, the change set for the ERP, and ``payment_items``, a copy of the items
    with the columns ``verdict`` and ``evidence``.
    """
    items = tables["payment_items"]
    verdicts = checks.compute_item_verdicts(
        *load_items_and_index(tables, index_store or store.child("index"))
    )
    with store.transaction() as transaction:
        transaction.replace("changes", checks.build_write_back_changes(verdicts))
        changes = transaction.read("changes").drop("attr")
        transaction.replace(
            "payment_items", apply_changes(items, changes, ["objid", "objversion"])
        )


def summarize_lists(
    tables: Tables, store: Store, index_store: Store | None = None
) -> None:
    """Build a Bloom filter for each day's whitelist, using under two bytes per hash.

    Overwrites ``pages`` with the filters and ``sizes`` with each day's size and hash round count.
    """
    index = build_index(tables, index_store or store.child("index"))
    hashes = index.hashes.select("list_date", "entry_hash")
    with store.transaction() as transaction:
        sizes = bloom.compute_filter_sizes(hashes, "list_date").join(
            index.days, "list_date"
        )
        transaction.replace("sizes", sizes)
        pages = bloom.build_filters(
            hashes, transaction.read("sizes"), "list_date", "entry_hash"
        )
        transaction.replace("pages", pages, ["list_date"])


def screen_payments(items: DataFrame, filter_store: Store) -> DataFrame:
    """Flag whether each unmasked account may be listed, using only ``summarize_lists`` output."""
    items = with_normalized_numbers(items).where(
        "nip IS NOT NULL AND account IS NOT NULL"
    )
    probes = checks.with_probe_hash(items, filter_store.read("sizes"), "account")
    pages, sizes = (
        filter_store.read(name).withColumnRenamed("list_date", "check_date")
        for name in ("pages", "sizes")
    )
    probe_results = bloom.probe_filters(
        probes, pages, sizes, "check_date", "probe_hash", "maybe_listed"
    )
    screened_items = lookup_join(
        items, probe_results, checks.ACCOUNT_KEY, spread_by=["objid"]
    )
    return screened_items.select("objid", "check_date", "probe_hash", "maybe_listed")
