"""Jobs that maintain the lookup cache and backfill registry numbers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.functions.tax_numbers import is_polish_tax_id, to_registry_tax_id
from clerkwork.operators.batches import split_by_range
from clerkwork.operators.concurrency import run_concurrently
from clerkwork.operators.joins import distinct_keys
from clerkwork.operators.scratch import materialize
from clerkwork.plans.registry import cache, replies, sync
from clerkwork.plans.registry.cache import CACHE_TTL_DAYS
from clerkwork.sinks.store import Store, Transaction
from clerkwork.sources.tables import Tables, filter_by_keys

CACHE_COMMITS = 3


def open_cache(tables: Tables, store: Store) -> DataFrame:
    """Return the stored cache, first importing the cache files if the store has none.

    The import writes ``cache`` and ``unreadable_cache_lines``.
    """
    if not store.has("cache"):
        tool_files = tables["tool_files"]
        store.publish(
            cache=cache.load_cache(tool_files).withColumn("effect", F.lit("KEPT")),
            unreadable_cache_lines=cache.get_malformed_lines(tool_files),
        )
    return store.read("cache")


def route_gap_candidates(
    tables: Tables,
    cache_entries: DataFrame,
    run_time: datetime,
    cache_days: int = CACHE_TTL_DAYS,
) -> DataFrame:
    """Return tax IDs with missing registry numbers, classified as CACHED, EXPIRED or NEW."""
    candidates = sync.get_lookup_candidates(
        sync.gaps(tables["party_info"], tables["party_properties"])
    )
    return cache.route(candidates, cache_entries, cache.is_fresh(run_time, cache_days))


def plan_lookups(
    tables: Tables, store: Store, run_time: datetime, cache_days: int = CACHE_TTL_DAYS
) -> None:
    """Determine which tax IDs need a registry lookup.

    Overwrites ``routes`` and ``work_list``, the sorted list of expired and new tax IDs.
    """
    cache_entries = (
        store.read("cache")
        if store.has("cache")
        else cache.load_cache(tables["tool_files"])
    )
    routes = route_gap_candidates(tables, cache_entries, run_time, cache_days)
    routes = routes.selectExpr("nip", "route", "status AS cached_status", "checked_at")
    with store.transaction() as transaction:
        transaction.replace("routes", routes)
        cache_misses = transaction.read("routes").where("route <> 'CACHED'")
        transaction.replace("work_list", cache_misses.select("nip").orderBy("nip"))


def refresh_cache(
    tables: Tables,
    store: Store,
    run_time: datetime,
    cache_days: int = CACHE_TTL_DAYS,
    commits: int = CACHE_COMMITS,
) -> None:
    """Upsert new lookup results into ``cache``, one range of tax IDs per commit.

    An interrupted run leaves the cache valid, and the next run writes only the remaining results.
    """
    cache_entries = open_cache(tables, store)
    results = replies.build_lookup_results(
        replies.parse_calls(tables["registry_calls"])
    )
    routed = route_gap_candidates(tables, cache_entries, run_time, cache_days)
    committed_updates = cache_entries.where("effect <> 'KEPT'")
    updates = sync.build_cache_updates(sync.resolve_candidates(routed, results))
    updates = materialize(
        updates.join(committed_updates, ["nip", "checked_at"], "anti")
    )
    for batch in split_by_range(updates, F.col("nip").cast("bigint"), commits):
        with store.transaction() as transaction:
            transaction.upsert("cache", batch, ["nip"])


def sync_registry(
    tables: Tables,
    store: Store,
    run_time: datetime,
    cache_days: int = CACHE_TTL_DAYS,
    party_labels: Mapping[str, str] = sync.PARTY_LABELS,
) -> None:
    """Backfill missing REGON and KRS numbers from the cache and from registry responses.

    A single commit upserts ``cache`` and overwrites ``changes``, ``counters``,
    ``unreadable_replies`` and ``party_properties``, a copy of the input with all numbers found so
    far. A rerun with the same ``run_time`` processes new responses and appends to ``changes``.
    ``party_labels`` maps party types to their names in the language of the ERP session.
    """
    result = _SyncResult.of(tables, store, run_time, cache_days)
    with store.transaction() as transaction:
        result.write(store, transaction, party_labels)


def sync_on_demand(
    tables: Tables,
    store: Store,
    run_time: datetime,
    tax_id: str | None = None,
    cache_days: int = CACHE_TTL_DAYS,
    party_labels: Mapping[str, str] = sync.PARTY_LABELS,
) -> None:
    """Sync one tax ID (in any format) or all, reporting an outcome for each incomplete record.

    Writes the same tables as ``sync_registry`` and overwrites ``outcomes``. A run for one tax ID
    parses only its responses and leaves all other properties and cache entries unchanged. Raises
    ``ValueError`` if the tax ID is invalid or has no record with a missing registry number.
    """
    nip = None if tax_id is None else _validate_nip(tables.spark, tax_id)
    result = _SyncResult.of(tables, store, run_time, cache_days, nip)
    if nip is not None and result.gaps.isEmpty():
        raise ValueError(f"no record with the tax id {nip} lacks a registry number")
    with store.transaction() as transaction:
        transaction.replace(
            "outcomes", sync.determine_gap_outcomes(result.gaps, result.resolved)
        )
        result.write(store, transaction, party_labels)


def _validate_nip(spark: SparkSession, tax_id: str) -> str:
    normalized = spark.range(1).select(to_registry_tax_id(F.lit(tax_id)).alias("nip"))
    if (valid_row := normalized.where(is_polish_tax_id("nip")).first()) is None:
        raise ValueError(f"{tax_id!r} is no valid Polish tax id")
    return valid_row.nip


def filter_calls_by_nip(calls: DataFrame, nip: str | None) -> DataFrame:
    """Return the searches for ``nip`` and their related report calls, or all calls if it is None."""
    matching_calls = filter_by_keys(calls, nip=nip)
    if nip is None:
        return matching_calls
    searches = matching_calls.where("report_ord = 0")
    reports = calls.where("report_ord > 0")
    return searches.unionByName(
        reports.join(distinct_keys(searches, "lookup_id"), "lookup_id")
    )


@dataclass(frozen=True)
class _SyncResult:
    """Intermediate results of a full or single-tax-ID sync."""

    run_time: datetime
    properties: DataFrame
    parsed: DataFrame
    gaps: DataFrame
    resolved: DataFrame

    @classmethod
    def of(
        cls,
        tables: Tables,
        store: Store,
        run_time: datetime,
        cache_days: int,
        nip: str | None = None,
    ) -> _SyncResult:
        fresh_condition = cache.is_fresh(run_time, cache_days)
        parties, party_keys = tables["party_info"], None
        if nip is not None:
            with_nip = parties.withColumn("nip", to_registry_tax_id("association_no"))
            parties = materialize(filter_by_keys(with_nip, nip=nip).drop("nip"))
            party_keys = distinct_keys(parties, "party_type", "party_id")
        parsed, gaps, cache_entries = run_concurrently(
            tables.spark,
            lambda: materialize(
                replies.parse_calls(filter_calls_by_nip(tables["registry_calls"], nip))
            ),
            lambda: materialize(
                sync.gaps(parties, _load_properties(tables, store, party_keys))
            ),
            lambda: filter_by_keys(open_cache(tables, store), nip=nip),
        )
        routed = cache.route(
            sync.get_lookup_candidates(gaps), cache_entries, fresh_condition
        )
        resolved = materialize(
            sync.resolve_candidates(routed, replies.build_lookup_results(parsed))
        )
        return cls(run_time, _load_properties(tables, store), parsed, gaps, resolved)

    def write(
        self, store: Store, transaction: Transaction, party_labels: Mapping[str, str]
    ) -> None:
        is_rerun = store.mark("synced_at") == self.run_time.isoformat()
        write_fn = transaction.append if is_rerun else transaction.replace
        write_fn(
            "changes",
            sync.build_property_changes(self.gaps, self.resolved, party_labels),
        )
        transaction.upsert("cache", sync.build_cache_updates(self.resolved), ["nip"])
        transaction.replace("counters", sync.counters(self.resolved))
        transaction.replace(
            "unreadable_replies", replies.unreadable_replies(self.parsed)
        )
        changes = transaction.written("changes").select(
            *sync.PROPERTY_KEY, "prop_value"
        )
        transaction.upsert("found_numbers", changes, sync.PROPERTY_KEY)
        transaction.replace(
            "party_properties", sync.fill_properties(self.properties, changes)
        )
        transaction.set_mark("synced_at", self.run_time.isoformat())


def _load_properties(
    tables: Tables, store: Store, party_keys: DataFrame | None = None
) -> DataFrame:
    """Load properties with previously found numbers applied, optionally only for ``party_keys``."""
    properties = tables["party_properties"]
    if party_keys is not None:
        properties = properties.join(party_keys, party_keys.columns, "semi")
    if store.has("found_numbers"):
        return sync.fill_properties(properties, store.read("found_numbers", party_keys))
    return properties
