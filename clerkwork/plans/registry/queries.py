"""Company registry queries over a directory of input tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clerkwork.plans.registry import audit, cache, jobs, replies, sync
from clerkwork.plans.runs import run_in_new_store
from clerkwork.sources.tables import Tables

# Reference time these queries use to evaluate cache freshness.
RUN_TIME = datetime(2025, 10, 27, tzinfo=UTC)


def _load_parsed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.parse_calls(Tables(spark, data_dir)["registry_calls"])


def party_property_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per party and company, with REGON and KRS numbers pivoted into columns."""
    tables = Tables(spark, data_dir)
    identities = sync.identities(tables["party_info"], tables["party_properties"])
    return identities.select(*sync.IDENTITY, "regon", "krs", "has_gap")


def registry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid Polish tax IDs with at least one record missing a registry number."""
    tables = Tables(spark, data_dir)
    gaps = sync.gaps(tables["party_info"], tables["party_properties"])
    return sync.get_lookup_candidates(gaps).select("nip", "gap_identities")


def registry_cache_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest entry per tax ID from the cache files, with a freshness flag."""
    cache_entries = run_in_new_store(jobs.open_cache, spark, data_dir).read("cache")
    return cache_entries.drop("effect").withColumn("fresh", cache.is_fresh(RUN_TIME))


def registry_cache_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each candidate tax ID is a cache hit or needs a registry lookup."""
    return run_in_new_store(jobs.plan_lookups, spark, data_dir, run_time=RUN_TIME).read(
        "routes"
    )


def registry_search_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, registry numbers and name from each search response."""
    searches = replies.searches(_load_parsed_calls(spark, data_dir))
    return searches.drop("lookup_id", "checked_at").distinct()


def registry_report_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and KRS number from each parseable full report."""
    return replies.reports(_load_parsed_calls(spark, data_dir)).distinct()


def registry_lookup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest search result per tax ID, enriched from its preferred report."""
    return replies.build_lookup_results(_load_parsed_calls(spark, data_dir))


def registry_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cache after upserting new results, with the effect on each entry."""
    return run_in_new_store(
        jobs.refresh_cache, spark, data_dir, run_time=RUN_TIME
    ).read("cache")


def registry_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry numbers written by a sync, with the source of each."""
    store = run_in_new_store(jobs.sync_registry, spark, data_dir, run_time=RUN_TIME)
    return store.read("changes").drop("attr")


def registry_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute string the ERP uses to create each number found by a sync."""
    store = run_in_new_store(jobs.sync_registry, spark, data_dir, run_time=RUN_TIME)
    return store.read("changes").select(*sync.PROPERTY_KEY, "attr")


def registry_gap_outcomes(
    spark: SparkSession, data_dir: str, tax_id: str | None = None
) -> DataFrame:
    """Return the sync outcome for each record missing a number, optionally for one tax ID."""
    store = run_in_new_store(
        jobs.sync_on_demand, spark, data_dir, run_time=RUN_TIME, tax_id=tax_id
    )
    return store.read("outcomes")


def registry_sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters a sync would report, as a dry run that writes nothing."""
    tables = Tables(spark, data_dir)
    routed = jobs.route_gap_candidates(
        tables, cache.load_cache(tables["tool_files"]), RUN_TIME
    )
    return sync.counters(
        sync.resolve_candidates(routed, registry_lookup_results(spark, data_dir))
    )


def registry_property_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored numbers that conflict with the registry; a sync does not overwrite these."""
    tables = Tables(spark, data_dir)
    results = registry_lookup_results(spark, data_dir)
    return sync.find_property_conflicts(
        tables["party_info"], tables["party_properties"], results
    )


def registry_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its client's rolling request counts and an over-limit flag."""
    return audit.audit_requests(Tables(spark, data_dir)["registry_calls"])
