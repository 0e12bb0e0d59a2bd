"""Jobs that ingest the raw whitelist files published by the tax office."""

from __future__ import annotations

import logging
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.operators.concurrency import run_concurrently
from clerkwork.operators.scratch import materialize, scratch_scope
from clerkwork.plans.payments.items import with_readiness
from clerkwork.plans.whitelist import checks, reports
from clerkwork.plans.whitelist.checks import NO_LIST
from clerkwork.plans.whitelist.index import (
    index_days,
    retain_latest_day,
    get_ready_days,
    find_unused_folders,
    load_index,
    get_write_lock,
)
from clerkwork.plans.whitelist.jobs import RESULT_COLUMNS
from clerkwork.plans.whitelist.lists import Index
from clerkwork.sinks.store import Store
from clerkwork.sources.files import read_account_lists
from clerkwork.sources.published import (
    ARCHIVED,
    PLAIN,
    PublishedListing,
    parse_file_date,
    unpack,
)
from clerkwork.sources.tables import Tables

log = logging.getLogger(__name__)


def import_lists(
    store: Store,
    published: str,
    keep_newest: bool = False,
    archived: bool = False,
    buckets: int | None = None,
) -> Index:
    """Index a folder of daily whitelists named yyyyMMdd.json, or yyyyMMdd.7z if ``archived``.

    The store can then be passed to any job as its index. Days already indexed are skipped unless
    their file was replaced. Also overwrites ``misdated``, and ``refused`` with the unrecognized and
    unreadable files. An unreadable file leaves its day's index unchanged.
    """
    listing = PublishedListing.at(
        store.spark, published, ARCHIVED if archived else PLAIN
    )
    _import_lists(store, listing, archived, buckets)
    if keep_newest:
        retain_latest_day(store)
    return load_index(store)


def _import_lists(
    store: Store, listing: PublishedListing, archived: bool, buckets: int | None
) -> None:
    spark = store.spark
    with get_write_lock(store), scratch_scope(spark):
        indexed_versions = {
            (day, state.version) for day, state in get_ready_days(store).items()
        }
        new_files = {
            day: listing.lists[day]
            for day, _ in listing.versions.items() - indexed_versions
        }
        paths, errors = (
            unpack(spark, new_files)
            if archived
            else ([e.path for e in new_files.values()], {})
        )
        if paths:
            documents = materialize(read_account_lists(spark, paths))
            error_rows = documents.where(~F.col("body").startswith("{")).collect()
            errors |= {row.list_date: row.body for row in error_rows}
            valid_versions = {
                day: listing.versions[day] for day in new_files if day not in errors
            }
            index_days(store, documents, valid_versions, buckets, imported=True)

        rejected_files = [
            (day, listing.lists[day].name, reason) for day, reason in errors.items()
        ]
        rejected_files += [
            (None, entry.name, "it is no list of a day") for entry in listing.strays
        ]
        for _, name, reason in rejected_files:
            log.warning("%s is passed over: %s", name, reason)
        store.publish(
            refused=_create_dated_df(spark, rejected_files, "file_name", "reason"),
            misdated=load_index(store).misdated.drop("file_id").distinct(),
        )


def check_from_archives(
    tables: Tables,
    store: Store,
    published: str,
    run_date: date,
    index_store: Store | None = None,
    buckets: int | None = None,
) -> None:
    """Check all payments against a folder of daily yyyyMMdd.7z archives and store the evidence.

    New archives are indexed in ``index_store``, by default the ``index`` subfolder. One transaction
    then upserts ``results`` and the ERP ``changes`` by item; an item keeps its existing evidence if
    its day's whitelist is no longer available. It also overwrites ``days`` with daily counts,
    ``refused`` with the unrecognized and unreadable files, and ``removable`` with the archives,
    extracted files and index folders of all days except the run date. No files are deleted.
    """
    spark, index_store = tables.spark, index_store or store.child("index")
    listing = PublishedListing.at(spark, published, ARCHIVED)
    items, _ = run_concurrently(
        spark,
        lambda: materialize(
            with_readiness(tables["payment_items"], tables["party_info"])
        ),
        lambda: _import_lists(index_store, listing, True, buckets),
    )
    index = load_index(index_store, listing.lists)
    verdicts = materialize(checks.compute_item_verdicts(items, index))
    results = verdicts.select(*RESULT_COLUMNS)
    if store.has("results"):
        is_list_missing = F.col("verdict") == NO_LIST
        existing_results = store.read("results")
        new_no_list_results = results.where(is_list_missing).join(
            existing_results, ["objid", "check_date"], "anti"
        )
        results = results.where(~is_list_missing).unionByName(new_no_list_results)

    archive_dates = _create_dated_df(spark, [(day,) for day in listing.lists])
    daily_summary = reports.summarize_archive_days(
        archive_dates, index, items, verdicts, run_date
    )
    with store.transaction() as transaction:
        transaction.upsert("results", results, ["objid"])
        transaction.upsert(
            "changes", checks.build_write_back_changes(verdicts), ["objid"]
        )
        transaction.replace("days", daily_summary)
        transaction.replace("refused", index_store.read("refused"))
        transaction.replace(
            "removable", _find_removable_paths(index_store, listing, run_date)
        )


def list_removable(store: Store) -> None:
    """Overwrite ``removable`` with the index folders that no ready day references."""
    store.publish(
        removable=_create_dated_df(store.spark, find_unused_folders(store), "path")
    )


def _find_removable_paths(
    index_store: Store, listing: PublishedListing, run_date: date
) -> DataFrame:
    paths = [
        (day, "INDEX", folder)
        for day, folder in find_unused_folders(index_store, [run_date])
    ]
    paths += [
        (day, "ARCHIVE", e.path) for day, e in listing.lists.items() if day != run_date
    ]
    expired_days = {day for day, *_ in paths} - {run_date}
    unpacked_files = (
        (parse_file_date(entry.name, PLAIN), "UNPACKED", entry.path)
        for entry in listing.strays
    )
    paths += [row for row in unpacked_files if row[0] in expired_days]
    return _create_dated_df(index_store.spark, paths, "kind", "path")


def _create_dated_df(spark: SparkSession, rows: list[tuple], *names: str) -> DataFrame:
    """Create a single-partition DataFrame with ``list_date`` and the named string columns."""
    schema = pa.schema({"list_date": pa.date32()} | dict.fromkeys(names, pa.string()))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(1)
