"""Persistent index of the daily whitelists, shared across jobs.

Hashes are stored in a catalog table partitioned by day and bucketed by hash, so a lookup shuffles
only the probes and never the index. Each build writes its own partitions, then marks its days ready
in a single store commit. That commit is the source of truth: any application can register the table
from it, with or without a persistent metastore.

Spark cannot bucket by a partition column, so the files duplicate the date as ``listed_on``. The
bucket key then equals the row key, so one shuffle handles both deduplication and bucketing.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.concurrency import run_concurrently
from clerkwork.operators.filesystem import FileSystem
from clerkwork.operators.scratch import get_application_dir, materialize
from clerkwork.plans.whitelist import lists
from clerkwork.plans.whitelist.lists import Index
from clerkwork.session import lasting_partitions
from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables

log = logging.getLogger(__name__)

# Schemas of the index tables, excluding list_date.
_COLUMNS = {
    "hashes": "entry_hash string, active boolean, exempt boolean",
    "masks": "mask string, mask_ord int",
    "documents": """file_id bigint, readable boolean, body string, rounds int, stated_date string,
        has_hashes boolean""",
}
# The first metadata key includes the bucket key, so days stored in a different layout are rebuilt.
_READY_DAYS = "ready_by_hash_and_day"
_BUCKETS = "buckets"
_IMPORTED = "imported"

_locks: dict[str, RLock] = defaultdict(RLock)


@dataclass(frozen=True)
class IndexedDay:
    version: str
    """Fingerprint of the source data the day was built from."""
    build: str
    tables: list[str]
    """Names of the tables that have rows for this day."""

    def folders(self, store: Store, day: date) -> dict[str, str]:
        return {
            t: f"{store.root}/{t}/build={self.build}/list_date={day}"
            for t in self.tables
        }


def get_shared_index(tables: Tables) -> Store:
    """Return the index store shared by this application's queries on the same data directory."""
    path = tables.location("whitelist_files")
    source_key = repr(FileSystem(tables.spark, path).entry(path))
    return Store(
        tables.spark, f"{get_application_dir(tables.spark)}/index-{_digest(source_key)}"
    )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def get_write_lock(store: Store) -> RLock:
    """Return the lock that serializes writes to an index across this application's threads."""
    return _locks[store.root]


def is_imported(store: Store) -> bool:
    """Return whether the index was imported from published files and so needs no source table."""
    return bool(store.mark(_IMPORTED))


def get_ready_days(
    store: Store, days: Collection[date] | None = None
) -> dict[date, IndexedDay]:
    """Return the fully built days whose folders still exist, optionally limited to ``days``."""
    fs = FileSystem(store.spark, store.root)
    metadata = store.mark(_READY_DAYS) or {}
    committed_days = {
        date.fromisoformat(day): IndexedDay(**state) for day, state in metadata.items()
    }
    return {
        day: state
        for day, state in committed_days.items()
        if days is None or day in days
        if all(map(fs.exists, state.folders(store, day).values()))
    }


def index_days(
    store: Store,
    documents: DataFrame,
    versions: Mapping[date, str],
    buckets: int | None = None,
    imported: bool = False,
) -> None:
    """Index the days in ``versions``, parsing their documents once, and mark them ready.

    The number of ``buckets`` is fixed by the first build and defaults to ``lasting_partitions``.
    """
    if not versions:
        return
    spark, build_id = store.spark, uuid.uuid4().hex
    buckets = store.mark(_BUCKETS) or buckets or lasting_partitions(spark)
    parsed = materialize(
        lists.parse_documents(documents.where(F.col("list_date").isin(*versions)))
    )

    def write_hashes() -> None:
        table = _register_external_table(store, buckets)
        # Spark optimizes this shuffle away if the shuffle partition count equals the bucket count.
        bucketed_hashes = lists.extract_listed_hashes(parsed).repartition(
            buckets, *lists.HASH_KEY
        )
        df = bucketed_hashes.withColumns(
            {"listed_on": F.col("list_date"), "build": F.lit(build_id)}
        )
        df.select(*spark.table(table).columns).write.insertInto(table)

    def write_table(name: str, df: DataFrame) -> None:
        df.write.partitionBy("list_date").parquet(
            f"{store.root}/{name}/build={build_id}"
        )

    *_, misdated_days = run_concurrently(
        spark,
        write_hashes,
        lambda: write_table("masks", lists.numbered_masks(parsed)),
        lambda: write_table("documents", lists.extract_document_metadata(parsed)),
        parsed.where(lists.misdated()).select("list_date").distinct().collect,
    )
    for (day,) in sorted(misdated_days):
        log.warning("the list filed under %s states another date", day)

    fs, built_days = FileSystem(spark, store.root), {}
    for day, version in versions.items():
        folders = IndexedDay(version, build_id, list(_COLUMNS)).folders(store, day)
        written_tables = [name for name, folder in folders.items() if fs.exists(folder)]
        built_days[str(day)] = asdict(IndexedDay(version, build_id, written_tables))
    with store.transaction() as transaction:
        transaction.set_mark(_READY_DAYS, (store.mark(_READY_DAYS) or {}) | built_days)
        transaction.set_mark(_BUCKETS, buckets)
        transaction.set_mark(_IMPORTED, imported)


def retain_latest_day(store: Store) -> None:
    """Keep only the latest day with hashes marked as ready. Other days' files are not deleted."""
    ready_days = get_ready_days(store)
    if len(ready_days) > 1:
        latest_day = max(
            ready_days, key=lambda day: ("hashes" in ready_days[day].tables, day)
        )
        with store.transaction() as transaction:
            transaction.set_mark(
                _READY_DAYS, {str(latest_day): asdict(ready_days[latest_day])}
            )


def find_unused_folders(
    store: Store, days_to_keep: Collection[date] | None = None
) -> list[tuple[date, str]]:
    """Return (day, path) for each partition folder that no ready day references.

    These are left behind by expired or rebuilt days and by incomplete builds. If ``days_to_keep``
    is given, the folders of all other days also count as unused.
    """
    fs = FileSystem(store.spark, store.root)
    ready_days = get_ready_days(store, days_to_keep)
    active_paths = {
        fs.qualified(f)
        for day in ready_days
        for f in ready_days[day].folders(store, day).values()
    }
    build_dirs = [
        build for name in _COLUMNS for build in fs.entries(f"{store.root}/{name}")
    ]
    entries = (
        entry
        for build in build_dirs
        if not build.hidden
        for entry in fs.entries(build.path)
    )
    return [
        (date.fromisoformat(entry.name.removeprefix("list_date=")), entry.path)
        for entry in entries
        if entry.name.startswith("list_date=") and entry.path not in active_paths
    ]


def load_index(store: Store, days: Collection[date] | None = None) -> Index:
    """Load the index for all ready days, or for the given ones, reading only their partitions."""
    ready_days = get_ready_days(store, days)

    def read_table(name: str) -> DataFrame:
        days_with_data = {
            day: state for day, state in ready_days.items() if name in state.tables
        }
        reader = store.spark.read.schema(
            f"list_date date, {_COLUMNS[name]}, build string"
        )
        if not days_with_data:
            df = reader.parquet()
        elif name == "hashes":
            df = _read_bucketed_hashes(store, days_with_data)
        else:
            folders = (
                state.folders(store, day)[name] for day, state in days_with_data.items()
            )
            df = reader.option("basePath", f"{store.root}/{name}").parquet(*folders)
        return df.select("list_date", *df.drop("list_date", "build").columns)

    return Index(**{name: read_table(name) for name in _COLUMNS})


def _register_external_table(store: Store, buckets: int) -> str:
    """Register the external hashes table and return its name. Dropping it deletes no files."""
    location = FileSystem(store.spark, store.root).qualified(f"{store.root}/hashes")
    table = f"account_index_{_digest(_READY_DAYS + location)}_{buckets}"
    with _locks[table]:
        store.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table}
                ({_COLUMNS["hashes"]}, listed_on date, build string, list_date date)
                USING parquet PARTITIONED BY (build, list_date)
                CLUSTERED BY (entry_hash, listed_on) SORTED BY (entry_hash) INTO {buckets} BUCKETS
                LOCATION :location""",
            args={"location": location},
        )
    return table


def _read_bucketed_hashes(store: Store, days: Mapping[date, IndexedDay]) -> DataFrame:
    table = _register_external_table(store, store.mark(_BUCKETS))
    builds = [(state.build, day) for day, state in days.items()]
    partitions = (
        f"PARTITION (build = '{build}', list_date = '{day}')" for build, day in builds
    )
    with _locks[table]:
        store.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}")
    is_current_build = F.concat_ws("/", "build", "list_date").isin(
        [f"{b}/{day}" for b, day in builds]
    )
    df = store.spark.table(table).where(
        F.col("list_date").isin(*days) & is_current_build
    )
    return df.drop("list_date").withColumnRenamed("listed_on", "list_date")
