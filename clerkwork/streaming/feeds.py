"""Exactly-once ingestion of Parquet files arriving in a directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clerkwork.operators.batches import split_by_range
from clerkwork.operators.concurrency import run_concurrently
from clerkwork.operators.filesystem import FileSystem
from clerkwork.operators.scratch import new_scratch_path, scratch_scope
from clerkwork.session import lasting_partitions
from clerkwork.sinks.store import Store, Transaction

BACKFILL_BATCHES = 3
MIN_ROWS_PER_FILE = 20_000

_LAST_BATCH_KEY = "last_batch"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only the keys changed by each batch instead of the state store's files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits on a watermark, so state eviction can be deferred to the next batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_settings_lock = Lock()


@dataclass(frozen=True)
class Feed:
    folder: str
    every_seconds: int | None = None
    """Trigger interval. None processes the available files and then stops (``availableNow``)."""
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.files_per_batch is not None and self.bytes_per_batch is not None:
            raise ValueError("limit a batch by its files or by its bytes, not by both")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        # By default, Spark ignores files more than a week older than the newest file.
        reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return reader.parquet(self.folder)

    def start(
        self,
        rows: DataFrame,
        checkpoint: str,
        process_batch: Callable[[DataFrame, int], None],
        most_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query with this feed's trigger, keeping any state in RocksDB.

        The first run sets the state partition count to ``lasting_partitions``, capped at
        ``most_partitions``.
        """
        writer = rows.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint
        )
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_seconds} seconds")
        with _override_state_settings(rows.sparkSession, most_partitions):
            return writer.start()


@contextmanager
def _override_state_settings(
    spark: SparkSession, most_partitions: int | None
) -> Iterator[None]:
    """Temporarily apply the state store settings. A query copies the session config when it starts."""
    with _settings_lock:
        default_partitions = lasting_partitions(spark)
        num_partitions = min(default_partitions, most_partitions or default_partitions)
        overrides = _STATE_SETTINGS | {"spark.sql.shuffle.partitions": num_partitions}
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def drain_batch(batch_df: DataFrame) -> None:
    """Write an already committed batch to the noop sink, since state only advances if it is computed."""
    batch_df.write.format("noop").mode("append").save()


def checkpoint_path(store: Store) -> str:
    return f"{store.root}/_checkpoint"


def last_batch(store: Store) -> int | None:
    """Return the ID of the last batch that ``start_idempotent_stream`` committed to the store."""
    return store.mark(_LAST_BATCH_KEY)


def start_idempotent_stream(
    feed: Feed,
    rows: DataFrame,
    store: Store,
    process_batch: Callable[[Transaction, DataFrame], object],
    name: str = "",
    most_partitions: int | None = None,
) -> StreamingQuery:
    """Stream ``rows``, derived from the feed, writing each batch via ``process_batch`` in a transaction.

    After a crash, Spark replays the last batch, which is skipped if it was already committed.
    Streams that take turns writing to the same store each need a unique ``name``.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.mark(_LAST_BATCH_KEY + name)
        if batch_id == last_batch_id:
            drain_batch(batch_df)
            return
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint in {store.root} is older than its tables"
            )
        with scratch_scope(store.spark), store.transaction() as transaction:
            process_batch(transaction, batch_df)
            transaction.set_mark(_LAST_BATCH_KEY + name, batch_id)

    return feed.start(
        rows, checkpoint_path(store) + name, commit_batch, most_partitions
    )


@dataclass(frozen=True)
class ChainedQuery:
    """Two streaming queries managed as one, where the second consumes the output of the first."""

    first: StreamingQuery
    second: StreamingQuery

    def processAllAvailable(self) -> None:
        self.first.processAllAvailable()
        self.second.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until either query terminates or fails, then stop the other."""
        try:
            while not (
                self.first.awaitTermination(1) or self.second.awaitTermination(1)
            ):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        self.first.stop()
        self.second.stop()


def backfill(
    rows: DataFrame,
    arrival_col: str,
    start: Callable[[Feed], StreamingQuery],
    num_batches: int = BACKFILL_BATCHES,
) -> None:
    """Replay a stored table through a streaming job, in batches ordered by ascending ``arrival_col``.

    The job stops after each batch and resumes from its checkpoint. This preserves batch order and
    boundaries, which file modification times alone would not guarantee.
    """
    spark = rows.sparkSession
    batch_dfs = split_by_range(rows, F.col(arrival_col), num_batches)
    # Cap the file size, or a table sorted by arrival would yield only a few large files per batch.
    file_count = len(batch_dfs) * spark.sparkContext.defaultParallelism
    rows_per_file = max(rows.count() // file_count, MIN_ROWS_PER_FILE)
    writers = (
        batch_df.write.option("maxRecordsPerFile", rows_per_file)
        for batch_df in batch_dfs
    )

    with scratch_scope(spark):
        root = new_scratch_path(spark)
        staging_paths = [f"{root}/held-{index}" for index in range(len(batch_dfs))]
        run_concurrently(
            spark,
            *(partial(w.parquet, path) for w, path in zip(writers, staging_paths)),
        )
        for index, path in enumerate(staging_paths):
            FileSystem(spark, root).move(path, f"{root}/arrived-{index}")
            start(Feed(f"{root}/arrived-*")).awaitTermination()
