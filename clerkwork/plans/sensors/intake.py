"""Ingest readings incrementally and track which ones the batch watcher has yet to process.

Spark's file source discovers new files and records ingested ones in its checkpoint. Files are read
in size-limited micro-batches, and their readings are parsed, deduplicated and landed in the
``intake`` subdirectory. The watcher starts only after ingestion finishes, so a backlog is
processed in poll order regardless of how it was split across files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.filesystem import FileSystem
from clerkwork.plans.sensors import readings
from clerkwork.sinks.store import Store, Transaction
from clerkwork.sources.schemas import SCHEMAS
from clerkwork.sources.tables import Tables
from clerkwork.streaming.feeds import Feed, start_idempotent_stream

BYTES_PER_CORE = 128 << 20

_READINGS_TABLE = "sensor_readings"
_LANDED_MARK = "landed_batches"
_PROCESSED_MARK = "watched_batches"
_ALL_DAYS = "*"


class ReadingIngestor:
    def __init__(self, tables: Tables, watcher: Store):
        self._tables = tables
        self._watcher = watcher
        self._landed = watcher.child("intake")

    def land(self, bytes_per_batch: int | None = None) -> None:
        """Ingest the table's new files. The batch size defaults to 128 MB per core.

        Files in a directory must be immutable once written. A single-file table is re-read when
        the file is replaced, and a table supplied as a DataFrame is re-read on every call.
        """
        spark = self._tables.spark
        path = self._tables.location(_READINGS_TABLE)
        if path is None:
            with self._landed.transaction() as transaction:
                self._append(transaction, self._tables[_READINGS_TABLE])
            return
        entry = FileSystem(spark, path).entry(path)
        stream_suffix = ""
        if not entry.is_folder:
            # The file source accepts a single file only as a glob pattern.
            path = f"{path[:-1]}[{path[-1]}]"
            stream_suffix = f"-{entry.size}-{entry.changed_at}"
        batch_bytes = (
            bytes_per_batch or BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        feed = Feed(path, bytes_per_batch=batch_bytes)
        stream_df = feed.read(spark, SCHEMAS[_READINGS_TABLE])
        start_idempotent_stream(
            feed, stream_df, self._landed, self._append, stream_suffix
        ).awaitTermination()

    def pending(self) -> DataFrame:
        """Return the landed readings that no run has processed yet, with their ``poll_date``."""
        if not self._landed.has("readings"):
            return self._unseen(self._tables[_READINGS_TABLE].limit(0))
        processed_batches = dict(self._watcher.mark(_PROCESSED_MARK) or {})
        pending_df = self._landed.read("readings").where(
            F.col("batch_no") > processed_batches.pop(_ALL_DAYS, 0)
        )
        for day, batch_no in processed_batches.items():
            pending_df = pending_df.where(
                f"poll_date <> DATE '{day}' OR batch_no > {batch_no}"
            )
        return pending_df.drop("batch_no")

    def preview(self) -> DataFrame:
        """Return what would be ``pending`` after ``land``. Writes nothing, so scans all files."""
        return self.pending().unionByName(self._unseen(self._tables[_READINGS_TABLE]))

    def mark_taken(self, transaction: Transaction, day: date | None = None) -> None:
        """Mark all pending readings, or one day's, as processed in the watcher's transaction."""
        batch_no = self._landed.mark(_LANDED_MARK) or 0
        if day is None:
            transaction.set_mark(_PROCESSED_MARK, {_ALL_DAYS: batch_no})
        else:
            processed_batches = self._watcher.mark(_PROCESSED_MARK) or {}
            transaction.set_mark(
                _PROCESSED_MARK, processed_batches | {str(day): batch_no}
            )

    def _unseen(self, raw_df: DataFrame) -> DataFrame:
        if self._landed.has("readings"):
            raw_df = readings.filter_new_readings(raw_df, self._landed.read("readings"))
        return readings.with_poll_date(readings.parsed(raw_df))

    def _append(self, transaction: Transaction, raw_df: DataFrame) -> None:
        batch_no = (self._landed.mark(_LANDED_MARK) or 0) + 1
        batch_df = self._unseen(raw_df).withColumn("batch_no", F.lit(batch_no))
        transaction.append("readings", batch_df, ["poll_date"])
        transaction.set_mark(_LANDED_MARK, batch_no)
