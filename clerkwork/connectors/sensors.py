"""Poll sensor devices over HTTP."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clerkwork.connectors import http
from clerkwork.operators.joins import repartition_across_cores
from clerkwork.operators.scratch import materialize_with_count
from clerkwork.operators.sequences import with_row_number
from clerkwork.plans.sensors.jobs import load_rules
from clerkwork.sinks.store import Store
from clerkwork.sources.schemas import SCHEMAS
from clerkwork.sources.tables import Tables

TIMEOUT_SECONDS = 8.0
# Polling is I/O-bound, so each task polls concurrently and an unresponsive sensor blocks no others.
MAX_CONCURRENT_POLLS = 64

Fetch = Callable[[str, float], http.HttpResponse]


def poll_sensors(targets: DataFrame, fetch: Fetch = http.request) -> DataFrame:
    """Fetch one reading per (reading_id, device_key, url) row. Every evaluation polls again."""
    schema = StructType.fromDDL(SCHEMAS["sensor_readings"])
    arrow_schema = to_arrow_schema(schema)

    def fetch_reading(target: dict) -> dict:
        polled_at = datetime.now(UTC)
        status, body = fetch(target["url"], TIMEOUT_SECONDS)
        timestamps = {"polled_at": polled_at, "received_at": datetime.now(UTC)}
        return {**target, **timestamps, "http_status": status, "body": body}

    def poll_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(MAX_CONCURRENT_POLLS) as pool:
            for batch in batches:
                readings = list(pool.map(fetch_reading, batch.to_pylist()))
                yield pa.RecordBatch.from_pylist(readings, arrow_schema)

    repartitioned = repartition_across_cores(
        targets.select("reading_id", "device_key", "url"), "device_key"
    )
    return repartitioned.mapInArrow(poll_partition, schema)


def poll_on_schedule(
    tables: Tables,
    store: Store,
    feed_folder: str,
    every_seconds: int = 60,
    times: int | None = None,
    fetch: Fetch = http.request,
) -> None:
    """Poll all devices at a fixed interval and append the readings to ``feed_folder``.

    Runs indefinitely unless ``times`` limits the number of polls. The sensor streaming jobs use the
    folder as their source. Reading IDs are reserved in the store before each poll, so they stay
    unique when a poll is retried after a crash.
    """
    load_rules(tables, store)
    devices, device_count = materialize_with_count(
        with_row_number(store.read("rules"), "n", ["line_id"])
    )
    poll_count = 0
    finished = threading.Event()

    def poll_devices(_batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal poll_count
        if poll_count != times:
            last_id = store.mark("last_reading_id") or 0
            with store.transaction() as transaction:
                transaction.set_mark("last_reading_id", last_id + device_count)
            readings = poll_sensors(
                devices.withColumn("reading_id", F.col("n") + last_id), fetch
            )
            readings.write.mode("append").parquet(feed_folder)
            poll_count += 1
        if poll_count == times:
            finished.set()

    query = (
        store.spark.readStream.format("rate-micro-batch")
        .load(rowsPerBatch=1, numPartitions=1)
        .writeStream.foreachBatch(poll_devices)
        .trigger(processingTime=f"{every_seconds} seconds")
        .start(checkpointLocation=f"{store.root}/_checkpoint")
    )
    try:
        while not (finished.is_set() or query.awaitTermination(0.2)):
            pass
    finally:
        query.stop()
