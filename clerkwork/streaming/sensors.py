"""Deduplicated sensor reading streams: date-partitioned ingestion and hourly metrics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clerkwork.functions.documents import is_http_success
from clerkwork.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    seconds_between,
    truncate_to_utc_hour,
)
from clerkwork.operators.rows import union_all
from clerkwork.operators.scratch import materialize
from clerkwork.plans.sensors import jobs, readings
from clerkwork.sinks.store import Store, Transaction
from clerkwork.sources.schemas import SCHEMAS
from clerkwork.sources.tables import Tables
from clerkwork.streaming.feeds import Feed, start_idempotent_stream

LATE_AFTER_SECONDS = 600
DEDUP_WINDOW_HOURS = 6

_HOUR_KEY = ["device_key", "hour_start"]
_PROGRESS_KEY = "latest_poll_and_watermark"


def _consume_deduplicated(
    feed: Feed,
    store: Store,
    memory_hours: int,
    history_tables: Sequence[str],
    process_batch: Callable[[Transaction, DataFrame], None],
) -> StreamingQuery:
    """Pass each reading to ``process_batch`` exactly once, no matter how late it arrives.

    ``process_batch`` must record the readings in ``history_tables``, partitioned by day.

    Spark's state store holds the ids polled within ``memory_hours`` of the latest poll and drops
    their duplicates without reading any table. The watermark would also drop every older reading,
    so those bypass it and are deduplicated against the matching partitions of ``history_tables``.
    """
    if memory_hours < 1:
        raise ValueError("the stream must remember at least an hour")
    polls = feed.read(store.spark, SCHEMAS["sensor_readings"])
    watermarked = polls.withWatermark("polled_at", f"{memory_hours} hours")
    branches = {
        True: watermarked.dropDuplicatesWithinWatermark(["reading_id"]),
        False: polls,
    }
    combined = union_all(
        df.withColumn("recent", F.lit(is_recent)) for is_recent, df in branches.items()
    )

    def deduplicate_and_process(transaction: Transaction, batch: DataFrame) -> None:
        # Spark's own watermark, which also starts at the epoch, is never ahead of this one.
        latest_poll, watermark = store.mark(_PROGRESS_KEY) or (0, 0)
        watermark = max(
            watermark, latest_poll - memory_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
        )
        polled_micros = F.unix_micros("polled_at")
        batch = materialize(batch.where(F.col("recent") == (polled_micros > watermark)))
        batch_latest_poll, all_recent = batch.agg(
            F.max(polled_micros), F.bool_and("recent")
        ).first()

        late_df = batch.where("NOT recent").dropDuplicates(["reading_id"])
        if all_recent is False and store.has(history_tables[0]):
            late_df = readings.filter_new_readings(
                late_df, union_all(map(store.read, history_tables))
            )
        process_batch(
            transaction, batch.where("recent").unionByName(late_df).drop("recent")
        )
        transaction.set_mark(
            _PROGRESS_KEY, [max(latest_poll, batch_latest_poll or 0), watermark]
        )

    return start_idempotent_stream(feed, combined, store, deduplicate_and_process)


def stream_ingest(
    store: Store, feed: Feed, memory_hours: int = DEDUP_WINDOW_HOURS
) -> StreamingQuery:
    """Ingest deduplicated readings, partitioned by day.

    Successful polls are appended to ``readings`` and the rest to ``quarantine``.
    """
    is_success = is_http_success(F.col("http_status"))
    table_filters = {"readings": is_success, "quarantine": ~is_success}

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        for name, condition in table_filters.items():
            transaction.append(
                name, readings.with_poll_date(batch.where(condition)), ["poll_date"]
            )

    return _consume_deduplicated(
        feed, store, memory_hours, list(table_filters), process_batch
    )


def read_ingest_counts(store: Store) -> DataFrame:
    """Count stored, quarantined and late readings from ``stream_ingest`` per device and day."""
    ingested = union_all(
        store.read(name).withColumn("kept", F.lit(name == "readings"))
        for name in ("readings", "quarantine")
    )
    is_late = seconds_between("polled_at", "received_at") > LATE_AFTER_SECONDS
    return (
        readings.with_device_key(ingested)
        .groupBy("device", "poll_date")
        .agg(
            F.count_if("kept").alias("stored"),
            F.count_if(~F.col("kept")).alias("quarantined"),
            F.count_if(is_late).alias("late"),
        )
    )


def stream_hourly(
    tables: Tables, store: Store, feed: Feed, memory_hours: int = DEDUP_WINDOW_HOURS
) -> StreamingQuery:
    """Maintain health metrics per device and hour in ``hourly``.

    Aggregated readings are recorded in ``judged``, so a late duplicate is not counted twice.
    """
    jobs.load_rules(tables, store)

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        evaluated = readings.evaluate_readings(batch, transaction.read("rules")).where(
            "device_key IS NOT NULL"
        )
        transaction.append("judged", readings.with_poll_date(evaluated), ["poll_date"])
        batch_metrics = _to_hourly_metrics(transaction.written("judged"))
        (first_hour,) = batch_metrics.agg(F.min(F.unix_seconds("hour_start"))).first()
        is_recent = F.col("hour_start") >= F.timestamp_seconds(F.lit(first_hour))
        transaction.merge(
            "hourly",
            batch_metrics,
            _HOUR_KEY,
            _aggregate_hourly_metrics,
            nearby=is_recent,
        )

    return _consume_deduplicated(feed, store, memory_hours, ["judged"], process_batch)


def _to_hourly_metrics(evaluated: DataFrame) -> DataFrame:
    """Convert each reading to a single-reading partial aggregate for its hour."""
    latest_expr = f"struct({', '.join(readings.POLL_ORDER)}, reading_value)"
    return evaluated.withColumn(
        "hour_start", truncate_to_utc_hour("polled_at")
    ).selectExpr(
        *_HOUR_KEY,
        "1L AS polls",
        "bigint(reading_value IS NULL) AS unusable",
        "bigint(outcome = 'ABNORMAL') AS abnormal",
        "reading_value AS min_value",
        "reading_value AS max_value",
        f"if(reading_value IS NULL, NULL, {latest_expr}) AS latest",
    )


def _aggregate_hourly_metrics(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*_HOUR_KEY).agg(
        *(F.sum(name).alias(name) for name in ("polls", "unusable", "abnormal")),
        F.min("min_value").alias("min_value"),
        *(F.max(name).alias(name) for name in ("max_value", "latest")),
    )


def read_hourly_metrics(store: Store) -> DataFrame:
    """Return the current metrics written by ``stream_hourly``."""
    metrics = store.read("hourly")
    return metrics.withColumn("last_value", F.col("latest.reading_value")).drop(
        "latest"
    )
