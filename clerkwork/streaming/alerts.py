"""Generate fault reports from a stream of readings, keeping all state in Spark's state store.

Each micro-batch reads and writes only the state buckets of its own devices. Readings can be heavily
skewed toward one device, so no stateful operator processes them all row by row. This requires two
streaming queries:

1. The compaction stream gets each device's rule and last accepted reading from ``gate``. It uses
   these to evaluate the batch, splitting hot devices into parallel slices, and compacts it to the
   few readings whose effect depends on the state.
2. The reporting stream uses ``latch`` to apply those readings to each device's retry count and
   open-alert flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clerkwork.operators.rows import union_all
from clerkwork.operators.scratch import new_scratch_path, scratch_scope
from clerkwork.plans.sensors import faults, jobs, readings
from clerkwork.plans.sensors.alerts import (
    CONDENSED_SCHEMA,
    REJECTED_COLUMNS,
    AlertPolicy,
    condense_readings,
)
from clerkwork.plans.sensors.devices import LAST_ACCEPTED_SCHEMA, STATE_COLUMNS
from clerkwork.plans.sensors.faults import ReportSettings
from clerkwork.sinks.store import Store, Transaction
from clerkwork.sources.schemas import SCHEMAS
from clerkwork.sources.tables import Tables
from clerkwork.streaming.device_log import DeviceLog, with_rule_fields
from clerkwork.streaming.device_state import estimate_state_partitions
from clerkwork.streaming.feeds import (
    Feed,
    ChainedQuery,
    checkpoint_path,
    start_idempotent_stream,
    drain_batch,
    last_batch,
)
from clerkwork.streaming.gate import compute_admissions
from clerkwork.streaming.handover import StagingQueue
from clerkwork.streaming.latch import read_checkpoint_states, detect_stateful_alerts


def stream_alerts(
    tables: Tables,
    store: Store,
    feed: Feed,
    policy: AlertPolicy = AlertPolicy(),
    settings: ReportSettings = ReportSettings(),
    queue: bool = False,
) -> StreamingQuery | ChainedQuery:
    """Generate fault reports from incoming readings, processed in arrival order.

    Appends to ``fault_reports`` and upserts into ``set_aside``, in addition to the tables written by
    ``load_rules``. The first run bootstraps its state from the state files, or from a batch
    watcher's state in the same store. Rule changes are picked up on every start. If ``queue`` is
    set, the reports' ERP payloads are appended to ``outbox`` in the same transaction. With an
    ``availableNow`` feed, this call blocks until the run finishes.
    """
    jobs.load_rules(tables, store)
    device_log = _open_device_log(store)
    fingerprint = jobs.get_rules_fingerprint(store)
    if device_log.fingerprint != fingerprint:
        states_df = (
            read_stream_state(store)
            if device_log.fingerprint
            else jobs.load_watcher_state(tables, store)
        )
        device_log.record(store.read("rules"), states_df, fingerprint)

    staging = StagingQueue(store.spark, f"{store.root}/condensed", feed.every_seconds)
    num_partitions = estimate_state_partitions(device_log.seed())
    compaction_query = _start_compaction_stream(
        store, feed, staging, device_log, policy, num_partitions
    )
    try:
        if feed.every_seconds is None:
            compaction_query.awaitTermination()
        reporting_query = _start_reporting_stream(
            store, staging, device_log, policy, settings, queue, num_partitions
        )
    except BaseException:
        compaction_query.stop()
        raise
    if feed.every_seconds is not None:
        return ChainedQuery(compaction_query, reporting_query)
    reporting_query.awaitTermination()
    staging.all_taken()
    return reporting_query


def _open_device_log(store: Store) -> DeviceLog:
    return DeviceLog(store.spark, f"{store.root}/device_log")


def _materialize_in_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Materialize a micro-batch and read it back in the caller's session.

    The stream's own session has adaptive query execution disabled and only as many shuffle
    partitions as the state needs.
    """
    batch_df.write.parquet(path := new_scratch_path(spark))
    return spark.read.schema(batch_df.schema).parquet(path)


def _start_compaction_stream(
    store: Store,
    feed: Feed,
    to: StagingQueue,
    device_log: DeviceLog,
    policy: AlertPolicy,
    num_partitions: int,
) -> StreamingQuery:
    parsed_df = readings.parsed(feed.read(store.spark, SCHEMAS["sensor_readings"]))
    admissions_df = compute_admissions(
        parsed_df, device_log.seed(), device_log.changes()
    )

    def compact_batch(batch_df: DataFrame, batch_id: int) -> None:
        if to.has(batch_id):
            drain_batch(batch_df)
            return
        with scratch_scope(store.spark):
            batch_df = _materialize_in_session(store.spark, batch_df)
            readings_df = batch_df.where("rule IS NULL").select(*parsed_df.columns)
            devices_df = with_rule_fields(
                batch_df.where("rule IS NOT NULL").select(*admissions_df.columns)
            )
            batch_id_col = F.lit(batch_id).cast("long")
            to.put(
                condense_readings(readings_df, devices_df, policy).withColumn(
                    "batch", batch_id_col
                ),
                batch_id,
            )

    checkpoint = f"{checkpoint_path(store)}-gate"
    return feed.start(
        union_all([parsed_df, admissions_df]), checkpoint, compact_batch, num_partitions
    )


def _start_reporting_stream(
    store: Store,
    source: StagingQueue,
    device_log: DeviceLog,
    policy: AlertPolicy,
    settings: ReportSettings,
    queue: bool,
    num_partitions: int,
) -> StreamingQuery:
    compacted_df = source.feed.read(store.spark, f"{CONDENSED_SCHEMA}, batch long")
    resolved_df = compacted_df.where("reading_value IS NULL OR is_alert")
    resolved_df = resolved_df.select(*REJECTED_COLUMNS, "reading_value", "rule")
    stateful_alerts_df = detect_stateful_alerts(
        compacted_df, device_log.seed(), device_log.changes(), policy
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        source.taking()
        batch_df = _materialize_in_session(store.spark, batch_df)
        alerts_df = with_rule_fields(batch_df.where("reading_value IS NOT NULL"))
        rejected_df = batch_df.where("reading_value IS NULL").select(*REJECTED_COLUMNS)
        run_no = jobs.record_reports(
            store,
            transaction,
            faults.render_fault_reports(alerts_df, settings),
            rejected_df,
        )
        if queue:
            jobs.enqueue_pending_reports(store, transaction, run_no, settings)

    results_df = union_all([resolved_df, stateful_alerts_df])
    return start_idempotent_stream(
        source.feed, results_df, store, process_batch, most_partitions=num_partitions
    )


def read_stream_state(store: Store) -> DataFrame:
    """Read the state of ``stream_alerts`` as of its last commit. Safe while the stream is running."""
    if (batch_id := last_batch(store)) is not None:
        states_df = read_checkpoint_states(
            store.spark, checkpoint_path(store), batch_id
        )
    elif (device_log := _open_device_log(store)).fingerprint:
        states_df = (
            device_log.seed()
            .where("retry_qty IS NOT NULL")
            .withColumnRenamed("device", "state_key")
        )
    else:
        raise ValueError(f"no alert stream has run in {store.root}")
    return states_df.selectExpr(
        "state_key", *STATE_COLUMNS, f"cast(NULL AS {LAST_ACCEPTED_SCHEMA}) last_taken"
    )


def export_stream_state(store: Store, to: str | None = None) -> None:
    """Export the alert stream's state as a snapshot for bootstrapping a watcher or a new stream.

    Overwrites the directory ``to``, which defaults to ``state_files`` under the store root.
    """
    jobs.write_snapshot(read_stream_state(store), to or f"{store.root}/state_files")
