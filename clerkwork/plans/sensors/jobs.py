"""Jobs for sensor monitoring and for training models on sensor readings."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.concurrency import run_concurrently
from clerkwork.operators.joins import distinct_keys
from clerkwork.operators.scratch import materialize
from clerkwork.plans.sensors import devices, early_warning, faults, ranges, readings
from clerkwork.plans.sensors.alerts import AlertPolicy, WatcherRun
from clerkwork.plans.sensors.devices import STATE_COLUMNS
from clerkwork.plans.sensors.faults import ReportSettings
from clerkwork.plans.sensors.intake import ReadingIngestor
from clerkwork.sinks.exports import replacing
from clerkwork.sinks.store import Store, Transaction
from clerkwork.sources.tables import Tables, select_file_lines
from clerkwork.streaming.feeds import last_batch

_RUN_STATE_COLUMNS = (*STATE_COLUMNS, "last_taken")
_LAST_ACCEPTED_ORDER = [f"last_taken.{name}" for name in readings.POLL_ORDER]

# Metadata keys in the watcher's store.
_RULES_FROM = "rules_from"
_STATE_KEYED_BY = "state_keyed_by"
_LAST_RUN = "last_run"
_LAST_QUEUED_RUN = "last_queued_run"


def _compute_rules_fingerprint(tool_files: DataFrame) -> str:
    """Compute a fingerprint of the rule lines for change detection."""
    digest = F.hex(F.zeroifnull(F.bit_xor(F.xxhash64("line_id", "line_text"))))
    return (
        select_file_lines(tool_files, "devices")
        .agg(F.concat_ws("x", F.count("*"), digest))
        .first()[0]
    )


def get_rules_fingerprint(store: Store) -> str | None:
    """Return the fingerprint of the lines that the stored rules were loaded from."""
    return store.mark(_RULES_FROM)


def _write_rules(
    transaction: Transaction, tool_files: DataFrame, fingerprint: str
) -> DataFrame:
    lines = devices.parse_rule_lines(tool_files)
    transaction.replace("rules", devices.select_valid_rules(lines))
    rules = transaction.read("rules")
    transaction.replace("refused_rules", devices.refused_rules(lines, rules))
    transaction.set_mark(_RULES_FROM, fingerprint)
    return rules


def load_rules(tables: Tables, store: Store) -> None:
    """Validate the device files and overwrite ``rules`` and ``refused_rules`` if they changed."""
    if (fingerprint := _compute_rules_fingerprint(tables["tool_files"])) != store.mark(
        _RULES_FROM
    ):
        with store.transaction() as transaction:
            _write_rules(transaction, tables["tool_files"], fingerprint)


def load_devices(tables: Tables, store: Store) -> None:
    """Load the rules and re-key the device state to match them.

    The state comes from the store, or from the state files on the first run. Overwrites ``rules``,
    ``refused_rules``, ``skipped_state_lines`` and ``state``. Writes nothing if the rule lines are
    unchanged since the last call.
    """
    _ensure_not_streaming(store)
    tool_files = tables["tool_files"]
    fingerprint = _compute_rules_fingerprint(tool_files)
    if fingerprint == store.mark(_RULES_FROM) == store.mark(_STATE_KEYED_BY):
        return
    with store.transaction() as transaction:
        transaction.replace(
            "skipped_state_lines", devices.skipped_state_lines(tool_files)
        )
        rules = _write_rules(transaction, tool_files, fingerprint)
        transaction.replace(
            "state",
            devices.migrate_legacy_states(load_watcher_state(tables, store), rules),
        )
        transaction.set_mark(_STATE_KEYED_BY, fingerprint)


def _ensure_not_streaming(store: Store) -> None:
    """Raise if a stream has written to the store, since the ``state`` table is then stale."""
    if last_batch(store) is not None:
        raise ValueError(
            f"the state in {store.root} is an alert stream's; export that instead"
        )


def load_watcher_state(tables: Tables, store: Store) -> DataFrame:
    """Load the batch watcher's state, falling back to the state files before its first run."""
    return (
        store.read("state")
        if store.has("state")
        else devices.load_saved_states(tables["tool_files"])
    )


def load_watched_devices(store: Store) -> DataFrame:
    """Return the device rules joined with their current state."""
    return devices.with_state(store.read("rules"), store.read("state"))


def record_reports(
    store: Store,
    transaction: Transaction,
    reports: DataFrame,
    rejected_readings: DataFrame,
) -> int:
    """Append to ``fault_reports``, upsert into ``set_aside`` and return the new ``run_no``."""
    run_no = (store.mark(_LAST_RUN) or 0) + 1
    transaction.upsert("set_aside", rejected_readings, ["reading_id"])
    transaction.append("fault_reports", reports.withColumn("run_no", F.lit(run_no)))
    transaction.set_mark(_LAST_RUN, run_no)
    return run_no


def _process_readings(
    store: Store,
    transaction: Transaction,
    polls: DataFrame,
    policy: AlertPolicy,
    settings: ReportSettings,
) -> DataFrame:
    """Run the watcher on the readings and return its ``activity`` joined with the device rules.

    Rules and states are filtered to the polled devices at scan time, so a small run stays cheap
    even in a large plant. Reports and state are committed atomically, so no report is lost or
    duplicated.
    """
    device_keys = distinct_keys(polls, "device")
    rules = store.read("rules", device_keys)
    states = store.read("state", device_keys.toDF("state_key"))
    run = WatcherRun.over(polls, devices.with_state(rules, states), policy)
    columns = ["'OWN' AS origin", "device AS state_key", *STATE_COLUMNS, "last_taken"]
    transaction.upsert("state", run.activity.selectExpr(*columns), ["state_key"])
    record_reports(
        store,
        transaction,
        faults.fault_reports(run.alerts, rules, settings),
        run.set_aside,
    )
    return run.activity.join(rules, "device")


def _prepare_ingestor(
    tables: Tables, store: Store, bytes_per_batch: int | None
) -> ReadingIngestor:
    ingestor = ReadingIngestor(tables, store)
    steps = (
        lambda: load_devices(tables, store),
        lambda: ingestor.land(bytes_per_batch),
    )
    run_concurrently(tables.spark, *steps)
    return ingestor


def watch_sensors(
    tables: Tables,
    store: Store,
    policy: AlertPolicy = AlertPolicy(),
    settings: ReportSettings = ReportSettings(),
    dry_run: bool = False,
    bytes_per_batch: int | None = None,
) -> None:
    """Generate fault reports incrementally from unprocessed readings.

    Each reading is either accepted or written to ``set_aside`` with a rejection reason. Maintains
    ``fault_reports`` and ``state`` in addition to the tables written by ``load_devices``. New files
    are ingested in batches of ``bytes_per_batch``, which does not affect the reports. A dry run
    writes only ``preview``, containing the reports that would be generated.
    """
    if dry_run:
        rules = materialize(devices.rules_of(tables["tool_files"]))
        device_states = devices.restore_device_states(
            rules, load_watcher_state(tables, store)
        )
        run = WatcherRun.over(
            materialize(ReadingIngestor(tables, store).preview()), device_states, policy
        )
        store.publish(preview=faults.fault_reports(run.alerts, rules, settings))
        return
    ingestor = _prepare_ingestor(tables, store, bytes_per_batch)
    with store.transaction() as transaction:
        _process_readings(store, transaction, ingestor.pending(), policy, settings)
        ingestor.mark_taken(transaction)


def watch_day_by_day(
    tables: Tables,
    store: Store,
    policy: AlertPolicy = AlertPolicy(),
    settings: ReportSettings = ReportSettings(),
    last_day: date = date.max,
    bytes_per_batch: int | None = None,
) -> None:
    """Run the watcher once per UTC day with unprocessed readings, carrying the state forward.

    Stores the counts and final state per day and device in ``runs``. Late-arriving readings are
    merged into their day's run, or rejected if the device's state has already advanced past them.
    Readings after ``last_day`` stay pending until a later call.
    """
    ingestor = _prepare_ingestor(tables, store, bytes_per_batch)
    polls = ingestor.pending()
    days = sorted(day for (day,) in polls.select("poll_date").distinct().collect())
    days_to_process = [day for day in days if day <= last_day]
    # If there is nothing to process, run once on empty input so the tables are still created.
    for day in days_to_process or [date(1970, 1, 1)]:
        daily_polls = polls.where(F.col("poll_date") == day)
        with store.transaction() as transaction:
            counts = _process_readings(
                store, transaction, daily_polls, policy, settings
            ).select(
                F.lit(day).alias("run_date"),
                "device_key",
                "readings",
                "alerts",
                *_RUN_STATE_COLUMNS,
            )
            same_day = F.col("run_date") == day
            transaction.merge(
                "runs", counts, ["run_date", "device_key"], _aggregate_runs, same_day
            )
            ingestor.mark_taken(
                transaction, day if day < max(days, default=day) else None
            )


def _aggregate_runs(runs: DataFrame) -> DataFrame:
    return runs.groupBy("run_date", "device_key").agg(
        *(F.sum(name).alias(name) for name in ("readings", "alerts")),
        *(
            F.max_by(name, F.struct(*_LAST_ACCEPTED_ORDER)).alias(name)
            for name in _RUN_STATE_COLUMNS
        ),
    )


def queue_fault_reports(
    store: Store, settings: ReportSettings = ReportSettings()
) -> None:
    """Append ERP payloads to ``outbox`` for the new reports of a watcher or alert stream.

    The last queued run number is committed atomically with its payloads, so a restart creates no
    duplicates. Files from earlier runs are pruned using file statistics.
    """
    if (last_run_no := store.mark(_LAST_RUN)) is None:
        raise ValueError(f"no watcher has run in {store.root}")
    if last_run_no != store.mark(_LAST_QUEUED_RUN):
        with store.transaction() as transaction:
            enqueue_pending_reports(store, transaction, last_run_no, settings)


def enqueue_pending_reports(
    store: Store, transaction: Transaction, run_no: int, settings: ReportSettings
) -> None:
    """Enqueue the reports up to and including ``run_no`` that are not yet in the outbox."""
    is_pending = F.col("run_no").between(
        (store.mark(_LAST_QUEUED_RUN) or 0) + 1, run_no
    )
    reports = transaction.read("fault_reports").where(is_pending)
    payloads = faults.build_payloads(reports, settings)
    transaction.append("outbox", payloads.withColumn("run_no", F.lit(run_no)))
    transaction.set_mark(_LAST_QUEUED_RUN, run_no)


def read_outbox_after_run(store: Store, run_no: int) -> tuple[DataFrame, int]:
    """Return the outbox payloads queued after ``run_no`` and the last run number they cover.

    Safe to call while the watcher is running. Files from earlier runs are pruned using file
    statistics.
    """
    if (last_queued_run := store.mark(_LAST_QUEUED_RUN)) is None:
        raise ValueError(f"no fault reports were queued in {store.root}")
    if last_queued_run < run_no:
        raise ValueError(
            f"the outbox in {store.root} ends at run {last_queued_run}, before run {run_no}"
        )
    return (
        store.read("outbox").where(
            F.col("run_no").between(run_no + 1, last_queued_run)
        ),
        last_queued_run,
    )


def export_state(store: Store, to: str | None = None) -> None:
    """Export the batch watcher's state as a snapshot usable as the state files of a first run.

    Overwrites the directory ``to``, which defaults to the store's ``state_files`` subdirectory.
    """
    _ensure_not_streaming(store)
    write_snapshot(store.read("state"), to or f"{store.root}/state_files")


def write_snapshot(states: DataFrame, to: str) -> None:
    """Write the states as sorted comma-separated lines, using JSON for keys a line cannot encode."""
    lines, records = devices.build_state_snapshot(materialize(states))
    with replacing(states.sparkSession, to) as output_dir:
        lines.write.text(output_dir)
        records.write.mode("append").json(output_dir)


def learn_sensor_ranges(tables: Tables, store: Store, cutoff: datetime) -> None:
    """Learn normal ranges from the readings before the cutoff and flag outliers among the rest.

    Overwrites ``ranges``, ``flagged``, and ``agreement``, which compares the flags with the rules.
    """
    polls = tables["sensor_readings"]
    before_cutoff = F.col("polled_at") < cutoff
    with store.transaction() as transaction:
        transaction.replace(
            "ranges", ranges.learn_ranges(readings.values(polls.where(before_cutoff)))
        )
        flagged = ranges.flag_outliers(
            polls.where(~before_cutoff), transaction.read("ranges")
        )
        transaction.replace("flagged", flagged)
        rules = devices.rules_of(tables["tool_files"])
        transaction.replace(
            "agreement", ranges.agreement(transaction.read("flagged"), rules)
        )


def learn_early_warning(tables: Tables, store: Store, cutoff: datetime) -> None:
    """Train a model to predict sustained faults on readings before the cutoff and score the rest.

    Overwrites ``model``, ``risks`` and ``quality``.
    """
    rules = devices.rules_of(tables["tool_files"])
    examples = materialize(
        early_warning.build_training_examples(tables["sensor_readings"], rules)
    )
    with store.transaction() as transaction:
        transaction.replace("model", early_warning.fit(examples, cutoff))
        held_out = examples.where(F.col("polled_at") >= cutoff)
        transaction.replace(
            "risks", early_warning.score(held_out, transaction.read("model"))
        )
        transaction.replace("quality", early_warning.quality(transaction.read("risks")))
