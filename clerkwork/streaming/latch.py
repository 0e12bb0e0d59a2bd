"""Keyed state for alert detection: each device's last value, retry count and open-alert flag."""

from __future__ import annotations

from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clerkwork.operators.rows import union_all
from clerkwork.plans.sensors.alerts import AlertPolicy
from clerkwork.plans.sensors.devices import STATE_COLUMNS
from clerkwork.streaming.device_state import (
    update_device_states,
    read_checkpoint_entries,
)

_ALERT_FIELD_TYPES = {
    "reading_id": "long",
    "polled": "long",
    "reading_value": "double",
    "rule": "string",
}


class _AlertState(NamedTuple):
    last_value: float | None = None
    retry_qty: int = 0
    alert_open: bool = False


def _state_from_row(row: Row) -> _AlertState:
    return _AlertState(*(row[name] for name in STATE_COLUMNS))


def _update_alert_state(
    policy: AlertPolicy, saved: tuple | None, rows: list[Row]
) -> tuple[_AlertState | None, list[Row]]:
    steps, alerts = [], []
    for row in rows:
        if row.legacy is None:
            steps.append(row)
        else:
            saved = (
                (saved or _state_from_row(row)) if row.legacy == "INHERITED" else None
            )
    steps.sort(key=lambda step: (step.batch, step.taken, step.reading_value is None))

    state = _AlertState(*(saved or ()))
    for _, batch_steps in groupby(steps, attrgetter("batch")):
        pre_batch_state = state
        for step in batch_steps:
            was_open = state.alert_open
            state = _compute_next_state(policy, step, pre_batch_state, state.alert_open)
            if state.alert_open and not was_open and not step.settled:
                alerts.append(Row(**{name: step[name] for name in _ALERT_FIELD_TYPES}))
    return (state if saved or steps else None), alerts


def _compute_next_state(
    policy: AlertPolicy, step: Row, pre_batch_state: _AlertState, was_open: bool
) -> _AlertState:
    if step.settled:
        return _state_from_row(step)
    max_retries = policy.retry_count
    retries = step.retry_qty
    if step.in_first_run:
        continues_run = (
            step.last_value == pre_batch_state.last_value or not policy.equal_values
        )
        prior_retries = pre_batch_state.retry_qty if continues_run else 0
        retries = max(prior_retries, min(prior_retries + step.taken, max_retries))
    return _AlertState(step.last_value, retries, was_open or retries == max_retries)


def detect_stateful_alerts(
    steps: DataFrame, initial_state: DataFrame, changes: DataFrame, policy: AlertPolicy
) -> DataFrame:
    """Return the state-dependent alerts for a stream of ``condense_readings`` output.

    ``initial_state`` and the ``changes`` stream come from a ``DeviceLog``.
    """
    steps = steps.where("is_step").withColumn("polled", F.unix_micros("polled_at"))
    keyed_state_columns = ["device", *STATE_COLUMNS]
    events = [
        steps.select(
            *keyed_state_columns,
            "batch",
            "taken",
            "settled",
            "in_first_run",
            *_ALERT_FIELD_TYPES,
        ),
        changes.where("legacy IS NOT NULL").select(*keyed_state_columns, "legacy"),
    ]
    alerts = update_device_states(
        union_all(events),
        initial_state.where("retry_qty IS NOT NULL").select(*keyed_state_columns),
        partial(_update_alert_state, policy),
        ", ".join(map(" ".join, _ALERT_FIELD_TYPES.items())),
    )
    return alerts.withColumn("polled_at", F.timestamp_micros("polled")).drop("polled")


def read_checkpoint_states(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> DataFrame:
    """Read each ``state_key`` and its state after the given batch from the state store files."""
    entries = read_checkpoint_entries(spark, checkpoint, batch_id)
    return entries.withColumnRenamed("device", "state_key")
