"""Decide when sensor readings raise a fault alert.

Consecutive abnormal readings with the same value increment a retry count. When it reaches the
limit, an alert opens and a fault is reported; further reports are suppressed until a normal
reading closes the alert. The state is not computed sequentially. It is derived from the positions
of the latest value change, the latest normal reading and the latest reading at the retry limit.
These are running maxima, so slices of a device's readings can be processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.scratch import materialize
from clerkwork.operators.sequences import (
    RunningAggregate,
    OrderedGroups,
    previous_max,
    running_last,
    running_max,
    running_sum,
    previous_value,
)
from clerkwork.plans.sensors import readings as polls
from clerkwork.plans.sensors.devices import STATE_COLUMNS
from clerkwork.plans.sensors.readings import ARRIVAL_ORDER, POLL_ORDER

REJECTED_COLUMNS = ("device", *ARRIVAL_ORDER, "outcome")
CONDENSED_SCHEMA = """device string, received_at timestamp, polled_at timestamp, reading_id long,
    outcome string, reading_value double, rule string, taken long, last_value double, retry_qty int,
    alert_open boolean, settled boolean, in_first_run boolean, is_alert boolean, is_step boolean"""

_SAVED_STATE_COLUMNS = dict(
    zip(STATE_COLUMNS, ("saved_value", "saved_retries", "saved_open"))
)


@dataclass(frozen=True)
class AlertPolicy:
    retry_count: int = 5
    """Number of consecutive abnormal readings required to raise an alert."""
    equal_values: bool = True
    """Whether those readings must have the same value. If so, a noisy sensor may never alert."""

    def __post_init__(self) -> None:
        if self.retry_count < 1:
            raise ValueError("the retry count must be at least 1")


def _with_alert_state(
    sequences: OrderedGroups, policy: AlertPolicy, **extra_aggs: RunningAggregate
) -> OrderedGroups:
    """Add the alert state and ``decision`` after each reading. Null readings do not affect state.

    ``taken`` is the running count of accepted readings, and ``normal_at`` is its value at the
    latest normal reading. ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    retry_limit = policy.retry_count
    value_changed = "NOT reading_value <=> coalesce(previous, saved_value)"
    restarts_count = f"abnormal AND {value_changed}" if policy.equal_values else "false"
    with_retries = (
        sequences.scan(
            taken=running_sum(F.expr("if(abnormal IS NULL, 0, weight)")),
            previous=previous_value(F.col("reading_value")),
            **extra_aggs,
        )
        .scan(
            normal_at=running_max(F.expr("if(NOT abnormal, taken, -1)")),
            zero_at=running_max(
                F.expr(
                    f"CASE WHEN NOT abnormal THEN taken WHEN {restarts_count} THEN taken - 1 END"
                )
            ),
        )
        .with_columns(
            last_value=F.coalesce("reading_value", "previous", "saved_value"),
            retry_qty=F.expr(f"""int(if(zero_at IS NULL,
                           greatest(saved_retries, least(saved_retries + taken, {retry_limit})),
                           least(taken - zero_at, {retry_limit})))"""),
        )
    )
    at_limit = f"(abnormal IS TRUE AND retry_qty = {retry_limit})"
    was_open = "coalesce(full_before, if(saved_open, 0, -1)) > normal_at"
    return with_retries.scan(
        full_before=previous_max(F.expr(f"if({at_limit}, taken, NULL)"))
    ).with_columns(
        alert_open=F.expr(f"{at_limit} OR {was_open}"),
        decision=F.expr(f"if({at_limit}, if({was_open}, 'SKIP', 'ALERT'), NULL)"),
    )


def trace_alert_state(
    readings: DataFrame,
    devices: DataFrame,
    *extra_cols: str,
    policy: AlertPolicy = AlertPolicy(),
    all_normal: bool = False,
) -> OrderedGroups:
    """Return the output of ``build_usable_sequences`` with the alert state after each reading.

    ``devices`` holds the rules and their restored state; ``extra_cols`` are passed through.
    """
    columns = ["device_key", *extra_cols, *_SAVED_STATE_COLUMNS.values()]
    devices = devices.withColumnsRenamed(_SAVED_STATE_COLUMNS)
    sequences = polls.build_usable_sequences(
        readings, devices, *columns, all_normal=all_normal
    )
    return _with_alert_state(sequences, policy)


def _nullify_stale_readings(
    sequences: OrderedGroups, order_by: Sequence[str]
) -> OrderedGroups:
    """Null out readings at or before ``last_taken``, or polled before an already accepted one."""
    position_cols = list(dict.fromkeys(["polled_at", *order_by]))
    is_stale = F.struct(*position_cols) <= F.struct(
        *(F.col(f"last_taken.{name}") for name in position_cols)
    )
    if tuple(order_by) != POLL_ORDER:
        accepted_poll_time = F.when(F.isnull("abnormal") | is_stale, None).otherwise(
            F.col("polled_at")
        )
        sequences = sequences.scan(polled_until=previous_max(accepted_poll_time))
        is_stale |= F.expr("polled_at < polled_until")
    return sequences.with_columns(
        stale=F.isnotnull("abnormal") & is_stale
    ).with_columns(
        outcome=F.when(F.col("stale"), "STALE").otherwise(polls.outcome()),
        reading_value=F.expr("if(stale, NULL, reading_value)"),
        abnormal=F.expr("if(stale, NULL, abnormal)"),
    )


def _deduplicate_and_mask_readings(
    evaluated: OrderedGroups, order_by: Sequence[str], *extra_cols: str
) -> OrderedGroups:
    """Deduplicate the ``evaluated`` readings and null out stale or unusable values."""
    time_cols = [name for name in ARRIVAL_ORDER if name not in order_by]
    return (
        _nullify_stale_readings(evaluated, order_by)
        .select(*time_cols, "outcome", "reading_value", "abnormal", *extra_cols)
        .without_copies(uneventful=F.expr("abnormal IS FALSE"))
    )


def condense_readings(
    parsed_df: DataFrame, devices: DataFrame, policy: AlertPolicy
) -> DataFrame:
    """Reduce parsed readings, in arrival order, to the rows needed to update any prior state.

    From a device's first normal reading on, the state is independent of the prior state
    (``settled``) and ``is_alert`` is final. Before that, only a few readings depend on it: the
    start of the first run of equal values, which may complete an earlier retry count, and the
    first reading to reach the retry limit after that run. These and the device's last reading are
    flagged ``is_step``. Rejected readings have a null value.

    ``devices`` holds each device's rule (also serialized as ``rule``), its ``last_taken`` and its
    ``backlog``, which is how far below zero its retry count can be.
    """
    # A count above the limit never triggers, deferring the first run until the real state is known.
    placeholder_state = (
        F.col("reading_value"),
        F.lit(policy.retry_count + 1),
        F.lit(False),
    )
    # Device keys often share a prefix, so sorting by a hash of the key first is much faster.
    parsed_df, devices = (
        df.withColumn("_hash", F.xxhash64("device")) for df in (parsed_df, devices)
    )
    arrivals = OrderedGroups.of(parsed_df, ["_hash", "device"], ARRIVAL_ORDER)
    # The serialized rule is several times the size of a reading, and only abnormal ones need it.
    rule_if_abnormal = F.expr("if(abnormal, rule, NULL)")
    evaluated = polls.judged(arrivals, devices, "left").with_columns(
        rule=rule_if_abnormal
    )
    sequences = _deduplicate_and_mask_readings(
        evaluated, ARRIVAL_ORDER, "rule", "backlog"
    )
    sequences = sequences.with_columns(
        **dict(zip(_SAVED_STATE_COLUMNS.values(), placeholder_state))
    )
    with_state = _with_alert_state(sequences, policy)
    may_reach_limit = (
        f"abnormal AND in_first_run AND taken <= {policy.retry_count} + backlog"
    )
    flagged_df = with_state.mark_slice_ends("at_end").rows.selectExpr(
        *REJECTED_COLUMNS,
        "reading_value",
        "if(abnormal, rule, NULL) AS rule",
        "taken",
        *STATE_COLUMNS,
        "normal_at > 0 AS settled",
        "zero_at IS NULL AS in_first_run",
        "decision <=> 'ALERT' AND settled AS is_alert",
        f"{may_reach_limit} OR decision = 'ALERT' AND NOT settled OR at_end AND taken > 0 AS is_step",
    )
    return flagged_df.where("reading_value IS NULL OR is_alert OR is_step")


@dataclass(frozen=True)
class WatcherRun:
    """The result of one pass over a batch of readings, keeping only the rows its outputs need."""

    _noteworthy: DataFrame

    @classmethod
    def over(
        cls,
        parsed_df: DataFrame,
        devices: DataFrame,
        policy: AlertPolicy = AlertPolicy(),
    ) -> WatcherRun:
        """Process parsed readings in poll order.

        Readings at or before the device's last accepted reading are rejected as stale, so
        replaying them is idempotent.
        """
        devices = devices.withColumnsRenamed(_SAVED_STATE_COLUMNS)
        evaluated = polls.judged(
            OrderedGroups.of(parsed_df, ["device"], POLL_ORDER), devices, "left"
        )
        sequences = _deduplicate_and_mask_readings(
            evaluated, POLL_ORDER, *_SAVED_STATE_COLUMNS.values()
        )
        position = F.when(F.isnotnull("abnormal"), F.struct(*ARRIVAL_ORDER))
        with_state = _with_alert_state(
            sequences, policy, last_taken=running_last(position)
        )
        output_df = with_state.mark_slice_ends("at_end").rows.where(
            "at_end OR abnormal IS NULL OR decision = 'ALERT'"
        )
        columns = [
            "outcome",
            "reading_value",
            "decision",
            "taken",
            *STATE_COLUMNS,
            "last_taken",
        ]
        return cls(materialize(output_df.select("device", *ARRIVAL_ORDER, *columns)))

    @property
    def alerts(self) -> DataFrame:
        alerts_df = self._noteworthy.where("decision = 'ALERT'")
        return alerts_df.select("device", *POLL_ORDER, "reading_value")

    @property
    def set_aside(self) -> DataFrame:
        """The rejected readings, with the reason in ``outcome``."""
        rejected_df = self._noteworthy.where("reading_value IS NULL")
        return rejected_df.select(*REJECTED_COLUMNS)

    @property
    def activity(self) -> DataFrame:
        """The reading count, alert count and new state of each device with accepted readings."""
        return (
            self._noteworthy.where("taken > 0")
            .groupBy("device")
            .agg(
                F.max("taken").alias("readings"),
                F.expr("count_if(decision = 'ALERT') AS alerts"),
                F.max_by(F.struct(*STATE_COLUMNS, "last_taken"), "taken").alias(
                    "state"
                ),
            )
            .select("device", "readings", "alerts", "state.*")
        )
