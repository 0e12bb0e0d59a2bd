"""Keyed state for admitting readings: each device's rule and last accepted reading.

The full stream of readings bypasses the stateful operator. It receives only each device's latest
readings, and emits the rule and last accepted reading needed to evaluate the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clerkwork.operators.rows import union_all
from clerkwork.plans.sensors.readings import IS_BIT
from clerkwork.streaming.device_state import update_device_states

_ENTRY_SCHEMA = (
    "rule string, is_binary boolean, polled long, received long, reading_id long"
)
_ORDER_COLUMNS = ["polled", "received", "reading_id"]
_ROWS_PER_REDUCTION = 250_000


class _AdmissionState(NamedTuple):
    rule: str | None = None
    is_binary: bool | None = None
    polled: int | None = None
    received: int | None = None
    reading_id: int | None = None


_AdmissionRow = Row("device", *_AdmissionState._fields)
_place = attrgetter(*_ORDER_COLUMNS)


def _update_admission_state(
    stored: tuple | None, rows: list[Row]
) -> tuple[_AdmissionState | None, list[Row]]:
    state = _AdmissionState(*(stored or ()))
    output_rows = []
    readings = [row for row in rows if not row.version]
    if len(readings) < len(rows):
        latest_change = max(rows, key=lambda row: row.version or 0)
        state = state._replace(
            rule=latest_change.rule, is_binary=latest_change.is_binary
        )
    if state.rule is not None and readings:
        output_rows.append(_AdmissionRow(readings[0].device, *state))
        allowed_is_bit = [True] if state.is_binary else [True, False]
        sort_keys = [_place(row) for row in readings if row.is_bit in allowed_is_bit]
        if sort_keys and (state.polled is None or max(sort_keys) > _place(state)):
            state = _AdmissionState(state.rule, state.is_binary, *max(sort_keys))
    return (None if state == _AdmissionState() else state), output_rows


def _order_column_exprs(prefix: str = "") -> list[str]:
    """Build the sort key expressions, using epoch microseconds to avoid time zone shifts in Python."""
    timestamp_exprs = (
        f"unix_micros({prefix}{name}_at) AS {name}" for name in _ORDER_COLUMNS[:2]
    )
    return [*timestamp_exprs, f"{prefix}reading_id"]


def _select_latest_readings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each device's latest binary, other numeric and non-numeric reading within a partition."""
    aggregations = [
        (name, "last", pc.ScalarAggregateOptions(skip_nulls=False))
        for name in _ORDER_COLUMNS
    ]

    def reduce_to_latest(buffer: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(buffer).combine_chunks()
        table = table.sort_by([(name, "ascending") for name in _ORDER_COLUMNS])
        latest = table.group_by(["device", "is_bit"], use_threads=False).aggregate(
            aggregations
        )
        latest = latest.rename_columns(
            [name.removesuffix("_last") for name in latest.column_names]
        )
        return latest.select(table.column_names)

    buffer, remaining_capacity = [], _ROWS_PER_REDUCTION
    for batch in batches:
        if remaining_capacity <= 0:
            reduced = reduce_to_latest(buffer)
            buffer, remaining_capacity = reduced.to_batches(), max(
                _ROWS_PER_REDUCTION, 2 * len(reduced)
            )
        buffer.append(batch)
        remaining_capacity -= len(batch)
    if buffer:
        yield from reduce_to_latest(buffer).to_batches()


def compute_admissions(
    readings_df: DataFrame, seed: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Emit the ``rule`` and pre-batch ``last_taken`` for each device in a batch that has a rule.

    ``readings_df`` is the stream of parsed readings. ``seed`` and the ``changes_df`` stream come
    from a ``DeviceLog``. No state is created for a device without a rule.
    """
    sort_keys_df = readings_df.selectExpr(
        "device", f"{IS_BIT} AS is_bit", *_order_column_exprs()
    )
    rule_cols = ["device", "rule", "is_binary"]
    rule_changes_df = changes_df.where("rule_changed").select(*rule_cols, "version")
    admissions_df = update_device_states(
        union_all(
            [
                sort_keys_df.mapInArrow(_select_latest_readings, sort_keys_df.schema),
                rule_changes_df,
            ]
        ),
        seed.selectExpr(*rule_cols, *_order_column_exprs("last_taken.")),
        _update_admission_state,
        f"device string, {_ENTRY_SCHEMA}",
    )
    timestamp_cols = (
        F.timestamp_micros(name).alias(f"{name}_at") for name in ("received", "polled")
    )
    last_accepted = F.when(
        F.isnotnull("polled"), F.struct(*timestamp_cols, "reading_id")
    )
    return admissions_df.select("device", "rule", last_accepted.alias("last_taken"))
