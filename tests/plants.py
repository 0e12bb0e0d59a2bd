"""Synthetic sensor data: each machine has one heat sensor, and values above 60 are abnormal."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clerkwork import Tables
from clerkwork.plans.sensors.alerts import AlertPolicy
from clerkwork.sources.erp import conform_to_schema
from tests.support import make_tables, utc

Series = dict[str, list[int]]


def make_sensor_tables(
    spark: SparkSession, series: Series, initial_states: dict[str, tuple] | None = None
) -> Tables:
    """Build the sensor input tables with one machine per series of values."""
    lines = [
        ("devices", f"Heat,{name},S1,http://a.example,THRESHOLD:UP,60")
        for name in series
    ]
    for name, (value, retries, is_open) in (initial_states or {}).items():
        lines.append(("states", f"{name}::Heat,{value},{retries},{is_open:d}"))
    readings = [(name, value) for name, values in series.items() for value in values]
    timestamps = (
        utc("2025-10-24") + timedelta(minutes=n) for n in range(len(readings))
    )
    return make_tables(
        spark,
        tool_files=[
            {"line_id": n, "file_kind": kind, "line_text": text}
            for n, (kind, text) in enumerate(lines)
        ],
        sensor_readings=[
            {
                "reading_id": n,
                "device_key": f"{name}::Heat",
                "http_status": 200,
                "body": str(value),
            }
            | {"polled_at": timestamp, "received_at": timestamp}
            for n, ((name, value), timestamp) in enumerate(zip(readings, timestamps))
        ],
    )


def simulate_watcher(
    series: Series, initial_states: dict, policy: AlertPolicy
) -> tuple[list, list]:
    """Return the expected alert trace and final states for ``make_sensor_tables`` data.

    Assumes that 50 is the only normal value in the series.
    """
    trace, final_states = [], []
    for machine, values in series.items():
        last_value, retries, is_open = initial_states[machine]
        for value in values:
            if value == 50 or (policy.equal_values and value != last_value):
                retries = 0
            retries += value != 50 and retries < policy.retry_count
            decision = (
                ["ALERT", "SKIP"][is_open] if retries == policy.retry_count else None
            )
            last_value = value
            is_open = value != 50 and (is_open or decision is not None)
            trace.append((len(trace), retries, is_open, decision))
        final_states.append((f"{machine}::HEAT", last_value, retries, is_open))
    return trace, final_states


def polls(spark: SparkSession, first: int, last: int, devices: int) -> DataFrame:
    """Generate one abnormal reading per second, assigned to the machines round-robin."""
    return spark.range(first, last, numPartitions=2).selectExpr(
        "id AS reading_id",
        f"concat('M', id % {devices}, '::Heat') AS device_key",
        "timestamp_seconds(id) AS polled_at",
        "timestamp_seconds(id) AS received_at",
        "200 AS http_status",
        "'70' AS body",
    )


def rules(spark: SparkSession, devices: int) -> DataFrame:
    line_expr = (
        "concat('Heat,M', id, ',S1,http://a.example,THRESHOLD:UP,60') AS line_text"
    )
    lines_df = spark.range(devices).selectExpr(
        "id AS line_id", "'devices' AS file_kind", line_expr
    )
    return conform_to_schema(lines_df, "tool_files")
