"""Sessionize readings into spells (runs of abnormal readings), alert episodes, incidents and outages.

Each session is assigned an ID from a running count and then summarized with a regular
aggregation, so even a session that spans a large part of the table is reduced in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.documents import is_http_success
from clerkwork.functions.times import seconds_between
from clerkwork.operators.scratch import materialize
from clerkwork.operators.sequences import (
    OrderedGroups,
    previous_max,
    running_count,
    running_max,
    previous_value,
)
from clerkwork.plans.sensors.alerts import AlertPolicy
from clerkwork.plans.sensors.readings import (
    POLL_ORDER,
    build_usable_sequences,
    with_device_key,
)

SWEPT_RETRY_COUNTS = (1, 2, 3, 5, 10)
MIN_OUTAGE_POLLS = 3

_OPEN_END_SENTINEL = 2**63 - 1


def _sessionize_abnormal_readings(
    readings: DataFrame, rules: DataFrame, *extra_columns: str
) -> DataFrame:
    """Group consecutive abnormal readings into spells.

    Adds ``spell`` (the session ID), ``place`` (the position within the spell) and ``streak`` (the
    number of consecutive readings with the same value so far).
    """
    starts_streak = "NOT reading_value <=> previous"
    return (
        build_usable_sequences(readings, rules, *extra_columns)
        .scan(number=running_count(), previous=previous_value(F.col("reading_value")))
        .scan(
            spell=running_max(F.expr("if(abnormal, 0, number)")),
            before_streak=running_max(F.expr(f"if({starts_streak}, number - 1, 0)")),
        )
        .rows.where("abnormal")
        .selectExpr("*", "number - spell AS place", "number - before_streak AS streak")
    )


def find_sustained_spells(
    readings: DataFrame, rules: DataFrame, min_length: int = AlertPolicy.retry_count
) -> DataFrame:
    """Find spells of at least ``min_length`` abnormal readings, regardless of their values."""
    reading = F.struct("reading_id", "device_key", "polled_at", "reading_value")
    return (
        _sessionize_abnormal_readings(readings, rules, "device_key")
        .where(F.col("place") >= min_length)
        .groupBy("device", "spell")
        .agg(
            F.min_by(reading, "place").alias("reading"),
            F.max("place").alias("spell_readings"),
            (F.max("streak") < min_length).alias("missed_by_default"),
        )
        .select("reading.*", "spell_readings", "missed_by_default")
    )


def sweep_retry_counts(
    readings: DataFrame,
    rules: DataFrame,
    retry_counts: Sequence[int] = SWEPT_RETRY_COUNTS,
) -> DataFrame:
    """Compute the alert count and mean delay from spell start for each site and retry count."""
    trigger_times = (
        F.min(F.when(F.col("streak") == n, F.col("polled_at"))) for n in retry_counts
    )
    alert_times = F.map_from_arrays(F.lit(list(retry_counts)), F.array(*trigger_times))
    return (
        _sessionize_abnormal_readings(readings, rules, "contract")
        .groupBy("device", "spell", "contract")
        .agg(F.min("polled_at").alias("started_at"), alert_times.alias("alert_times"))
        .select("*", F.explode("alert_times").alias("retry_count", "alerted_at"))
        .where("alerted_at IS NOT NULL")
        .groupBy("contract", "retry_count")
        .agg(
            F.count("*").alias("alerts"),
            F.count_distinct("device").alias("devices"),
            F.avg(seconds_between("started_at", "alerted_at")).alias(
                "mean_delay_seconds"
            ),
        )
    )


def build_alert_episodes(trace: OrderedGroups, *extra_columns: str) -> DataFrame:
    """Return one row per alert with its open and close times and suppressed report count."""
    # The normal reading that closes a spell is assigned that spell's ID as well.
    rows = trace.scan(
        spell=previous_value(F.col("normal_at")),
        was_open=previous_value(F.col("alert_open")),
    ).rows
    is_alert = F.col("decision") == "ALERT"
    return (
        rows.where("decision IS NOT NULL OR was_open AND NOT abnormal")
        .groupBy("device", F.coalesce("spell", F.lit(-1)), "device_key", *extra_columns)
        .agg(
            F.max(F.when(is_alert, F.col("reading_id"))).alias("reading_id"),
            F.max(F.when(is_alert, F.col("polled_at"))).alias("opened_at"),
            F.expr("max(if(abnormal, NULL, polled_at)) AS closed_at"),
            F.expr("count_if(decision = 'SKIP') AS suppressed"),
        )
        .where("reading_id IS NOT NULL")
        .select(
            "reading_id",
            "device_key",
            "opened_at",
            "closed_at",
            seconds_between("opened_at", "closed_at").alias("open_seconds"),
            "suppressed",
            *extra_columns,
        )
    )


def merge_episodes_into_incidents(machine_episodes: DataFrame) -> DataFrame:
    """Merge each machine's overlapping or adjacent episodes, treating open ones as unbounded."""
    end_micros = F.coalesce(F.unix_micros("closed_at"), F.lit(_OPEN_END_SENTINEL))
    starts_incident = F.expr(
        "covered_until IS NULL OR unix_micros(opened_at) > covered_until"
    )
    return (
        OrderedGroups.of(
            materialize(machine_episodes), ["machine"], ["opened_at", "reading_id"]
        )
        .scan(covered_until=previous_max(end_micros))
        .scan(started_at=running_max(F.when(starts_incident, F.col("opened_at"))))
        .rows.groupBy("machine", "started_at")
        .agg(
            F.expr("if(count(closed_at) = count(*), max(closed_at), NULL) AS ended_at"),
            F.count("*").alias("alerts"),
            F.count_distinct("device_key").alias("devices"),
        )
    )


def find_outages(
    readings: DataFrame, min_failed_polls: int = MIN_OUTAGE_POLLS
) -> DataFrame:
    """Find runs of at least ``min_failed_polls`` consecutive failures and their recovery times."""
    polls = with_device_key(readings).select(
        "device",
        *POLL_ORDER,
        (~is_http_success(F.col("http_status"))).alias("failed"),
        F.isnull("http_status").alias("timed_out"),
    )
    return (
        OrderedGroups.of(polls, ["device"], POLL_ORDER)
        .without_copies(uneventful=~F.col("failed"))
        .scan(
            good=running_count(~F.col("failed")),
            after_failure=previous_value(F.col("failed")),
        )
        .rows.where("failed OR after_failure")
        .groupBy("device", F.expr("if(failed, good, good - 1)"))
        .agg(
            F.min(F.struct(*POLL_ORDER)).alias("start"),
            F.count_if("failed").alias("failed_polls"),
            F.count_if("timed_out").alias("timeouts"),
            F.expr("max(if(failed, NULL, polled_at)) AS recovered_at"),
        )
        .where(F.col("failed_polls") >= min_failed_polls)
        .selectExpr(
            "start.reading_id AS first_reading_id",
            "device",
            "start.polled_at AS started_at",
            "failed_polls",
            "timeouts",
            "recovered_at",
        )
    )
