"""Audit client requests against the registry's rate limits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.times import MICROS_PER_SECOND
from clerkwork.operators.scratch import materialize
from clerkwork.operators.sequences import OrderedGroups, running_sum

WINDOW_SECONDS = {"last_second": 1, "last_minute": 60, "last_hour": 3600}


@dataclass(frozen=True)
class RateLimits:
    """Per-client request limits. The defaults match the registry's limits."""

    per_second: int = 2
    per_minute: int = 100
    per_hour: int = 5000

    def by_span(self) -> dict[str, int]:
        return dict(
            zip(WINDOW_SECONDS, (self.per_second, self.per_minute, self.per_hour))
        )


def audit_requests(calls: DataFrame, limits: RateLimits = RateLimits()) -> DataFrame:
    """Return each call with its client's call counts over the preceding second, minute and hour.

    A sliding window frame would rescan a full hour for every call. Instead, each call is exploded
    into an arrival event and one expiry event per window, and the counts are running sums over
    these events. This also allows a high-volume client to be split across tasks.
    """
    calls = materialize(calls.select("call_id", "client_name", "called_at").distinct())
    # Expiries sort after arrivals with the same timestamp, so window boundaries are inclusive.
    span = F.explode(F.lit([0, *WINDOW_SECONDS.values()]).cast("array<bigint>"))
    events = calls.withColumn("span", span).withColumn(
        "instant", F.unix_micros("called_at") + F.col("span") * MICROS_PER_SECOND
    )
    window_counts = {
        name: running_sum(
            F.expr(f"CASE span WHEN 0 THEN 1 WHEN {seconds} THEN -1 ELSE 0 END")
        )
        for name, seconds in WINDOW_SECONDS.items()
    }
    order_by = ["instant", "span", "call_id"]
    counted = OrderedGroups.of(events, ["client_name"], order_by).scan(**window_counts)
    over_limit_expr = " OR ".join(
        f"{name} > {limit}" for name, limit in limits.by_span().items()
    )
    return counted.rows.where("span = 0").selectExpr(
        *calls.columns,
        *(f"{name} - 1 AS {name}" for name in WINDOW_SECONDS),
        f"{over_limit_expr} AS over_limit",
    )
