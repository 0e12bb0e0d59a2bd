"""Parse numeric values from free-text sensor responses and evaluate them against device rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.documents import is_http_success
from clerkwork.functions.text import null_to_empty, trim_whitespace
from clerkwork.functions.times import to_utc_date
from clerkwork.operators.joins import broadcast_if_small, lookup_join
from clerkwork.operators.rows import with_columns_once
from clerkwork.operators.scratch import materialize
from clerkwork.operators.sequences import OrderedGroups
from clerkwork.plans.sensors.devices import BINARY, UP

POLL_ORDER = ("polled_at", "reading_id")
ARRIVAL_ORDER = ("received_at", *POLL_ORDER)
# True for a valid binary sensor value (0 or 1, no decimal point); null if the number is null.
IS_BIT = "if(number IS NULL, NULL, number IN (0, 1) AND NOT has_point)"

# Captures the last run of digits, decimal points and minus signs in one pass without backtracking.
_LAST_NUMERIC_RUN_PATTERN = r"\A(?:[^0-9.-]*+([0-9.-]++))*+"


def with_device_key(readings: DataFrame) -> DataFrame:
    """Replace ``device_key`` with the upper-cased join key ``device``."""
    return readings.withColumn("device", F.upper("device_key")).drop("device_key")


def with_number(readings: DataFrame) -> DataFrame:
    """Add the ``answered`` flag and the ``number`` parsed from a successful response, if any."""
    polls = readings.withColumn("answered", is_http_success(F.col("http_status")))
    numeric_token = F.when(
        F.col("answered"), F.regexp_extract("body", _LAST_NUMERIC_RUN_PATTERN, 1)
    )
    return with_columns_once(
        with_columns_once(polls, last_run=numeric_token),
        number=F.expr("try_cast(last_run AS double) + 0"),
        has_point=F.expr("contains(last_run, '.')"),
    )


def parsed(readings: DataFrame) -> DataFrame:
    """Parse the readings and select the columns the watcher needs, dropping the raw text."""
    parsed_readings = with_number(with_device_key(readings))
    return parsed_readings.select(
        "device", *ARRIVAL_ORDER, "answered", "number", "has_point"
    )


def with_poll_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("poll_date", to_utc_date("polled_at"))


def filter_new_readings(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the readings whose ID is not in ``stored``, a table partitioned by ``poll_date``.

    The scan of ``stored`` is pruned to the dates and ID range of the incoming readings. If there
    are few incoming readings, their IDs are broadcast to avoid a shuffle.
    """
    id_col = F.col("reading_id")
    stats = readings.agg(
        F.count("*"),
        F.collect_set(to_utc_date("polled_at")),
        F.min(id_col),
        F.max(id_col),
    )
    count, days, *id_range = stats.first()
    candidate_ids = stored.where(
        F.col("poll_date").isin(days) & id_col.between(*id_range)
    ).select(id_col)
    duplicate_ids = candidate_ids.join(
        broadcast_if_small(readings.select(id_col), count), "reading_id", "semi"
    )
    return readings.join(materialize(duplicate_ids), "reading_id", "anti")


def join_devices(
    readings: DataFrame,
    device_lookup: DataFrame,
    how: str = "inner",
    outline: DataFrame | None = None,
) -> DataFrame:
    """Join the readings to a lookup table with one row per device, handling skewed devices."""
    salt_columns = ["reading_id"]
    return lookup_join(
        readings,
        device_lookup,
        ["device"],
        how,
        spread_by=salt_columns,
        outline=outline,
    )


def with_judgement(ruled: DataFrame) -> DataFrame:
    """Add ``reading_value`` and ``abnormal`` (null if unusable) to readings joined with rules."""
    return ruled.selectExpr(
        "*",
        f"""CASE WHEN alert_type IS NULL THEN NULL
                 WHEN alert_type <> '{BINARY}' OR {IS_BIT} THEN number
            END AS reading_value""",
        f"""CASE alert_type WHEN '{BINARY}' THEN reading_value <> limit_value
                            WHEN '{UP}' THEN reading_value > limit_value
                            ELSE reading_value < limit_value END AS abnormal""",
    )


def outcome() -> Column:
    """Return an expression for the outcome label of an evaluated reading."""
    return F.expr("""CASE WHEN abnormal THEN 'ABNORMAL'
                WHEN NOT abnormal THEN 'NORMAL'
                WHEN alert_type IS NULL THEN 'NO_RULE'
                WHEN answered THEN 'UNREADABLE'
                ELSE 'FAILED' END""")


def tokens(readings: DataFrame) -> DataFrame:
    """Extract each successful poll's value token, or its whole trimmed body if it has no digits."""
    token = F.when(
        F.isnotnull("number") | F.col("body").rlike("[0-9]"), F.col("last_run")
    )
    token = token.otherwise(null_to_empty(trim_whitespace("body")))
    successful_polls = with_number(readings).where("answered")
    value = F.col("number").alias("reading_value")
    return successful_polls.select("reading_id", token.alias("token"), value).distinct()


def values(readings: DataFrame) -> DataFrame:
    """Return deduplicated readings with a numeric value, including devices without a rule."""
    numeric_readings = with_number(with_device_key(readings)).where(
        "number IS NOT NULL"
    )
    columns = ["reading_id", "device", "number AS reading_value", "has_point"]
    return numeric_readings.selectExpr(*columns).distinct()


def evaluate_readings(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Deduplicate the readings and evaluate each one against its device's rule."""
    polls = with_device_key(readings)
    parsed_readings = with_number(polls).select(
        "device", *POLL_ORDER, "answered", "number", "has_point"
    )
    return with_judgement(
        join_devices(parsed_readings.distinct(), rules, "left", outline=polls)
    ).select(
        "reading_id",
        "device_key",
        "polled_at",
        outcome().alias("outcome"),
        "reading_value",
    )


def judged(parsed_readings: OrderedGroups, rules: DataFrame, how: str) -> OrderedGroups:
    """Join each device's parsed readings to its rule and evaluate them, keeping duplicates."""
    return parsed_readings.partitioned().join(rules, how).transform(with_judgement)


def build_usable_sequences(
    readings: DataFrame, rules: DataFrame, *rule_columns: str, all_normal: bool = False
) -> OrderedGroups:
    """Return each device's normal and abnormal readings, deduplicated and in poll order.

    Unless ``all_normal`` is set, a normal reading between two other normal readings may be dropped.
    """
    parsed_readings = OrderedGroups.of(
        with_device_key(readings), ["device"], POLL_ORDER
    ).transform(with_number)
    return (
        judged(parsed_readings, rules, "inner")
        .where("reading_value IS NOT NULL")
        .select("reading_value", "abnormal", *rule_columns)
        .without_copies(uneventful=None if all_normal else ~F.col("abnormal"))
    )
