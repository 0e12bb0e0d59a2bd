"""Parse and serialize the watcher's files: per-device rules and saved alert state.

Keys are case-insensitive, so the plans use the uppercased ``device`` and ``machine`` as join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.documents import split_csv_line, is_blank_or_comment
from clerkwork.functions.text import (
    empty_to_null,
    parse_finite_double,
    integer,
    null_to_empty,
    format_plain_decimal,
    trim_whitespace,
)
from clerkwork.operators.rows import with_columns_once, first_per_key, last_per_key
from clerkwork.sources.tables import select_file_lines

BINARY = "BINARY"
UP = "THRESHOLD:UP"
DOWN = "THRESHOLD:DOWN"

RULE_COLUMNS = (
    "device_key",
    "device_name",
    "object_id",
    "contract",
    "url",
    "alert_type",
    "limit_value",
    "template",
)
STATE_COLUMNS = ("last_value", "retry_qty", "alert_open")
# Identifies the last reading applied to a state. It is not stored in state files.
LAST_ACCEPTED_SCHEMA = (
    "struct<received_at: timestamp, polled_at: timestamp, reading_id: bigint>"
)


def _read_content_lines(tool_files: DataFrame, kind: str) -> DataFrame:
    return select_file_lines(tool_files, kind).where(
        ~is_blank_or_comment(F.col("line_text"))
    )


def parse_rule_lines(tool_files: DataFrame) -> DataFrame:
    """Parse rule lines into fields, setting ``problem`` to an error code for malformed lines."""
    lines = with_columns_once(
        _read_content_lines(tool_files, "devices"), fields=split_csv_line("line_text")
    )
    lines = lines.selectExpr(
        "line_id",
        "line_text",
        "get(fields, 0) AS device_name",
        "get(fields, 1) AS object_id",
        "get(fields, 2) AS contract",
        "get(fields, 3) AS url",
        "upper(get(fields, 4)) AS alert_type",
        "get(fields, 5) AS limit_text",
        "get(fields, 6) AS template",
    )
    binary_limit = integer("limit_text")
    threshold_limit = F.when(
        F.col("alert_type") != BINARY, parse_finite_double("limit_text")
    )
    lines = with_columns_once(
        lines, limit_value=threshold_limit.when(binary_limit.isin(0, 1), binary_limit)
    )
    error_code = (
        F.when(F.isnull("limit_text"), "TOO_FEW_FIELDS")
        .when(~F.col("alert_type").isin(BINARY, UP, DOWN), "BAD_TYPE")
        .when(F.isnull("limit_value"), "BAD_LIMIT")
    )
    device_key = F.concat_ws("::", "object_id", "device_name")
    return lines.withColumns(
        {
            "device_key": device_key,
            "template": empty_to_null("template"),
            "problem": error_code,
        }
    )


def rules_of(tool_files: DataFrame) -> DataFrame:
    return select_valid_rules(parse_rule_lines(tool_files))


def select_valid_rules(lines: DataFrame) -> DataFrame:
    """Return the first well-formed rule for each device."""
    valid_rules = lines.where("problem IS NULL").selectExpr(
        "upper(device_key) AS device",
        "upper(object_id) AS machine",
        "line_id",
        *RULE_COLUMNS,
    )
    return first_per_key(valid_rules, ["device"], ["line_id"])


def refused_rules(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the malformed or duplicate rule lines, with the rejection reason in ``verdict``."""
    rejected_lines = lines.join(rules, "line_id", "anti")
    return rejected_lines.selectExpr(
        "line_id", "coalesce(problem, 'DUPLICATE') AS verdict", "line_text"
    )


def _read_state_lines(tool_files: DataFrame) -> DataFrame:
    return _read_content_lines(tool_files, "states").withColumn(
        "fields", F.split("line_text", ",")
    )


def skipped_state_lines(tool_files: DataFrame) -> DataFrame:
    return _read_state_lines(tool_files).where("size(fields) < 3").drop("fields")


def load_saved_states(tool_files: DataFrame) -> DataFrame:
    """Load the last entry per ``state_key``. Unparseable values default to the initial state."""
    key, value, retries, open_flag = (
        trim_whitespace(F.get("fields", index)) for index in range(4)
    )
    entries = (
        _read_state_lines(tool_files)
        .where("size(fields) >= 3")
        .select(
            "line_id",
            F.upper(key).alias("state_key"),
            parse_finite_double(value).alias("last_value"),
            F.coalesce(integer(retries), F.lit(0)).alias("retry_qty"),
            integer(open_flag).eqNullSafe(1).alias("alert_open"),
        )
    )
    record = F.from_json("line_text", entries.drop("line_id").schema).alias("record")
    records = select_file_lines(tool_files, "state_records").select("line_id", record)
    entries = entries.union(
        records.select("line_id", "record.*").where("state_key IS NOT NULL")
    )
    latest_states = last_per_key(entries, ["state_key"], ["line_id"]).drop("line_id")
    return latest_states.withColumn(
        "last_taken", F.lit(None).cast(LAST_ACCEPTED_SCHEMA)
    )


def migrate_legacy_states(states: DataFrame, rules: DataFrame) -> DataFrame:
    """Migrate legacy states to device keys and add each state's ``origin``.

    Legacy files key states by machine only. Such an entry (origin LEGACY) is assigned to the
    machine's first rule without an entry of its own (origin OWN). Unmatched entries keep their key.
    """
    keyed_rules = rules.selectExpr("device AS state_key", "machine", "line_id")
    migration_targets = (
        keyed_rules.join(states, "state_key", "anti")
        .groupBy("machine")
        .agg(F.min_by("state_key", "line_id").alias("heir"))
        .withColumnRenamed("machine", "state_key")
        .join(
            keyed_rules.selectExpr("state_key", "true AS has_owner"),
            "state_key",
            "left",
        )
    )
    stack_expr = "stack(2, 'LEGACY', heir, 'OWN', if(heir IS NULL OR has_owner, state_key, NULL))"
    return (
        states.join(migration_targets, "state_key", "left")
        .selectExpr(
            f"{stack_expr} AS (origin, state_key)", *STATE_COLUMNS, "last_taken"
        )
        .where("state_key IS NOT NULL")
    )


def with_state(rules: DataFrame, migrated_states: DataFrame) -> DataFrame:
    """Join each rule to its state, defaulting to the initial state with origin NEW."""
    joined = rules.join(
        migrated_states.withColumnRenamed("state_key", "device"), "device", "left"
    )
    return joined.fillna({"origin": "NEW", "retry_qty": 0, "alert_open": False})


def restore_device_states(rules: DataFrame, states: DataFrame) -> DataFrame:
    """Join each rule to its state from ``load_saved_states``, migrating legacy keys first."""
    return with_state(rules, migrate_legacy_states(states, rules))


def build_state_snapshot(states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the state file lines, sorted by key, and records for the states they cannot represent.

    The line format has no quoting, so it cannot store a key that contains a comma or line break,
    or that would be parsed as a comment.
    """
    key = F.col("state_key")
    is_unsafe_key = key.rlike(r"[,\r\n]|\A[#;\s\uFEFF]|\s\z")
    value = null_to_empty(format_plain_decimal(F.col("last_value")))
    open_flag = F.col("alert_open").cast("int")
    line = F.concat_ws(",", key, value, "retry_qty", open_flag).alias("line_text")
    lines = states.where(~is_unsafe_key).orderBy(key).select(line)
    return lines, states.where(is_unsafe_key).select(key, *STATE_COLUMNS)
