"""Device changelog for the alert stream: an initial snapshot followed by incremental changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.operators.filesystem import FileSystem
from clerkwork.operators.rows import with_columns_once, last_per_key
from clerkwork.operators.scratch import materialize
from clerkwork.plans.sensors.devices import (
    BINARY,
    LAST_ACCEPTED_SCHEMA,
    RULE_COLUMNS,
    migrate_legacy_states,
)
from clerkwork.sinks.exports import write_parquet_atomically
from clerkwork.streaming.feeds import Feed

_RULE_SCHEMA = """device_key string, device_name string, object_id string, contract string,
    alert_type string, limit_value double, template string, backlog long"""
_ENTRY_SCHEMA = f"""device string, version int, rule_changed boolean, rule string, is_binary boolean,
    rule_digest string, legacy string, last_value double, retry_qty int, alert_open boolean,
    last_taken {LAST_ACCEPTED_SCHEMA}"""


def with_rule_fields(df: DataFrame) -> DataFrame:
    """Parse ``rule``, which is stored as JSON in the streaming state, and add its fields as columns."""
    parsed_df = with_columns_once(df, fields=F.from_json("rule", _RULE_SCHEMA))
    return parsed_df.select(*df.columns, "fields.*")


class DeviceLog:
    """Changelog of atomically written ``<version>-<seed or change>-<rules fingerprint>`` directories."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._names = sorted(
            e.name for e in FileSystem(spark, root).entries(root) if not e.hidden
        )

    @property
    def fingerprint(self) -> str | None:
        """Fingerprint of the most recently logged rules, or None if the log is empty."""
        return self._names[-1].split("-", 2)[2] if self._names else None

    def seed(self) -> DataFrame:
        return self._read(self._names[:1])

    def changes(self) -> DataFrame:
        """Return a streaming DataFrame of all entries logged after the seed."""
        return Feed(f"{self._root}/*-change-*").read(self._spark, _ENTRY_SCHEMA)

    def record(
        self, rules_df: DataFrame, states_df: DataFrame, fingerprint: str
    ) -> None:
        """Log all rules and states in the first version, then only added, updated or deleted rules.

        A new rule may inherit legacy state stored under its machine's key. The ``legacy`` column
        then marks the new key as INHERITED and the old key as VACATED.
        """
        states_df = materialize(states_df)
        migrated_df = migrate_legacy_states(states_df, rules_df).withColumnRenamed(
            "state_key", "device"
        )
        rule_cols = [name for name in RULE_COLUMNS if name != "url"]
        # A negative stored retry count must climb back to zero before any alert can fire.
        backlog = F.expr("greatest(-bigint(retry_qty), 0) AS backlog")
        has_rule = F.isnotnull("device_key")
        entries_df = rules_df.join(migrated_df, "device", "full").select(
            *migrated_df.columns,
            F.when(has_rule, F.to_json(F.struct(*rule_cols, backlog))).alias("rule"),
            F.when(has_rule, F.md5(F.to_json(F.struct(*rule_cols)))).alias(
                "rule_digest"
            ),
            (F.col("alert_type") == BINARY).alias("is_binary"),
        )
        version = len(self._names)
        if version:
            entries_df = self._differences(entries_df, states_df)
        dir_name = f"{version:06d}-{'change' if version else 'seed'}-{fingerprint}"
        write_parquet_atomically(
            entries_df.withColumn("version", F.lit(version)), f"{self._root}/{dir_name}"
        )
        self._names.append(dir_name)

    def _differences(self, entries_df: DataFrame, states_df: DataFrame) -> DataFrame:
        logged_df = self._read(self._names).selectExpr(
            "device", "version", "rule_digest AS told"
        )
        state_keys_df = states_df.selectExpr("state_key AS device", "true AS had_state")
        legacy_expr = """CASE WHEN origin = 'LEGACY' THEN 'INHERITED'
                         WHEN origin IS NULL AND had_state THEN 'VACATED' END AS legacy"""
        return (
            entries_df.join(
                last_per_key(logged_df, ["device"], ["version"]), "device", "full"
            )
            .join(state_keys_df, "device", "full")
            .selectExpr(
                *entries_df.columns,
                "NOT rule_digest <=> told AS rule_changed",
                legacy_expr,
            )
            .where("rule_changed OR legacy IS NOT NULL")
        )

    def _read(self, dir_names: list[str]) -> DataFrame:
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(
            *(f"{self._root}/{name}" for name in dir_names)
        )
