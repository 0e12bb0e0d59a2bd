"""Whitelist verdicts for payment items.

Hashing can take thousands of rounds, in which case it dominates the runtime. Inputs are therefore
deduplicated and hashed across all cores, and masks are only tried for accounts with no direct match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.functions import accounts
from clerkwork.functions.attributes import encode_attributes
from clerkwork.operators.joins import (
    MAX_BROADCAST_ROWS,
    repartition_across_cores,
    lookup_join,
)
from clerkwork.operators.rows import with_columns_once, first_per_key, union_all
from clerkwork.operators.scratch import materialize
from clerkwork.plans.whitelist.lists import Index

# Verdict values, and the ERP custom fields that store a check's evidence and verdict.
LISTED = "FIGURUJE"
UNLISTED = "NIE FIGURUJE"
NO_LIST = "NO_LIST"
EVIDENCE_FIELD = "CF$_BIALALISTADATA"
VERDICT_FIELD = "CF$_BIALALISTAODP"

# About a minute of hashing.
ROUNDS_PER_TASK = 50_000_000

ACCOUNT_KEY = ["check_date", "nip", "account"]
_PROBE_KEY = ["check_date", "nip", "probed"]
_NO_ACCOUNT = ""


def _rename_to_check_date(listed: DataFrame) -> DataFrame:
    return listed.withColumnRenamed("list_date", "check_date")


def filter_checkable_items(items: DataFrame) -> DataFrame:
    """Filter ``with_readiness`` output to checkable items, filling missing accounts with ''."""
    return items.where("readiness IN ('READY', 'NO_ACCOUNT')").fillna(
        {"account": _NO_ACCOUNT}
    )


def join_candidate_masks(rows: DataFrame, masks: DataFrame) -> DataFrame:
    """Join each row to the masks for its ``check_date`` that match its ``account``'s bank code.

    Masks can have wildcards at different positions of the bank code, giving at most 256 bitmasks.
    Each account is exploded into one row per bitmask used that day, which allows an equi-join.
    """
    keyed_masks = _rename_to_check_date(masks).withColumns(
        {"stencil": accounts.bank_bitmask("mask"), "bank": accounts.bank_code("mask")}
    )
    bitmasks_per_day = keyed_masks.groupBy("check_date").agg(
        F.collect_set("stencil").alias("stencils")
    )
    exploded_rows = (
        rows.join(F.broadcast(bitmasks_per_day), "check_date")
        .withColumn("bank", accounts.bank_code("account"))
        .select(*rows.columns, "bank", F.explode("stencils").alias("stencil"))
        .withColumn("bank", F.expr("bank & stencil"))
    )
    return (
        lookup_join(
            exploded_rows,
            keyed_masks,
            ["check_date", "stencil", "bank"],
            spread_by=rows.columns,
        )
        .withColumn("masked_account", accounts.masked_account("account", "mask"))
        .drop("stencil", "bank")
    )


def with_probe_hash(rows: DataFrame, days: DataFrame, account: str) -> DataFrame:
    """Hash each distinct date, tax ID and account, dropping dates that have no whitelist.

    A small result gets a shuffle hash join hint, so a downstream join uses it as the build side
    and avoids sorting the other side.
    """
    key_cols = ["check_date", "nip", account]
    rounds_per_day = F.broadcast(
        _rename_to_check_date(days).select("check_date", "rounds")
    )
    rows_with_rounds = rows.join(rounds_per_day, "check_date")
    row_count, total_rounds = rows_with_rounds.agg(
        F.count("*"), F.sum("rounds")
    ).first()
    num_tasks = (total_rounds or 0) // ROUNDS_PER_TASK
    probes = repartition_across_cores(
        rows.select(*key_cols).distinct(), *reversed(key_cols), tasks=num_tasks
    )
    digest = accounts.whitelist_hash(*map(F.col, [*key_cols, "rounds"]))
    hashed = with_columns_once(
        probes.join(rounds_per_day, "check_date"), probe_hash=digest
    )
    hashed = hashed.drop("rounds")
    return hashed.hint("shuffle_hash") if row_count <= MAX_BROADCAST_ROWS else hashed


def _look_up_probes(probes: DataFrame, index: Index) -> DataFrame:
    """Hash the ``probed`` values and flag index matches as ``listed``. Empty accounts never match."""
    hashed = with_probe_hash(probes, index.days, "probed")
    join_condition = F.expr("probe_hash = entry_hash AND check_date = list_date")
    is_listed = F.isnotnull("entry_hash") & (F.col("probed") != _NO_ACCOUNT)
    return hashed.join(index.hashes, join_condition, "left").select(
        *hashed.columns, is_listed.alias("listed")
    )


def compute_account_verdicts(items: DataFrame, index: Index) -> DataFrame:
    """Return one verdict per date, tax ID and account, for dates that have a whitelist.

    Expects the output of ``filter_checkable_items``. The evidence for an unlisted account is the
    hash of the date and tax ID only.
    """
    direct_results = materialize(
        _look_up_probes(items.withColumnRenamed("account", "probed"), index)
    )
    direct_results = direct_results.withColumnRenamed("probed", "account")
    is_resolved = F.col("listed") | (F.col("account") == _NO_ACCOUNT)

    unmatched = direct_results.where(~is_resolved).select(*ACCOUNT_KEY)
    masked = join_candidate_masks(unmatched, index.masks).withColumnRenamed(
        "masked_account", "probed"
    )
    fallback_probes = materialize(
        union_all([masked, unmatched.withColumn("probed", F.lit(_NO_ACCOUNT))])
    )
    candidates = (
        lookup_join(
            fallback_probes,
            _look_up_probes(fallback_probes, index),
            _PROBE_KEY,
            spread_by=["account"],
        )
        .withColumn("last_resort", F.isnull("mask"))
        .where("listed OR last_resort")
    )
    fallback_results = first_per_key(
        candidates, ACCOUNT_KEY, ["last_resort", "mask_ord"]
    )
    return union_all([direct_results.where(is_resolved), fallback_results]).select(
        *ACCOUNT_KEY,
        F.when(F.col("listed"), LISTED).otherwise(UNLISTED).alias("verdict"),
        F.col("probe_hash").alias("used_hash"),
        F.col("mask").alias("used_mask"),
    )


def compute_item_verdicts(items: DataFrame, index: Index) -> DataFrame:
    """Return checkable ``with_readiness`` items with ``verdict``, ``used_hash`` and ``used_mask``."""
    checkable_items = filter_checkable_items(items).drop("verdict")
    account_verdicts = compute_account_verdicts(checkable_items, index)
    verdicts = lookup_join(
        checkable_items, account_verdicts, ACCOUNT_KEY, "left", spread_by=["objid"]
    )
    return verdicts.fillna({"verdict": NO_LIST})


def build_write_back_changes(verdicts: DataFrame) -> DataFrame:
    """Build the ERP change set with each item's verdict and evidence, excluding ``NO_LIST`` items."""
    evidence = F.concat_ws("|", F.date_format("check_date", "yyyy-MM-dd"), "used_hash")
    attr = encode_attributes({EVIDENCE_FIELD: "evidence", VERDICT_FIELD: "verdict"})
    return (
        verdicts.where(F.col("verdict") != NO_LIST)
        .select("objid", "objversion", "verdict", evidence.alias("evidence"))
        .withColumn("attr", attr)
    )
