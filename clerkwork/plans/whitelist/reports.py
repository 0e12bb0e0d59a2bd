"""Reports that aggregate whitelist verdicts by proposal, account and supplier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clerkwork.operators.rows import union_all
from clerkwork.plans.whitelist import checks
from clerkwork.plans.whitelist.checks import LISTED, NO_LIST, UNLISTED
from clerkwork.plans.whitelist.lists import Index

TOP_SUPPLIERS = 20


def count_outcomes(items: DataFrame, verdicts: DataFrame, *keys: str) -> DataFrame:
    """Count ``with_readiness`` items by outcome, per key or overall, and flag ``all_clear``."""
    unchecked_items = items.where("readiness NOT IN ('READY', 'NO_ACCOUNT')")
    outcomes = verdicts.select(*keys, "verdict").union(
        unchecked_items.select(*keys, "readiness")
    )
    outcomes_by_metric = {
        "listed": [LISTED],
        "unlisted": [UNLISTED],
        "no_list": [NO_LIST],
        "skipped": ["NO_TAX_ID"],
        "out_of_scope": ["UNKNOWN_SUPPLIER", "NOT_POLISH"],
    }
    outcome = F.col("verdict")
    counts = (
        F.count_if(outcome.isin(values)).alias(name)
        for name, values in outcomes_by_metric.items()
    )
    return (
        outcomes.groupBy(*keys)
        .agg(F.count("*").alias("item_count"), *counts)
        .withColumn("all_clear", F.expr("unlisted + no_list + skipped = 0"))
    )


def summarize_archive_days(
    archives: DataFrame,
    index: Index,
    items: DataFrame,
    verdicts: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return list size, verdict counts and ``retired`` for each date with an archive or items."""
    verdict_by_metric = {"listed": LISTED, "unlisted": UNLISTED, "no_list": NO_LIST}
    verdict_counts = (
        F.count_if(F.col("verdict") == verdict).alias(name)
        for name, verdict in verdict_by_metric.items()
    )
    list_date = F.col("check_date").alias("list_date")
    rounds = F.greatest(F.max("rounds"), F.lit(1))
    metric_dfs = [
        index.hashes.groupBy("list_date").agg(F.count("*").alias("hashes")),
        index.masks.groupBy("list_date").agg(F.count("*").alias("masks")),
        index.documents.groupBy("list_date").agg(rounds.alias("rounds")),
        verdicts.groupBy(list_date).agg(
            *verdict_counts, F.count_distinct("used_hash").alias("proofs")
        ),
        archives.withColumn("retired", F.col("list_date") != run_date),
        items.select(list_date).distinct(),
    ]
    metrics = union_all(metric_dfs)
    daily_summary = metrics.groupBy("list_date").agg(
        *(F.max(c).alias(c) for c in metrics.columns[1:])
    )
    return daily_summary.fillna(
        0, ["hashes", "masks", *verdict_by_metric, "proofs"]
    ).fillna({"retired": False})


def find_verdict_changes(items: DataFrame, index: Index) -> DataFrame:
    """Return the dates on which an account's verdict changed since its previous payment date."""
    # Each account has one row per date here, regardless of how many payments it receives.
    account_window = Window.partitionBy("nip", "account").orderBy("check_date")
    change_type = F.when(F.col("verdict") == UNLISTED, "REMOVED").otherwise("ADDED")
    return (
        checks.compute_account_verdicts(items.where("readiness = 'READY'"), index)
        .select(
            "nip",
            "account",
            "check_date",
            F.lag("check_date").over(account_window).alias("previous_date"),
            change_type.alias("movement"),
            (F.lag("verdict").over(account_window) != F.col("verdict")).alias(
                "changed"
            ),
        )
        .where("changed")
        .drop("changed")
    )


def rank_unlisted_exposures(
    converted_items: DataFrame, top_n: int = TOP_SUPPLIERS
) -> DataFrame:
    """Return each company's top suppliers by total ``amount_pln`` paid to unlisted accounts."""
    exposures = (
        converted_items.where(F.col("verdict") == UNLISTED)
        .groupBy("company", "supplier_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(F.isnull("amount_pln")).alias("unconverted"),
            F.coalesce(F.sum("amount_pln"), F.lit(0)).alias("exposure_pln"),
        )
    )
    # Spark applies the top-N limit per task before the shuffle, so large companies cause no skew.
    rank_window = Window.partitionBy("company").orderBy(
        F.desc("exposure_pln"), "supplier_id"
    )
    return (
        exposures.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            "company",
            "supplier_id",
            "place",
            "item_count",
            "unconverted",
            "exposure_pln",
        )
    )
