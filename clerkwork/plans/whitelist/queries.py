"""Whitelist queries that run against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.plans.payments.conversion import convert_to_home_currency
from clerkwork.plans.payments.items import with_normalized_numbers
from clerkwork.plans.rates.quotes import build_rate_history
from clerkwork.plans.runs import run_in_new_store
from clerkwork.plans.whitelist import checks, jobs, lists, reports
from clerkwork.plans.whitelist.index import get_shared_index
from clerkwork.plans.whitelist.remedies import suggest_remedies
from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables


def _load_items_and_index(tables: Tables) -> tuple[DataFrame, lists.Index]:
    return jobs.load_items_and_index(tables, get_shared_index(tables))


def whitelist_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index and return each day's distinct hashes with taxpayer status and round count."""
    index = jobs.build_index(Tables(spark, data_dir), Store.scratch(spark))
    rounds_per_day = F.broadcast(index.days)
    return index.hashes.join(rounds_per_day, "list_date")


def whitelist_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's whitelist is valid, missing, empty, corrupt or misdated."""
    return run_in_new_store(jobs.audit_days, spark, data_dir).read("days")


def whitelist_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's virtual account masks, numbered in order of match priority."""
    return lists.numbered_masks(
        lists.parse_documents(Tables(spark, data_dir)["whitelist_files"])
    )


def whitelist_mask_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's masked account for every mask that matches its bank code."""
    tables = Tables(spark, data_dir)
    items = with_normalized_numbers(tables["payment_items"]).where(
        "account IS NOT NULL"
    )
    masks = lists.extract_distinct_masks(
        lists.parse_documents(tables["whitelist_files"])
    )
    candidates = checks.join_candidate_masks(
        items.select("objid", "check_date", "account"), masks
    )
    return candidates.select("objid", "mask", "masked_account")


def whitelist_payment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and evidence for every payment to a Polish supplier."""
    return run_in_new_store(jobs.check_payments, spark, data_dir).read("results")


def whitelist_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change set that writes verdicts and evidence to the ERP's payment items."""
    index_store = get_shared_index(Tables(spark, data_dir))
    return run_in_new_store(
        jobs.write_back_verdicts, spark, data_dir, index_store=index_store
    ).read("changes")


def whitelist_proposal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each payment proposal's items by outcome and flag whether it can be released."""
    items, index = _load_items_and_index(Tables(spark, data_dir))
    verdicts = checks.compute_item_verdicts(items, index)
    return reports.count_outcomes(items, verdicts, "company", "proposal_id")


def whitelist_verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts added to or removed from the whitelist since their previous payment."""
    return reports.find_verdict_changes(*_load_items_and_index(Tables(spark, data_dir)))


def whitelist_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen payments against Bloom filters of the whitelists, with no false negatives."""
    tables = Tables(spark, data_dir)
    filter_store = run_in_new_store(
        jobs.summarize_lists, spark, data_dir, index_store=get_shared_index(tables)
    )
    return jobs.screen_payments(tables["payment_items"], filter_store)


def unlisted_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top 20 suppliers by amount payable to unlisted accounts."""
    tables = Tables(spark, data_dir)
    verdicts = checks.compute_item_verdicts(*_load_items_and_index(tables))
    rate_history = build_rate_history(tables["rate_tables"])
    converted = convert_to_home_currency(
        verdicts, rate_history, outline=tables["payment_items"]
    )
    return reports.rank_unlisted_exposures(converted)


def unlisted_payment_remedies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a tax ID or another known account that would let each unlisted payment pass."""
    tables = Tables(spark, data_dir)
    return suggest_remedies(*_load_items_and_index(tables), tables["party_info"])
