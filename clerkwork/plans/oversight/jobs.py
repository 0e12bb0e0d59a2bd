"""Supplier scorecard job and nightly orchestration of the daily jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import partial
from threading import Lock

from pyspark.sql import functions as F

from clerkwork.operators.concurrency import run_concurrently
from clerkwork.plans.catalog.jobs import fix_descriptions
from clerkwork.plans.oversight import quality
from clerkwork.plans.rates.jobs import export_rates
from clerkwork.plans.registry.jobs import sync_registry
from clerkwork.plans.tax.jobs import report_tax_numbers
from clerkwork.plans.whitelist.checks import compute_item_verdicts
from clerkwork.plans.whitelist.index import is_imported
from clerkwork.plans.whitelist.jobs import (
    build_index,
    check_payments,
    load_items_and_index,
)
from clerkwork.plans.whitelist.lists import Index
from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables

log = logging.getLogger(__name__)

_INDEX_JOB = "whitelist_index_build"


def score_suppliers(
    tables: Tables, store: Store, index_store: Store | None = None
) -> None:
    """Aggregate all findings per supplier. Overwrites ``scorecard``."""
    verdicts = compute_item_verdicts(
        *load_items_and_index(tables, index_store or store.child("index"))
    )
    scorecard = quality.build_supplier_scorecard(
        tables["party_info"],
        tables["party_properties"],
        verdicts,
        tables["supplier_invoices"],
    )
    store.publish(scorecard=scorecard)


@dataclass(frozen=True)
class _JobStep:
    name: str
    run: Callable[[Tables, Store], Index | None]
    result: str
    inputs: tuple[str, ...]


def _build_daily_job_chains(index_store: Store, run_date: date) -> list[list[_JobStep]]:
    """Group the daily jobs into chains; each job depends only on earlier jobs in its chain."""
    whitelist_inputs = () if is_imported(index_store) else ("whitelist_files",)
    index_step = _JobStep(
        _INDEX_JOB,
        lambda tables, _: build_index(tables, index_store),
        "hashes",
        whitelist_inputs,
    )
    payments_step = _JobStep(
        "whitelist_payment_check",
        partial(check_payments, index_store=index_store),
        "results",
        ("payment_items", "party_info", *whitelist_inputs),
    )
    registry_step = _JobStep(
        "registry_sync",
        partial(sync_registry, run_time=datetime.combine(run_date, time(), UTC)),
        "changes",
        ("party_info", "party_properties", "tool_files", "registry_calls"),
    )
    return [
        [index_step, payments_step],
        [registry_step],
        [_JobStep("rates_export", export_rates, "rates", ("rate_tables",))],
        [_JobStep("tax_number_report", report_tax_numbers, "report", ("party_info",))],
        [_JobStep("catalog_desc_fix", fix_descriptions, "changes", ("sales_catalog",))],
    ]


def run_night(
    tables: Tables,
    store: Store,
    run_date: date,
    jobs: Collection[str] | None = None,
    index_store: Store | None = None,
) -> None:
    """Run all daily jobs, or only the named ones, skipping those already completed for this date.

    Each job publishes to a subdirectory named after it and is then recorded in ``ledger``. A
    failed job publishes nothing and fails the run after the jobs that do not depend on it finish.
    """
    chains = _build_daily_job_chains(index_store or store.child(_INDEX_JOB), run_date)
    job_names = [step.name for chain in chains for step in chain]
    if unknown := set(jobs or ()) - set(job_names):
        raise ValueError(f"unknown jobs {sorted(unknown)}; there are {job_names}")
    checkpoint_key = f"finished on {run_date}"
    pending = set(job_names if jobs is None else jobs) - set(
        store.mark(checkpoint_key) or ()
    )
    chains = [[step for step in chain if step.name in pending] for chain in chains]
    tables.check(
        *sorted({table for chain in chains for step in chain for table in step.inputs})
    )

    ledger_lock = Lock()

    def run_chain(chain: list[_JobStep]) -> None:
        for step in chain:
            output_store = store.child(step.name)
            index = step.run(tables, output_store)
            result_df = (
                output_store.read(step.result)
                if index is None
                else getattr(index, step.result)
            )
            ledger_entry = result_df.select(
                F.lit(step.name).alias("job_name"),
                F.lit(run_date).alias("run_date"),
                F.count("*").alias("output_rows"),
                F.lit("DONE").alias("job_state"),
            )
            with ledger_lock, store.transaction() as transaction:
                transaction.append("ledger", ledger_entry)
                transaction.set_mark(
                    checkpoint_key, [*(store.mark(checkpoint_key) or ()), step.name]
                )
            log.info("%s finished for %s", step.name, run_date)

    run_concurrently(tables.spark, *(partial(run_chain, chain) for chain in chains))
