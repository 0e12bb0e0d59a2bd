"""Exchange rate queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.operators.batches import split_by_range
from clerkwork.plans.rates import jobs, quotes
from clerkwork.plans.runs import run_in_new_store
from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables

CURRENCY_SELECTIONS = {"A": "EUR, usd,JPY"}
FACTOR_OVERRIDES = "jpy:1, IDR:10000,HUF:0,EURO:5"
HISTORY_LOADS = 3


def rates_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported CSV rows for all currencies in the latest rate tables."""
    return run_in_new_store(jobs.export_rates, spark, data_dir).read("rates")


def rates_selected_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported CSV rows with a currency filter and unit factor overrides applied."""
    store = run_in_new_store(
        jobs.export_rates,
        spark,
        data_dir,
        selections=CURRENCY_SELECTIONS,
        factors=FACTOR_OVERRIDES,
    )
    return store.read("rates")


def rates_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quotes from valid downloads, flagging those with a missing bid or ask."""
    return (
        run_in_new_store(jobs.flatten_rates, spark, data_dir)
        .read("quotes")
        .drop("fetched_at")
    )


def rates_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rate history after loading the downloads in batches by fetch time."""
    store = Store.scratch(spark)
    downloads = Tables(spark, data_dir)["rate_tables"]
    for batch in split_by_range(downloads, F.col("fetched_at"), HISTORY_LOADS):
        jobs.load_rate_history(Tables(spark, rate_tables=batch), store)
    return quotes.get_current_rates(store.read("history"))
