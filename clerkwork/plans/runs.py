"""Helpers for discovering queries and running a job as a query."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clerkwork import plans, streaming
from clerkwork.operators.scratch import scratch_scope
from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all batch and streaming ``queries`` modules, keyed by name."""
    packages = (plans, streaming)
    module_infos = (
        m for p in packages for m in pkgutil.walk_packages(p.__path__, f"{p.__name__}.")
    )
    modules = [
        importlib.import_module(m.name)
        for m in module_infos
        if m.name.endswith(".queries")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_in_new_store(
    job: Callable[..., Any], spark: SparkSession, data_dir: str, **options: Any
) -> Store:
    """Run a job on ``data_dir``, writing to a new store in the shared checkpoint directory."""
    store = Store.scratch(spark)
    with scratch_scope(spark):
        job(Tables(spark, data_dir), store, **options)
    return store
