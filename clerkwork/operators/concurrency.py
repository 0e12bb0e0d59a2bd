"""Concurrent execution of independent Spark jobs, so small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, task: Callable[[], Any]
) -> Future:
    """Submit a task that inherits this thread's job group, scheduler pool and scratch scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(task))


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run the tasks concurrently and return their results in order.

    If a task fails, the others still finish before its exception is raised.
    """
    with ThreadPoolExecutor(max(1, len(tasks))) as pool:
        futures = [submit(pool, spark, task) for task in tasks]
    return [future.result() for future in futures]
