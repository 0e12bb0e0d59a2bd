"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from typing import Any, NamedTuple
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clerkwork import Store, Tables
from clerkwork.operators.filesystem import FileSystem
from clerkwork.plans.statements import build_statement
from clerkwork.sources.schemas import SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def attr(**fields: str | None) -> str:
    """Encode fields as an ERP attribute string, omitting None values."""
    return "".join(
        f"{name}\x1f{value}\x1e" for name, value in fields.items() if value is not None
    )


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_tables(spark: SparkSession, **rows_by_table: Iterable[dict]) -> Tables:
    return Tables(
        spark,
        **{name: table(spark, name, rows) for name, rows in rows_by_table.items()},
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_rows_in_file_order(store: Store, table_name: str) -> list[dict]:
    (table_dir,) = store.folders(table_name)
    files = sorted(Path(table_dir).glob("*.parquet"))
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


@contextmanager
def crash_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Raise InterruptedError just before, or just after, the n-th commit within the context."""
    original_create_text = FileSystem.create_text
    commit_counter = count(1)

    def create_text_or_crash(fs: FileSystem, path: str, text: str) -> None:
        should_crash = next(commit_counter) == number
        if after or not should_crash:
            original_create_text(fs, path, text)
        if should_crash:
            raise InterruptedError(f"crash at commit {number}")

    with mock.patch.object(FileSystem, "create_text", create_text_or_crash):
        yield


def _normalize_value(value: Any) -> Any:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    return value


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, normalizing timestamps to UTC and rounding floats."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(_normalize_value(row) for row in rows)


def assert_rows(
    actual: DataFrame | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows such as {unexpected[:3]}, "
            f"{len(missing)} missing rows such as {missing[:3]}"
        )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the query's reference SQL statement in DuckDB and return the result."""
    return run_sql(build_statement(query_name), data_dir)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class TaskRowMetrics(NamedTuple):
    read: int
    shuffled: int
    written: int


def measure_task_rows(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> TaskRowMetrics:
    """Run the action and return the total rows read, shuffled and written by its Spark tasks.

    The metrics are parsed from a Spark event log written to ``log_dir``.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_path = log_dir / f"events-{uuid4().hex}"
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_path.name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, log_path.read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    return TaskRowMetrics(
        sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics),
        sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        ),
        sum(metrics["Output Metrics"]["Records Written"] for metrics in task_metrics),
    )
