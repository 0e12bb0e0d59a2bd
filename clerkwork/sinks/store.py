"""A job's output store, with atomic commits across multiple tables.

Every write goes to a new folder ``<root>/<table>/part=<id>``. A transaction commits by adding a
small manifest to ``<root>/_commits`` that lists the current folders of each table, and readers
use the latest manifest. As a result, a failed job publishes nothing, a rerun replaces results
without downtime, and progress markers are committed together with the rows they describe.

Files are never overwritten or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from clerkwork.operators.concurrency import submit
from clerkwork.operators.filesystem import FileSystem
from clerkwork.operators.joins import broadcast_if_small
from clerkwork.operators.rows import last_per_key
from clerkwork.operators.scratch import materialize_with_count, new_scratch_path

PARTS_PER_MERGE = 8
PARALLEL_WRITES = 4

_PART_COLUMN = "part"


@dataclass(frozen=True)
class _Table:
    schema: dict
    key: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    writes: int = 0

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet").partitionBy(*self.partition_by)


@dataclass
class _Commit:
    number: int = 0
    tables: dict[str, _Table] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)


def _new_part_name(commit_number: int) -> str:
    """Return a folder name that sorts by commit and does not collide with failed attempts."""
    return f"{commit_number:010d}-{uuid.uuid4().hex[:12]}"


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._commit = _Commit()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared checkpoint folder."""
        return cls(spark, new_scratch_path(spark))

    def child(self, name: str) -> Store:
        """Return an independent store in a subfolder."""
        return Store(self.spark, f"{self.root}/{name}")

    def names(self) -> list[str]:
        return sorted(self._latest().tables)

    def has(self, name: str) -> bool:
        return name in self._latest().tables

    def folders(self, name: str) -> list[str]:
        """Return the table's current data folders. Its other ``part=`` folders can be deleted."""
        return [self._folder(name, part) for part in self._table(name).parts]

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtering to the keys in ``keys_df`` before any shuffle."""
        return self._read(name, self._table(name), keys_df)

    def mark(self, name: str) -> Any:
        """Return the latest progress marker (any JSON value) saved under ``name``, or None."""
        return self._latest().marks.get(name)

    def publish(self, **tables: DataFrame) -> None:
        """Replace the named tables in one transaction."""
        with self.transaction() as transaction:
            for name, df in tables.items():
                transaction.replace(name, df)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits only if the block and all its writes succeed."""
        base_commit = self._latest()
        pending_commit = _Commit(
            base_commit.number + 1, dict(base_commit.tables), dict(base_commit.marks)
        )
        with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
            transaction = Transaction(self, pending_commit, pool)
            yield transaction
            transaction.wait()
        self._files.create_text(
            self._commit_path(pending_commit.number), json.dumps(asdict(pending_commit))
        )
        self._commit = pending_commit

    def _table(self, name: str) -> _Table:
        tables = self._latest().tables
        if name not in tables:
            raise ValueError(f"{self.root} has no table {name}, only {sorted(tables)}")
        return tables[name]

    def _latest(self) -> _Commit:
        """Return the latest commit.

        Commit numbers are contiguous, so an exponential search avoids listing the folder.
        """
        commit_number, step = self._commit.number, 1
        while step:
            if self._files.exists(self._commit_path(commit_number + step)):
                commit_number = commit_number + step
                step = 2 * step
            else:
                step //= 2
        if commit_number != self._commit.number:
            manifest = json.loads(
                self._files.read_text(self._commit_path(commit_number))
            )
            tables = {
                name: _Table(**table) for name, table in manifest["tables"].items()
            }
            self._commit = _Commit(commit_number, tables, manifest["marks"])
        return self._commit

    def _read(
        self, name: str, table: _Table, keys_df: DataFrame | None = None
    ) -> DataFrame:
        columns = StructType.fromJson(table.schema).names
        df = (
            self.spark.read.schema(
                StructType.fromJson(table.schema).add(_PART_COLUMN, "string")
            )
            .option("basePath", f"{self.root}/{name}")
            .parquet(*(self._folder(name, part) for part in table.parts))
        )
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "semi")
        if table.key and len(table.parts) > 1:
            df = last_per_key(df, table.key, [_PART_COLUMN])
        return df.select(*columns)

    def _folder(self, name: str, part: str) -> str:
        return f"{self.root}/{name}/{_PART_COLUMN}={part}"

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.root}/_commits/{commit_number:010d}.json"


class Transaction:
    """The writes of a single commit, at most one per table. Writes run concurrently."""

    def __init__(self, store: Store, pending_commit: _Commit, pool: ThreadPoolExecutor):
        self._store = store
        self._draft = pending_commit
        self._pool = pool
        self._writes: dict[str, Future] = {}

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._add_part(name, df, _Table(df.schema.jsonValue(), [], list(partition_by)))

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        if self.has(name):
            self._add_part(name, df, self._compacted(name))
        else:
            self.replace(name, df, partition_by)

    def append_new(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table."""
        if self.has(name):
            df = df.join(self.read(name), list(key), "anti")
        self.append(name, df)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows, replacing stored rows with the same key. Expects one row per key."""
        table = (
            self._compacted(name) if self.has(name) else _Table(df.schema.jsonValue())
        )
        self._add_part(name, df, replace(table, key=list(key)))

    def merge(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        nearby: Column | str = "true",
    ) -> None:
        """Combine the new and stored rows for each key in ``df`` and upsert the result.

        ``reduce_fn`` reduces rows to one per key and must accept its own output as input.
        ``nearby`` is a predicate for file skipping and must hold for every key in ``df``.
        """
        reduced_df = reduce_fn(df)
        if self.has(name):
            reduced_df, row_count = materialize_with_count(reduced_df)
            existing_df = self.read(
                name, broadcast_if_small(reduced_df.select(*key), row_count)
            ).where(nearby)
            reduced_df = reduce_fn(reduced_df.unionByName(existing_df))
        self.upsert(name, reduced_df, key)

    def has(self, name: str) -> bool:
        return name in self._draft.tables

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a table, including any uncommitted write from this transaction."""
        if name in self._writes:
            self._writes[name].result()
        return self._store._read(name, self._draft.tables[name], keys_df)

    def written(self, name: str) -> DataFrame:
        """Read back from storage only the rows that this transaction wrote to the table."""
        self._writes[name].result()
        table = self._draft.tables[name]
        return self._store._read(name, replace(table, parts=table.parts[-1:]))

    def set_mark(self, name: str, value: Any) -> None:
        self._draft.marks[name] = value

    def wait(self) -> None:
        for future in self._writes.values():
            future.result()

    def _add_part(self, name: str, df: DataFrame, table: _Table) -> None:
        if name in self._writes:
            raise ValueError(f"{name} is already written in this transaction")
        expected_dtypes = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(table.schema)
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{name} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        part = _new_part_name(self._draft.number)
        self._draft.tables[name] = replace(
            table, parts=[*table.parts, part], writes=table.writes + 1
        )
        save = partial(table.writer(df).save, self._store._folder(name, part))
        self._writes[name] = submit(self._pool, df.sparkSession, save)

    def _compacted(self, name: str) -> _Table:
        """Return the table metadata, first compacting the newest parts if enough have accumulated.

        Compaction is tiered: every ``PARTS_PER_MERGE`` parts of one level merge into one part of
        the next. After n writes, a long-running stream has O(log n) parts and has rewritten each
        row O(log n) times.
        """
        table = self._draft.tables[name]
        levels = 0
        while table.writes % PARTS_PER_MERGE ** (levels + 1) == 0:
            levels += 1
        if not levels:
            return table
        part_count = levels * (PARTS_PER_MERGE - 1) + 1
        compacted_part = _new_part_name(self._draft.number - 1)
        recent_df = self._store._read(
            name, replace(table, parts=table.parts[-part_count:])
        )
        table.writer(recent_df).save(self._store._folder(name, compacted_part))
        return replace(table, parts=[*table.parts[:-part_count], compacted_part])
