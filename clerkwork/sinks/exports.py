"""Export plain files to fixed paths for consumers that cannot read a ``Store``."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from clerkwork.operators.filesystem import FileSystem
from clerkwork.sinks.store import Store, Transaction

_UNPOSTED = "unposted"
_BACKUP_SUFFIX = "-before"


def _history_path(fs: FileSystem, folder: str) -> str:
    parent, _, name = fs.qualified(folder).rpartition("/")
    return f"{parent}/_{name}.history"


def find_latest_export(spark: SparkSession, folder: str) -> str | None:
    """Return the latest complete export: ``folder``, or its staging path if a swap was interrupted.

    A swap moves the old export to ``<staging path>-before`` only after the new one is complete.
    So if the folder is missing and both paths exist, the new export is still staged.
    None always means that no export exists, never that another job is in the middle of a swap.
    """
    fs = FileSystem(spark, folder)
    if fs.exists(folder):
        return folder
    history_paths = {entry.path for entry in fs.entries(_history_path(fs, folder))}
    pending_path = max(
        (path for path in history_paths if path + _BACKUP_SUFFIX in history_paths),
        default=None,
    )
    # A concurrent swap may have finished since the first check.
    return folder if fs.exists(folder) else pending_path


def _prepare_staging_path(spark: SparkSession, folder: str) -> str:
    """Complete any interrupted swap and return an unused staging path.

    The path is in the sibling ``_<name>.history``, which marks ``folder`` as an export folder.
    """
    fs = FileSystem(spark, folder)
    history_path = _history_path(fs, folder)
    if not fs.exists(history_path) and fs.has_entries(folder):
        raise ValueError(
            f"{folder} holds other files; an export needs a folder of its own"
        )
    fs.make_folder(history_path)
    if (pending_path := find_latest_export(spark, folder)) not in (folder, None):
        fs.move(pending_path, folder)
    return f"{history_path}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` if the block succeeds.

    The folder never contains partial output or files from two runs. After a crash at any step,
    ``find_latest_export`` finds either the old or the new export. The old one is kept in
    ``_<name>.history``.
    """
    fs = FileSystem(spark, folder)
    staging_path = _prepare_staging_path(spark, folder)
    yield staging_path
    fs.make_folder(staging_path)
    if fs.exists(folder):
        fs.move(folder, staging_path + _BACKUP_SUFFIX)
    fs.move(staging_path, folder)


@contextmanager
def adding_to(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the export folder itself, for runs that leave its other files in place."""
    _prepare_staging_path(spark, folder)
    yield folder


def move_to_history(
    spark: SparkSession, folder: str, file_names: Iterable[str]
) -> None:
    """Move the named files from an export folder to its history, skipping missing ones."""
    fs = FileSystem(spark, folder)
    archive_path = _prepare_staging_path(spark, folder)
    for name in file_names:
        if fs.exists(f"{folder}/{name}"):
            fs.make_folder(archive_path)
            fs.move(f"{folder}/{name}", f"{archive_path}/{name}")


def write_parquet_atomically(df: DataFrame, folder: str) -> None:
    """Create a Parquet folder atomically, so that a stream reads all of its files or none."""
    FileSystem(df.sparkSession, folder).create_folder(folder, df.write.parquet)


@contextmanager
def posting(store: Store, outbox: str) -> Iterator[tuple[Transaction, str]]:
    """Yield a transaction and a staging path that is moved to the outbox after the commit.

    If the job crashes between the commit and the move, the next run completes the move.
    Uncommitted files are never published.
    """
    fs = FileSystem(store.spark, outbox)

    def publish_pending() -> None:
        if (committed_path := store.mark(_UNPOSTED)) and fs.exists(committed_path):
            fs.make_folder(outbox)
            fs.move(committed_path, f"{outbox}/run={committed_path.rpartition('/')[2]}")

    staging_path = _prepare_staging_path(store.spark, outbox)
    publish_pending()
    with store.transaction() as transaction:
        yield transaction, staging_path
        transaction.set_mark(_UNPOSTED, staging_path)
    publish_pending()


def is_plain_filename(column: str) -> str:
    """Return a SQL predicate checking that the column holds a valid file name, not a path."""
    return rf"{column} RLIKE r'\A(?!\.\.?\z)[^/\\\x00-\x1F]+\z' AND octet_length({column}) <= 255"


def write_text_files(df: DataFrame, folder: str) -> None:
    """Write each (file name, text) row as a UTF-8 file. Runs on the executors and is idempotent."""
    fs = FileSystem(df.sparkSession, folder)
    fs.make_folder(folder)
    uri = fs.uri(folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(*(column.to_pylist() for column in batch.columns)):
                with arrow_fs.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    stream.write(content)
            yield batch.select(["name"])

    validated_df = df.toDF("name", "text").selectExpr(
        f"if({is_plain_filename('name')}, name, raise_error('no file name: ' || name)) AS name",
        "binary(text) AS content",
    )
    validated_df.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()
