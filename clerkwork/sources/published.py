"""Discover and extract the tax office's daily lists, stored as JSON files or 7z archives."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from clerkwork.operators.filesystem import FileEntry, FileSystem
from clerkwork.operators.scratch import new_scratch_path
from clerkwork.sources.seven_zip import (
    START_HEADER_BYTES,
    UnreadableArchiveError,
    read_member,
)
from clerkwork.sources.tables import InputError

PLAIN, ARCHIVED = ".json", ".7z"


def parse_file_date(file_name: str, suffix: str) -> date | None:
    """Parse the date from a ``yyyyMMdd<suffix>`` file name, or return None if it is invalid."""
    with suppress(ValueError):
        if re.fullmatch(f"[0-9]{{8}}{re.escape(suffix)}", file_name):
            return date.fromisoformat(file_name[:8])
    return None


@dataclass(frozen=True)
class PublishedListing:
    """Directory listing of the published lists. It stays small, with one file per day."""

    lists: dict[date, FileEntry]
    strays: list[FileEntry]
    versions: dict[date, str]
    """Fingerprint of each date's file, which changes when the file is replaced."""

    @classmethod
    def at(cls, spark: SparkSession, path: str, suffix: str) -> PublishedListing:
        fs = FileSystem(spark, path)
        if not fs.exists(path):
            raise InputError(f"there are no lists at {path}")
        dated_entries = [
            (parse_file_date(e.name, suffix), e)
            for e in fs.entries(path)
            if not e.hidden
        ]
        files_by_date = {
            day: entry for day, entry in dated_entries if day and not entry.is_folder
        }

        def get_fingerprint(entry: FileEntry) -> str:
            if suffix == ARCHIVED:
                return f"{entry.size}:{fs.read_start(entry.path, START_HEADER_BYTES).hex()}"
            return f"{entry.size}:{entry.changed_at}"

        ignored_entries = [
            entry for day, entry in dated_entries if day not in files_by_date
        ]
        return cls(
            files_by_date,
            ignored_entries,
            {day: get_fingerprint(entry) for day, entry in files_by_date.items()},
        )


def unpack(
    spark: SparkSession, archives: Mapping[date, FileEntry]
) -> tuple[list[str], dict[date, str]]:
    """Extract each date's list to the scratch folder. Return the paths and any errors by date.

    Compressed streams are not splittable, so each archive gets one task, which holds only a chunk
    and the decompression window in memory. Each task attempt writes to its own folder.
    """
    if not archives:
        return [], {}
    scratch_path = new_scratch_path(spark)
    target_uri = FileSystem(spark, scratch_path).uri(scratch_path)
    sources = [
        (day, FileSystem(spark, e.path).uri(e.path)) for day, e in archives.items()
    ]
    schema = pa.schema(
        {"day": pa.date32(), "path": pa.string(), "problem": pa.string()}
    )

    def extract_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for day, archive_uri in (
            sources[i] for batch in batches for i in batch["id"].to_pylist()
        ):
            attempt_id = uuid.uuid4().hex
            member_name = f"{day:%Y%m%d}{PLAIN}"
            try:
                _extract_member(archive_uri, member_name, f"{target_uri}/{attempt_id}")
                result = {
                    "day": day,
                    "path": f"{scratch_path}/{attempt_id}/{member_name}",
                }
            except UnreadableArchiveError as error:
                result = {"day": day, "problem": str(error)}
            yield pa.RecordBatch.from_pylist([result], schema)

    tasks = spark.range(len(sources), numPartitions=len(sources))
    results = tasks.mapInArrow(
        extract_archives, "day date, path string, problem string"
    ).collect()
    errors_by_date = {row.day: row.problem for row in results if row.problem}
    return [row.path for row in results if row.path], errors_by_date


def _extract_member(archive_uri: str, member_name: str, folder_uri: str) -> None:
    source_fs, archive_path = pyarrow.fs.FileSystem.from_uri(archive_uri)
    target_fs, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    target_fs.create_dir(folder)
    with source_fs.open_input_file(archive_path) as archive:
        chunks = read_member(archive, member_name)
        with target_fs.open_output_stream(f"{folder}/{member_name}") as output_stream:
            output_stream.writelines(chunks)
