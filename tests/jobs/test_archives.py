"""Tests for the account whitelist check from 7z archives. All file corruption here is synthetic."""

from __future__ import annotations

import json
import shutil
import subprocess
from collections import Counter
from contextlib import suppress
from datetime import date
from io import BytesIO
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

from clerkwork import Store, Tables, cli
from clerkwork.plans.oversight.jobs import score_suppliers
from clerkwork.plans.whitelist import imports, lists
from clerkwork.sources import published, seven_zip
from clerkwork.sources.seven_zip import UnreadableArchiveError, read_member
from tests import brute_force
from tests.brute_force import select_columns, stated
from tests.odd_tables import DAYS, ROUNDS
from tests.support import assert_rows, crash_at_commit


def write_archive(
    spark, path: Path, members: dict[str, bytes], method: str = "LZMA2"
) -> bytes:
    """Write a 7z archive with Apache Commons Compress (bundled with Spark) and return its bytes."""
    package = spark._jvm.org.apache.commons.compress.archivers.sevenz
    writer = package.SevenZOutputFile(spark._jvm.java.io.File(str(path)))
    writer.setContentCompression(package.SevenZMethod.valueOf(method))
    for name, content in members.items():
        entry = package.SevenZArchiveEntry()
        entry.setName(name)
        writer.putArchiveEntry(entry)
        writer.write(content)
        writer.closeArchiveEntry()
    writer.close()
    return path.read_bytes()


def unpacked(archive: bytes, name: str) -> bytes:
    return b"".join(read_member(BytesIO(archive), name))


@pytest.mark.parametrize("method", ["COPY", "LZMA", "LZMA2", "BZIP2"])
def test_reads_member_in_bounded_chunks(spark, tmp_path, monkeypatch, method):
    monkeypatch.setattr(seven_zip, "CHUNK_BYTES", 1000)
    content = Random(1).randbytes(30_000).hex().encode() + bytes(100_000)
    members = {"empty": b"", "żółć.txt": b"note", "folder\\list.json": content}
    archive = write_archive(spark, tmp_path / "a.7z", members, method)
    chunks = list(read_member(BytesIO(archive), "list.json"))
    assert b"".join(chunks) == content and max(map(len, chunks)) == 1000
    assert unpacked(archive, "żółć.txt") == b"note"


@pytest.mark.skipif(
    shutil.which("bsdtar") is None, reason="needs a second program that writes 7z"
)
def test_reads_solid_archive_with_compressed_header(tmp_path):
    members = {f"{n}.json": Random(n).randbytes(n * 999) for n in (2, 0, 1, 3)}
    for name, content in members.items():
        (tmp_path / name).write_bytes(content)
    subprocess.run(
        ["bsdtar", "--format=7zip", "-cf", "a.7z", *members], cwd=tmp_path, check=True
    )
    archive = (tmp_path / "a.7z").read_bytes()
    assert all(
        unpacked(archive, name) == content
        for name, content in members.items()
        if content
    )


@pytest.mark.parametrize("method", ["COPY", "LZMA2"])
def test_truncation_or_bit_flip_never_returns_corrupt_content(spark, tmp_path, method):
    content = b'{"maski": ["XX"]}' * 9
    archive = write_archive(spark, tmp_path / "a.7z", {"a.json": content}, method)
    for offset, byte in enumerate(archive):
        with pytest.raises(UnreadableArchiveError):
            unpacked(archive[:offset], "a.json")
        with suppress(UnreadableArchiveError):
            corrupted = (
                archive[:offset]
                + bytes([byte ^ 1 << offset % 8])
                + archive[offset + 1 :]
            )
            assert unpacked(corrupted, "a.json") == content


def build_list_json(day: date, data_dir: str) -> bytes:
    hashes = select_columns(
        stated("whitelist_index_build", data_dir), "list_date", "entry_hash"
    )
    masks = sorted(
        select_columns(
            stated("whitelist_masks", data_dir), "list_date", "mask_ord", "mask"
        )
    )
    document = {
        "naglowek": {"liczbaTransformacji": str(ROUNDS[day])},
        "skrotyPodatnikowCzynnych": [
            entry_hash for list_date, entry_hash in hashes if list_date == day
        ],
        "maski": [mask for list_date, _, mask in masks if list_date == day],
    }
    return json.dumps(document).encode()


def test_check_from_archives_end_to_end_reuses_index(
    spark, store, odd_data, tmp_path, monkeypatch
):
    archive_dir = tmp_path / "as published"
    list_dates = [*DAYS[:3], DAYS[5]]
    archive_dir.mkdir()
    for day in list_dates:
        members = {f"{day:%Y%m%d}.json": build_list_json(day, odd_data)}
        archive = write_archive(spark, archive_dir / f"{day:%Y%m%d}.7z", members)
    (archive_dir / "20251026.7z").write_bytes(archive[:-40])
    (archive_dir / "20251101.7z").write_bytes(archive)
    write_archive(
        spark,
        archive_dir / "20251102.7z",
        {"20251102.json": build_list_json(day, odd_data)[:-1]},
    )
    unexpected_files = ["20251023.json", "20251027.json", "20251399.7z", "notes.txt"]
    for name in unexpected_files:
        (archive_dir / name).write_text('{"skrotyPodatnikowCzynnych": ["stray"]}')

    input_dir = tmp_path / "without lists"
    shutil.copytree(
        odd_data, input_dir, ignore=shutil.ignore_patterns("whitelist_files*")
    )
    tables = Tables(spark, str(input_dir))
    index_store = Store(spark, f"{tmp_path}/the index")
    with pytest.raises(InterruptedError), crash_at_commit(1, after=True):
        imports.check_from_archives(
            tables, store, str(archive_dir), DAYS[5], index_store
        )
    monkeypatch.delattr(lists, "parse_documents")
    requested_dates = set()
    monkeypatch.setattr(
        imports,
        "unpack",
        lambda s, a: requested_dates.update(a) or published.unpack(s, a),
    )
    imports.check_from_archives(tables, store, str(archive_dir), DAYS[5], index_store)

    unreadable_dates = {date(2025, 10, 26), date(2025, 11, 1), date(2025, 11, 2)}
    assert requested_dates == unreadable_dates
    rejected_files = [
        *unexpected_files,
        *(f"{day:%Y%m%d}.7z" for day in unreadable_dates),
    ]
    assert_rows(store.read("refused").select("file_name"), zip(rejected_files))
    expected = [(day, ROUNDS[day], day != DAYS[5], True) for day in list_dates]
    expected += [
        (day, None, day in unreadable_dates, False)
        for day in {*unreadable_dates, DAYS[4]}
    ]
    days = store.read("days").selectExpr("list_date", "rounds", "retired", "proofs > 0")
    assert_rows(days, expected)

    removable = store.read("removable").collect()
    assert Counter(row.kind for row in removable) == {
        "ARCHIVE": 6,
        "INDEX": 9,
        "UNPACKED": 1,
    }
    for path in (Path(urlparse(row.path).path) for row in removable):
        assert path.is_relative_to(tmp_path)
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    imports.check_from_archives(tables, store, str(archive_dir), DAYS[5], index_store)
    assert_rows(store.read("removable"), [])
    assert_rows(
        store.read("days").where("hashes > 0").select("list_date"), [(DAYS[5],)]
    )
    assert_rows(store.read("results"), brute_force.whitelist_payment_check(odd_data))
    assert_rows(store.read("changes"), brute_force.whitelist_write_back(odd_data))


def test_downstream_jobs_use_imported_index_without_source_documents(
    spark, store, odd_data, tmp_path
):
    input_dir = tmp_path / "inputs"
    index_store = Store(spark, f"{tmp_path}/index")
    shutil.copytree(
        odd_data, input_dir, ignore=shutil.ignore_patterns("whitelist_files*")
    )
    for day in (*DAYS[:3], DAYS[5]):
        (input_dir / f"{day:%Y%m%d}.json").write_bytes(build_list_json(day, odd_data))
    imports.import_lists(index_store, str(input_dir))
    assert index_store.read("refused").count() == len(list(input_dir.glob("*.parquet")))

    score_suppliers(Tables(spark, str(input_dir)), store, index_store)
    assert_rows(
        store.read("scorecard"), brute_force.supplier_compliance_scorecard(odd_data)
    )
    options = [
        "--input",
        str(input_dir),
        "--output",
        store.root,
        "--index-store",
        index_store.root,
    ]
    assert cli.main(["write-back-verdicts", *options], spark) == cli.SUCCEEDED
    assert_rows(store.read("changes"), brute_force.whitelist_write_back(odd_data))
