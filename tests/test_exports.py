"""Tests for reading a state snapshot while another job concurrently replaces it."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from clerkwork.operators.filesystem import FileSystem
from clerkwork.sinks.exports import find_latest_export
from clerkwork.sources.files import read_tool_files


@pytest.fixture
def swap(tmp_path):
    """Return the two rename steps that replace ``state`` with a fully staged snapshot."""
    state_dir = tmp_path / "state"
    staging_dir = tmp_path / "_state.history" / "1"
    for path in (state_dir, staging_dir):
        path.mkdir(parents=True)
        (path / "part.txt").write_text("M1::HEAT,70,5,1\n")
    return [
        lambda: state_dir.rename(f"{staging_dir}-before"),
        lambda: staging_dir.rename(state_dir),
    ]


def run_after_first_exists_check(monkeypatch, callback) -> None:
    original_exists = FileSystem.exists

    def patched_exists(fs: FileSystem, path: str) -> bool:
        found = original_exists(fs, path)
        monkeypatch.setattr(FileSystem, "exists", original_exists)
        callback()
        return found

    monkeypatch.setattr(FileSystem, "exists", patched_exists)


def test_swap_starting_mid_read_raises_instead_of_returning_empty_state(
    spark, tmp_path, swap, monkeypatch
):
    run_after_first_exists_check(monkeypatch, swap[0])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_tool_files(spark, "states", f"{tmp_path}/state")
    assert find_latest_export(spark, f"{tmp_path}/state").endswith("_state.history/1")


def test_swap_finishing_mid_read_returns_new_snapshot(
    spark, tmp_path, swap, monkeypatch
):
    swap[0]()
    run_after_first_exists_check(monkeypatch, swap[1])
    assert find_latest_export(spark, f"{tmp_path}/state") == f"{tmp_path}/state"


def test_first_run_has_no_state(spark, tmp_path):
    assert find_latest_export(spark, f"{tmp_path}/state") is None
    assert read_tool_files(spark, "states", f"{tmp_path}/state").isEmpty()
