from __future__ import annotations

import json
import os

import pytest

from clerkwork.llm.cli import EXIT_VERIFICATION_FAILED, main
from clerkwork.llm.queries import ALIGNMENT_TOKENIZER_FILES
from tests.llm.support import make_df, prose
from tests.llm.test_manifest import SCHEMA
from tests.support import assert_rows

ROWS = [(n, "ab"[n % 2], "en", 0, prose(n, 50)) for n in range(6)]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a helper that runs a CLI job on the given rows, writing to the named directory."""

    def run_job(
        job: str, rows: list[tuple], output_name: str, *options: str
    ) -> tuple[int, dict]:
        make_df(spark, rows, SCHEMA).write.mode("append").parquet(
            f"{tmp_path}/{output_name}-input"
        )
        exit_code = main(
            [
                job,
                f"{tmp_path}/{output_name}-input",
                f"{tmp_path}/{output_name}",
                *options,
            ],
            spark,
        )
        return exit_code, json.loads(capsys.readouterr().out)

    return run_job


def test_verify_fails_on_duplicated_document(run, tmp_path):
    _, seal_report = run("seal", ROWS, "manifest")
    options = ["--manifest", f"{tmp_path}/manifest", "--root", seal_report["root"]]
    success_report = {
        "unverified": 0,
        "miscounted": 0,
        "whole_manifest": True,
        "intact": True,
    }
    assert run("verify", ROWS, "same", *options) == (0, success_report)
    failure_report = success_report | {"miscounted": 1, "intact": False}
    assert run("verify", [*ROWS, ROWS[0]], "padded", *options) == (
        EXIT_VERIFICATION_FAILED,
        failure_report,
    )


def test_seal_reports_changes_since_previous_release(spark, run, tmp_path):
    run("seal", [], "first")
    _, totals = run("seal", ROWS[:2], "second", "--previous", f"{tmp_path}/first")
    assert (totals["removed"], totals["added"]) == (0, 2)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/second/changes"),
        [(0, "a", 0, 1), (1, "b", 0, 1)],
    )


def test_mix_applies_weights_and_refuses_to_overwrite(spark, run, tmp_path):
    (tmp_path / "weights.csv").write_text("source,weight\na,3\nb,1\n")
    job_args = (
        "mix",
        ROWS,
        "mix",
        "--weights",
        f"{tmp_path}/weights.csv",
        "--total-words",
        "400",
    )
    assert run(*job_args) == (0, {"shards": 1, "words": 400})
    with pytest.raises(SystemExit):
        run(*job_args)
    shards = spark.read.parquet(f"{tmp_path}/mix/shards")
    assert_rows(shards.groupBy("source").sum("length"), [("a", 300), ("b", 100)])


def test_align_with_same_tokenizer_pairs_identical_ids(spark, run, tmp_path):
    tokenizer_path = os.path.join(
        os.environ["TOKENIZER_DIR"], ALIGNMENT_TOKENIZER_FILES[0]
    )
    exit_code, totals = run(
        "align", ROWS, "aligned", "--tokenizers", tokenizer_path, tokenizer_path
    )
    assert exit_code == 0 and totals["pairs"] == totals["best"] > 0
    assert (
        spark.read.parquet(f"{tmp_path}/aligned/pairs").where("a_id <> b_id").isEmpty()
    )
