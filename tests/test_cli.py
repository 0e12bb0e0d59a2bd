from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clerkwork import Tables, cli
from clerkwork.plans.tax import validation
from tests.brute_force import stated
from tests.support import assert_rows, run_reference_sql


@pytest.fixture
def run(spark, store, small_data):
    def run_command(command: str, *options: str, input_dir: str = small_data) -> int:
        return cli.main(
            [command, "--input", input_dir, "--output", store.root, *options], spark
        )

    return run_command


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--output" in capsys.readouterr().out


def test_passes_options_to_job_and_prints_output_paths(run, store, capsys):
    assert (
        run(
            "export-rates",
            "--selections",
            "A=eur,USD;B=ZZZ;C=EUR",
            "--factors",
            "USD:10",
        )
        == 0
    )
    exported = (
        store.read("rates")
        .select("table_id", "currency_code", "conv_factor")
        .distinct()
    )
    assert_rows(exported, [("A", "EUR", 1), ("A", "USD", 10), ("C", "EUR", 1)])
    assert_rows(store.read("written"), [("A", 2), ("B", 0), ("C", 1)])
    assert store.folders("rates")[0] in capsys.readouterr().out


def test_passes_nested_config_options_to_job(run, store, small_data):
    assert run("watch-sensors", "--retry-count", "1", "--dry-run") == 0
    assert store.read("preview").count() > len(stated("sensor_alerts", small_data))


def test_loads_rules_and_state_from_text_files(run, store, tmp_path):
    (tmp_path / "rules.csv").write_text("Door,M1,S1,http://a.example,BINARY,1\n")
    (tmp_path / "state.csv").write_text("M1,0,3,0\n")
    files = [f"devices={tmp_path}/rules.csv", f"states={tmp_path}/state.csv"]
    assert run("load-devices", "--files", *files) == 0
    assert_rows(
        store.read("state").drop("last_taken"), [("LEGACY", "M1::DOOR", 0.0, 3, False)]
    )


def test_runs_named_query_and_exports_result(spark, run, store, small_data, tmp_path):
    export_args = ["export-table", "--output", store.root, "--table", "eori_links"]
    export_args += ["--to", str(tmp_path / "plain")]
    assert cli.main(export_args, spark) == cli.REFUSED
    assert run("query", "--query", "eori_links") == cli.main(export_args, spark) == 0
    assert_rows(
        spark.read.parquet(export_args[-1]), run_reference_sql("eori_links", small_data)
    )


def test_stream_processes_available_data_and_terminates(
    spark, store, small_data, tmp_path
):
    Tables(spark, small_data)["tool_files"].write.parquet(str(tmp_path / "feed"))
    options = ["--folder", str(tmp_path / "feed"), "--output", store.root]
    assert cli.main(["stream-invoice-statuses", *options], spark) == 0
    assert_rows(
        store.read("statuses"), run_reference_sql("invoice_status_stream", small_data)
    )


def test_rejects_invalid_arguments_and_inputs_before_writing(run, store, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("check-payments", "--company", "K1", "--proposal-id", "first")
    assert run("check-payments", "--company", "K1") == cli.REFUSED
    assert (
        run("check-payments", "--company", "typo", "--proposal-id", "1") == cli.REFUSED
    )
    assert run("watch-sensors", "--retry-count", "0") == cli.REFUSED
    assert (
        run("nightly", "--run-date", "2025-10-27", "--jobs", "unknown") == cli.REFUSED
    )
    assert (
        run("nightly", "--run-date", "2025-10-27", input_dir=str(tmp_path))
        == cli.REFUSED
    )
    assert not Path(store.root).exists()


def test_nightly_rerun_retries_only_failed_jobs(run, store, small_data, monkeypatch):
    job_names = ["rates_export", "tax_number_report", "catalog_desc_fix"]
    nightly_args = ["nightly", "--run-date", "2025-10-27", "--jobs", *job_names]
    with monkeypatch.context() as patch:
        failing_col = F.raise_error("lost").cast("string").alias("party_id")
        patch.setattr(
            validation, "report", lambda parties, _rules: parties.select(failing_col)
        )
        assert run(*nightly_args) == cli.FAILED
    assert_rows(store.read("ledger").select("job_name"), zip(job_names[::2]))
    assert store.child("tax_number_report").names() == []
    export_paths = store.child("rates_export").folders("rates")

    assert run(*nightly_args) == cli.SUCCEEDED
    assert store.child("rates_export").folders("rates") == export_paths
    expected = [
        (name, date(2025, 10, 27), len(stated(name, small_data)), "DONE")
        for name in job_names
    ]
    assert_rows(store.read("ledger"), expected)
