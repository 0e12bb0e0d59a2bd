"""Command-line interface: ``python -m clerkwork JOB --input FOLDER --output FOLDER [options]``.

The exit code is 0 on success, 1 if the job failed, and 2 for invalid arguments or input tables.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from clerkwork.connectors import erp, registry_soap
from clerkwork.connectors import registry as live_registry
from clerkwork.connectors import sensors as live_sensors
from clerkwork.functions.tax_numbers import RULE_SETS
from clerkwork.operators.scratch import scratch_scope
from clerkwork.plans.admin import jobs as admin
from clerkwork.plans.catalog import jobs as catalog
from clerkwork.plans.extract.jobs import build_source_tables
from clerkwork.plans.invoices import jobs as invoices
from clerkwork.plans.orders import jobs as orders
from clerkwork.plans.orders.drafts import MailSettings, MailTemplate
from clerkwork.plans.oversight import jobs as oversight
from clerkwork.plans.rates import jobs as rates
from clerkwork.plans.registry import jobs as registry
from clerkwork.plans.registry.audit import RateLimits
from clerkwork.plans.runs import discover_queries
from clerkwork.plans.sensors import jobs as sensors
from clerkwork.plans.sensors.alerts import AlertPolicy
from clerkwork.plans.sensors.faults import ReportSettings
from clerkwork.plans.tax import jobs as tax
from clerkwork.plans.tax.validation import NATIONAL_REPORTS
from clerkwork.plans.whitelist import imports
from clerkwork.plans.whitelist import jobs as whitelist
from clerkwork.plans.whitelist.index import is_imported
from clerkwork.session import build_session
from clerkwork.sinks.store import Store
from clerkwork.sources.files import FILE_KINDS, read_files
from clerkwork.sources.tables import Tables
from clerkwork.streaming.alerts import export_stream_state, stream_alerts
from clerkwork.streaming.feeds import Feed
from clerkwork.streaming.invoices import stream_statuses
from clerkwork.streaming.payments import stream_checks
from clerkwork.streaming.registry import stream_results
from clerkwork.streaming.sensors import stream_hourly, stream_ingest

log = logging.getLogger("clerkwork")

SUCCEEDED, FAILED, REFUSED = 0, 1, 2
REGISTRY_KEY_VARIABLE = "CLERKWORK_REGISTRY_KEY"


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_selections(text: str) -> dict[str, str]:
    return dict(part.strip().split("=", 1) for part in text.split(";"))


def _parse_file_source(text: str) -> tuple[str, str]:
    kind, path = text.split("=", 1)
    if kind not in FILE_KINDS:
        raise argparse.ArgumentTypeError(
            f"the kind must be one of {', '.join(FILE_KINDS)}"
        )
    return kind, path


def _load_templates(path: str) -> dict[str, MailTemplate]:
    try:
        raw_templates = json.loads(Path(path).read_text(encoding="utf-8"))
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return {
        language: MailTemplate(**template)
        for language, template in raw_templates.items()
    }


_BOOLEAN_OPTION = {"action": argparse.BooleanOptionalAction}
_INTEGER_OPTION = {"type": int}

# argparse settings by job parameter name. Unlisted parameters are passed as strings.
_OPTION_SETTINGS: dict[str, dict[str, Any]] = {
    **dict.fromkeys(["apply", "archived", "dry_run", "equal_values"], _BOOLEAN_OPTION),
    **dict.fromkeys(["keep_newest", "queue"], _BOOLEAN_OPTION),
    **dict.fromkeys(
        ["cache_days", "commits", "connections", "lanes", "save_every"], _INTEGER_OPTION
    ),
    **dict.fromkeys(
        ["every_seconds", "files_per_batch", "proposal_id", "retry_count"],
        _INTEGER_OPTION,
    ),
    **dict.fromkeys(
        ["per_second", "per_minute", "per_hour", "times", "attempts"], _INTEGER_OPTION
    ),
    **dict.fromkeys(["buckets", "bytes_per_batch", "memory_hours"], _INTEGER_OPTION),
    **dict.fromkeys(
        ["cutoff", "run_time"],
        {"type": _parse_timestamp, "help": "ISO time, UTC by default"},
    ),
    **dict.fromkeys(["allowed_states", "jobs", "setup_tables"], {"nargs": "+"}),
    "country": {"choices": list(NATIONAL_REPORTS)},
    "days": {"nargs": "+", "type": date.fromisoformat},
    "declaration": {"nargs": 2, "metavar": ("TYPE", "ID")},
    "factors": {"help": "such as 'IDR:10000,JPY:1'"},
    "file_format": {"choices": ["parquet", "json", "csv"]},
    "files": {
        "nargs": "+",
        "type": _parse_file_source,
        "default": [],
        "metavar": "KIND=PATH",
        "help": "raw files to read in place of tool_files or, for 'lists', whitelist_files",
    },
    "folder": {"help": "the folder in which the stream's Parquet files arrive"},
    "index_store": {
        "help": "the folder of an index, such as the output of whitelist-import"
    },
    "last_day": {"type": date.fromisoformat},
    "master_tables": {"nargs": 2, "metavar": ("CUSTOMERS", "SUPPLIERS")},
    "pair": {"nargs": 3, "metavar": ("INSTALLATION", "FROM_USER", "TO_USER")},
    "party_labels": {
        "type": _parse_selections,
        "help": "such as 'CUSTOMER=Klient;SUPPLIER=Dostawca'",
    },
    "pause_seconds": {"type": float},
    "published": {"help": "the folder of the tax office's files"},
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "rule_set": {"choices": list(RULE_SETS)},
    "run_date": {"type": date.fromisoformat},
    "selections": {"type": _parse_selections, "help": "such as 'A=EUR,USD;C=CHF'"},
    "templates": {
        "type": _load_templates,
        "help": "JSON file: language to subject, file_name, body",
    },
    "to": {"help": "a folder for the plain files, which holds nothing else"},
    "watcher": {"help": "the output folder of watch-sensors, for its fault reports"},
}
# Parameters that take a config dataclass; each field is exposed as a separate option.
_OPTION_GROUPS = {
    "delivery": erp.DeliveryConfig,
    "feed": Feed,
    "limits": RateLimits,
    "mail": MailSettings,
    "policy": AlertPolicy,
    "settings": ReportSettings,
}
# Small summary tables that are printed after a run.
_SUMMARY_TABLES = ("agreement", "counters", "errors", "quality", "totals", "written")
_STORE_PARAMETERS = ("store", "index_store", "watcher")


def _run_registry_lookup(
    tables: Tables,
    store: Store,
    url: str,
    cache_days: int = registry.CACHE_TTL_DAYS,
    limits: RateLimits = RateLimits(),
    lanes: int = live_registry.RateLimitConfig.lanes,
    save_every: int = live_registry.CHECKPOINT_INTERVAL,
) -> None:
    """Look up uncached tax IDs in the live registry, using the API key in CLERKWORK_REGISTRY_KEY."""
    if not os.environ.get(REGISTRY_KEY_VARIABLE):
        raise ValueError(f"{REGISTRY_KEY_VARIABLE} is not set")
    client = registry_soap.SoapRegistryClient(url, os.environ[REGISTRY_KEY_VARIABLE])
    rate_config = live_registry.RateLimitConfig(limits, lanes)
    now = datetime.now(UTC)
    live_registry.look_up_uncached_tax_ids(
        tables, store, client, now, cache_days, rate_config, save_every
    )


def _run_delivery(
    tables: Tables,
    store: Store,
    url: str,
    watcher: Store | None = None,
    index_store: Store | None = None,
    delivery: erp.DeliveryConfig = erp.DeliveryConfig(),
) -> None:
    """Deliver the routine change sets and, optionally, sensor fault reports to the ERP API."""
    erp.deliver_routine_changes(
        tables, store, erp.ErpHttpClient(url), watcher, index_store, delivery
    )


def _run_report_delivery(
    store: Store,
    url: str,
    watcher: Store,
    delivery: erp.DeliveryConfig = erp.DeliveryConfig(),
) -> None:
    """Deliver the fault reports queued by a sensor watcher since the last run."""
    erp.deliver_reports(watcher, store, erp.ErpHttpClient(url), delivery)


def _run_query(tables: Tables, store: Store, query: str) -> None:
    """Run a named query on the Parquet tables and overwrite the output table of the same name."""
    store.publish(**{query: discover_queries()[query](tables.spark, tables.folder)})


def _export_table(
    store: Store, table: str, to: str, file_format: str = "parquet"
) -> None:
    """Export the current snapshot of an output table to a new folder of plain files for other tools."""
    store.read(table).write.save(to, file_format, header=True)


@dataclass(frozen=True)
class Command:
    """A job and its input tables. CLI options are derived from the job's signature."""

    job: Callable[..., Any]
    inputs: str = ""

    def add_options(self, parser: argparse.ArgumentParser) -> None:
        for name, parameter in inspect.signature(self.job).parameters.items():
            if name == "tables":
                parser.add_argument(
                    "--input", required=True, help="the folder of Parquet tables"
                )
                if "_files" in self.inputs:
                    parser.add_argument("--files", **_OPTION_SETTINGS["files"])
            elif name == "store":
                parser.add_argument(
                    "--output", required=True, dest=name, metavar="OUTPUT"
                )
            elif name in _OPTION_GROUPS:
                for group_parameter in inspect.signature(
                    _OPTION_GROUPS[name]
                ).parameters.values():
                    _add_option(parser, group_parameter)
            else:
                _add_option(parser, parameter)

    def run(self, spark: SparkSession, options: dict[str, Any]) -> Store:
        job_args = options | {
            name: Store(spark, options[name])
            for name in _STORE_PARAMETERS
            if name in options
        }
        parameters = inspect.signature(self.job).parameters
        for name in parameters.keys() & _OPTION_GROUPS.keys():
            field_names = {
                field.name for field in fields(_OPTION_GROUPS[name])
            } & options.keys()
            job_args[name] = _OPTION_GROUPS[name](
                **{key: options[key] for key in field_names}
            )
        if "tables" in parameters:
            raw_tables = read_files(spark, dict(options.get("files", ())))
            job_args["tables"] = Tables(spark, options["input"], **raw_tables)
            inputs = self.inputs.split()
            if "index_store" in options and is_imported(job_args["index_store"]):
                inputs = [name for name in inputs if name != "whitelist_files"]
            job_args["tables"].check(*inputs)
        result = self.job(
            **{name: job_args[name] for name in parameters if name in job_args}
        )
        if "feed" in parameters:
            result.awaitTermination()
        return job_args["store"]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    settings = dict(_OPTION_SETTINGS.get(parameter.name, {}))
    if isinstance(parameter.default, str | int | float | tuple):
        settings.setdefault("help", f"default: {parameter.default!r}")
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=parameter.default is parameter.empty,
        default=argparse.SUPPRESS,
        **settings,
    )


_PAYMENT_TABLES = "payment_items party_info whitelist_files"
_REGISTRY_TABLES = "party_info party_properties tool_files"
_SENSOR_TABLES = "sensor_readings tool_files"

COMMANDS = {
    "build-source-tables": Command(build_source_tables, "src_invoices src_details"),
    "tax-report": Command(tax.report_tax_numbers, "party_info"),
    "national-tax-report": Command(tax.report_national_tax_numbers, "party_info"),
    "whitelist-index": Command(whitelist.build_index, "whitelist_files"),
    "whitelist-import": Command(imports.import_lists),
    "whitelist-removable": Command(imports.list_removable),
    "whitelist-audit": Command(whitelist.audit_days, "whitelist_files payment_items"),
    "whitelist-summaries": Command(whitelist.summarize_lists, "whitelist_files"),
    "check-payments": Command(whitelist.check_payments, _PAYMENT_TABLES),
    "check-from-archives": Command(
        imports.check_from_archives, "payment_items party_info"
    ),
    "write-back-verdicts": Command(whitelist.write_back_verdicts, _PAYMENT_TABLES),
    "export-rates": Command(rates.export_rates, "rate_tables"),
    "flatten-rates": Command(rates.flatten_rates, "rate_tables"),
    "rate-history": Command(rates.load_rate_history, "rate_tables"),
    "registry-work-list": Command(registry.plan_lookups, _REGISTRY_TABLES),
    "registry-lookup": Command(_run_registry_lookup, _REGISTRY_TABLES),
    "registry-cache": Command(
        registry.refresh_cache, f"{_REGISTRY_TABLES} registry_calls"
    ),
    "registry-sync": Command(
        registry.sync_registry, f"{_REGISTRY_TABLES} registry_calls"
    ),
    "registry-on-demand": Command(
        registry.sync_on_demand, f"{_REGISTRY_TABLES} registry_calls"
    ),
    "load-devices": Command(sensors.load_devices, "tool_files"),
    "poll-sensors": Command(live_sensors.poll_on_schedule, "tool_files"),
    "watch-sensors": Command(sensors.watch_sensors, _SENSOR_TABLES),
    "watch-daily": Command(sensors.watch_day_by_day, _SENSOR_TABLES),
    "queue-fault-reports": Command(sensors.queue_fault_reports),
    "deliver-fault-reports": Command(_run_report_delivery),
    "export-state": Command(sensors.export_state),
    "export-stream-state": Command(export_stream_state),
    "learn-ranges": Command(sensors.learn_sensor_ranges, _SENSOR_TABLES),
    "learn-early-warning": Command(sensors.learn_early_warning, _SENSOR_TABLES),
    "awaiting-invoices": Command(
        invoices.list_awaiting_invoices, "supplier_invoices party_info"
    ),
    "invoice-statuses": Command(invoices.load_statuses, "tool_files"),
    "request-approvals": Command(
        invoices.request_approvals, "supplier_invoices party_info tool_files"
    ),
    "sync-approvals": Command(invoices.sync_approvals, "supplier_invoices tool_files"),
    "learn-approval-times": Command(
        invoices.model_delays, "supplier_invoices tool_files"
    ),
    "draft-order-mails": Command(
        orders.draft_order_mails, "purchase_orders party_info erp_rows"
    ),
    "write-order-mails": Command(
        orders.write_order_mails, "purchase_orders party_info erp_rows"
    ),
    "fix-descriptions": Command(catalog.fix_descriptions, "sales_catalog"),
    "export-artifacts": Command(admin.export_artifacts, "erp_rows"),
    "unify-grants": Command(admin.unify_grants, "erp_rows"),
    "copy-roles": Command(admin.copy_roles, "erp_rows"),
    "resequence": Command(admin.resequence_enumerations, "erp_rows"),
    "copy-tax-line-ids": Command(admin.copy_tax_line_ids, "erp_rows"),
    "scorecard": Command(
        oversight.score_suppliers,
        f"{_PAYMENT_TABLES} party_properties supplier_invoices",
    ),
    "nightly": Command(oversight.run_night),
    "deliver": Command(_run_delivery, f"{_PAYMENT_TABLES} sales_catalog erp_rows"),
    "query": Command(_run_query),
    "export-table": Command(_export_table),
    "stream-alerts": Command(stream_alerts, "tool_files"),
    "stream-hourly": Command(stream_hourly, "tool_files"),
    "stream-ingest": Command(stream_ingest),
    "stream-invoice-statuses": Command(stream_statuses),
    "stream-payment-checks": Command(stream_checks, "party_info whitelist_files"),
    "stream-registry-results": Command(stream_results),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clerkwork", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    try:
        spark = spark or build_session(f"clerkwork {name}")
        with scratch_scope(spark):
            store = COMMANDS[name].run(spark, options)
    except ValueError as error:
        log.error("%s was refused: %s", name, error)
        return REFUSED
    except Exception:
        log.exception("%s failed", name)
        return FAILED
    for table in store.names():
        print(table, *store.folders(table), sep="\n    ")
        if table in _SUMMARY_TABLES:
            store.read(table).show(truncate=False)
    return SUCCEEDED
