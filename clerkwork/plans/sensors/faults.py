"""Render fault reports and build their ERP payloads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.attributes import FIELD_TERMINATOR, encode_attributes
from clerkwork.functions.text import fill_template, format_plain_decimal
from clerkwork.functions.times import format_erp_local_time
from clerkwork.plans.sensors.devices import BINARY, UP
from clerkwork.plans.sensors.readings import join_devices

# Message templates for fault reports.
DEFAULT_TEMPLATE = "URGENT! Auto ticket. Device={name} Value={value}"
BINARY_DETAIL = "IOT binary state abnormal"
THRESHOLD_DETAIL = "IOT threshold exceeded ({direction} {limit})"


@dataclass(frozen=True)
class ReportSettings:
    """Settings shared by all of a watcher's fault reports."""

    time_zone: str = "Europe/Warsaw"
    reported_by: str = "WORKER1"
    reported_by_id: str = ""
    """Defaults to ``reported_by`` when empty."""
    org_code: str = "ADM"
    source_id: str = ""
    source: str = ""
    pm_type: str = "Separate Action"
    connection_type: str = "EQUIPMENT"
    call_mode: str = "DO"


def fault_reports(
    alerts: DataFrame, rules: DataFrame, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Build a fault report for each alert, with its machine, local time and descriptions."""
    return render_fault_reports(join_devices(alerts, rules), settings)


def render_fault_reports(alerts: DataFrame, settings: ReportSettings) -> DataFrame:
    """Render fault reports for alerts that are already joined to their rules."""
    description = fill_template(
        F.coalesce("template", F.lit(DEFAULT_TEMPLATE)),
        name="device_name",
        value=format_plain_decimal(F.col("reading_value")),
    )
    threshold_detail = fill_template(
        F.lit(THRESHOLD_DETAIL),
        direction=F.when(F.col("alert_type") == UP, "Up").otherwise("Down"),
        limit=format_plain_decimal(F.col("limit_value")),
    )
    detail = F.when(F.col("alert_type") == BINARY, BINARY_DETAIL).otherwise(
        threshold_detail
    )
    return alerts.select(
        "reading_id",
        "device_key",
        "polled_at",
        "object_id",
        "contract",
        "reading_value",
        format_erp_local_time("polled_at", settings.time_zone).alias("reg_date"),
        description.alias("err_descr"),
        detail.alias("err_descr_lo"),
    )


def build_payloads(
    reports: DataFrame, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Build the attribute string used to create each report in the ERP."""
    fields = {
        "REG_DATE": "reg_date",
        "CONTRACT": "contract",
        "REPORTED_BY": F.lit(settings.reported_by),
        "REPORTED_BY_ID": F.lit(settings.reported_by_id or settings.reported_by),
        "ERR_DESCR": "err_descr",
        "ORG_CODE": F.lit(settings.org_code),
        "MCH_CODE": "object_id",
        "MCH_CODE_CONTRACT": "contract",
        "ERR_DESCR_LO": "err_descr_lo",
        "SOURCE_ID": F.lit(settings.source_id),
        "SOURCE": F.lit(settings.source),
    }
    optional_fields = {
        "PM_TYPE": settings.pm_type,
        "CONNECTION_TYPE_DB": settings.connection_type,
    }
    fields |= {name: F.lit(value) for name, value in optional_fields.items() if value}
    attr = F.regexp_replace(
        encode_attributes(fields), f"{FIELD_TERMINATOR}+", FIELD_TERMINATOR
    )
    call_mode = F.lit(settings.call_mode).alias("call_mode")
    return reports.select("reading_id", attr.alias("attr"), call_mode)
