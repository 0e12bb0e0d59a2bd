"""Recipients and email drafts for purchase orders."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.mail import (
    extract_addresses,
    distinct_ignoring_case,
    concat_contact_values,
)
from clerkwork.functions.text import fill_template
from clerkwork.operators.joins import lookup_join
from clerkwork.plans.orders.prints import with_prints
from clerkwork.sources.tables import select_suppliers

ORDER_CONTACT = "PO_MAIL"
DEFAULT_LANGUAGE = "en"


@dataclass(frozen=True)
class MailTemplate:
    """Email template for one language; ``{orderNo}`` is the order number placeholder."""

    subject: str
    file_name: str
    body: str


TEMPLATES = {
    "en": MailTemplate(
        "Purchase Order {orderNo}",
        "Purchase_Order_{orderNo}.pdf",
        "<html><body><p>Dear supplier,</p><p>our purchase order {orderNo} is attached."
        " Please quote {orderNo} on your confirmation and invoice.</p></body></html>",
    ),
    "pl": MailTemplate(
        "Zamówienie zakupu {orderNo}",
        "Zamowienie_zakupu_nr_{orderNo}.pdf",
        "<html><body><p>Szanowni Państwo,</p><p>przesyłamy zamówienie zakupu {orderNo}."
        " Prosimy o podanie numeru {orderNo} na potwierdzeniu i fakturze.</p></body></html>",
    ),
}


@dataclass(frozen=True)
class MailSettings:
    allowed_states: tuple[str, ...] = ("Confirmed", "Released")
    contact_name: str = ORDER_CONTACT
    default_recipient: str = "missing.address@example.com"
    templates: Mapping[str, MailTemplate] = field(default_factory=TEMPLATES.copy)

    def __post_init__(self) -> None:
        if DEFAULT_LANGUAGE not in self.templates:
            raise ValueError(
                f"there must be a template for the language '{DEFAULT_LANGUAGE}'"
            )


def with_recipients(parties: DataFrame, contact_name: str = ORDER_CONTACT) -> DataFrame:
    """Add the contacts named ``contact_name`` as a ``mail_to`` string and ``recipients`` array."""
    contacts = parties.withColumn(
        "mail_to", concat_contact_values("comm_methods", contact_name)
    )
    return contacts.withColumn(
        "recipients", distinct_ignoring_case(extract_addresses("mail_to"))
    )


def build_mailing_lists(
    parties: DataFrame, contact_name: str = ORDER_CONTACT
) -> DataFrame:
    suppliers = with_recipients(select_suppliers(parties), contact_name)
    return suppliers.select("supplier_id", "mail_to", "recipients")


def get_mailable_orders(
    orders: DataFrame, parties: DataFrame, erp_rows: DataFrame, settings: MailSettings
) -> DataFrame:
    """Return orders in an allowed state, enriched with vendor ``recipients`` and print data."""
    vendors = build_mailing_lists(parties, settings.contact_name)
    vendors = vendors.selectExpr("supplier_id AS vendor_no", "recipients")
    allowed_orders = orders.where(F.col("objstate").isin(*settings.allowed_states))
    enriched_orders = lookup_join(
        allowed_orders, vendors, ["vendor_no"], "left", spread_by=["order_no"]
    )
    return with_prints(enriched_orders, erp_rows)


def build_drafts(mailable_orders: DataFrame, settings: MailSettings) -> DataFrame:
    """Build one draft per mailable order that has a PDF."""

    def resolve_language(code: Column) -> Column:
        return F.when(code.isin(*settings.templates), code).otherwise(DEFAULT_LANGUAGE)

    def render_template(field_name: str, code: Column) -> Column:
        texts = F.lit(
            [getattr(template, field_name) for template in settings.templates.values()]
        )
        by_language = F.map_from_arrays(F.lit(list(settings.templates)), texts)
        return fill_template(by_language[code], orderNo="order_no")

    mail_language = resolve_language(F.lower("language_code"))
    # Unlike the email, the print run matches language codes case-sensitively.
    print_language = resolve_language(F.col("language_code"))
    recipients = F.when(F.array_size("recipients") > 0, F.col("recipients"))
    return mailable_orders.where("pdf_base64 IS NOT NULL").select(
        "order_no",
        "vendor_no",
        recipients.otherwise(F.lit([settings.default_recipient])).alias("recipients"),
        mail_language.alias("mail_language"),
        render_template("subject", mail_language).alias("subject"),
        render_template("file_name", print_language).alias("file_name"),
        render_template("body", mail_language).alias("mail_body"),
        "pdf_base64",
    )


def passed_over(
    orders: DataFrame, drafts: DataFrame, settings: MailSettings
) -> DataFrame:
    """Return the orders that have no draft, with the reason each was skipped."""
    is_allowed = F.col("objstate").isin(*settings.allowed_states)
    reason = F.when(is_allowed, "NO_PDF").otherwise("STATE_NOT_ALLOWED")
    skipped_orders = orders.join(drafts, "order_no", "anti")
    return skipped_orders.select("order_no", "objstate", reason.alias("reason"))
