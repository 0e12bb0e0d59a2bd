"""Jobs that draft purchase order emails. Neither job sends them."""

from __future__ import annotations

from clerkwork.plans.orders.drafts import (
    MailSettings,
    build_drafts,
    get_mailable_orders,
    passed_over,
)
from clerkwork.plans.orders.messages import messages
from clerkwork.sinks.exports import (
    adding_to,
    replacing,
    move_to_history,
    write_text_files,
)
from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables, filter_by_keys

_FILE_KEY = ["order_no", "eml_name"]


def draft_order_mails(
    tables: Tables,
    store: Store,
    mail: MailSettings = MailSettings(),
    order_no: str | None = None,
) -> None:
    """Draft an email with the order PDF attached for each mailable order, or for a single order.

    Overwrites ``outbox`` (one draft per order, with its attachment) and ``passed_over`` (skipped
    orders).
    """
    orders = filter_by_keys(tables["purchase_orders"], order_no=order_no)
    if order_no is not None and orders.isEmpty():
        raise ValueError(f"there is no order {order_no!r}")
    mailable_orders = get_mailable_orders(
        orders, tables["party_info"], tables["erp_rows"], mail
    )
    with store.transaction() as transaction:
        transaction.replace("outbox", build_drafts(mailable_orders, mail))
        drafts = transaction.read("outbox")
        transaction.replace("passed_over", passed_over(orders, drafts, mail))


def write_order_mails(
    tables: Tables,
    store: Store,
    mail: MailSettings = MailSettings(),
    order_no: str | None = None,
    to: str | None = None,
) -> None:
    """Write the drafts as unsent .eml files to ``to``, by default the ``mail`` subdirectory.

    A full run overwrites the directory. A single-order run replaces only that order's file, even
    if its name has changed; ``files`` tracks the assigned file names. In addition to the draft
    tables, overwrites ``messages`` and ``unwritten`` (drafts whose PDF cannot be decoded or whose
    name is not a plain file name).
    """
    open_export = replacing if order_no is None else adding_to
    with open_export(tables.spark, to or f"{store.root}/mail") as export_dir:
        draft_order_mails(tables, store, mail, order_no)
        with store.transaction() as transaction:
            transaction.replace("messages", messages(store.read("outbox")))
            messages_df = transaction.read("messages")
            invalid_df = messages_df.where("problem IS NOT NULL")
            transaction.replace(
                "unwritten", invalid_df.select("order_no", "eml_name", "problem")
            )
            valid_df = messages_df.where("problem IS NULL")
            transaction.upsert("files", valid_df.select(*_FILE_KEY), _FILE_KEY)
        write_text_files(valid_df.select("eml_name", "eml_text"), export_dir)
        if order_no is not None:
            stale_files = filter_by_keys(store.read("files"), order_no=order_no).join(
                valid_df, _FILE_KEY, "anti"
            )
            move_to_history(
                tables.spark,
                export_dir,
                [row.eml_name for row in stale_files.collect()],
            )
