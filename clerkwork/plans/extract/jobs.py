"""Job that builds the input tables from raw ERP tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from clerkwork.operators.rows import union_all
from clerkwork.operators.scratch import materialize_all
from clerkwork.sinks.store import Store
from clerkwork.sources import erp
from clerkwork.sources.tables import Tables


def build_source_tables(
    tables: Tables,
    store: Store,
    setup_tables: Sequence[str] = ("src_setup",),
    master_tables: Sequence[str] | None = None,
) -> None:
    """Build parties, invoices and setup rows from the src_ tables, ignoring duplicate rows.

    Each setup table has install_id, source_table, row_id and objversion, plus arbitrary fields.
    ``master_tables`` names a customer and a supplier master table, keyed by customer_id and
    supplier_id, to use instead of src_parties.

    Overwrites ``party_info``, ``supplier_invoices`` and ``erp_rows``, as well as ``orphans``
    (detail rows with no parent party or invoice) and ``unencodable`` (setup rows that contain an
    attribute string delimiter).
    """
    if master_tables is None:
        tables.check("src_parties")
        masters = tables["src_parties"]
    else:
        masters = erp.union_party_masters(*map(tables.undeclared, master_tables))
    details, masters = materialize_all(
        tables["src_details"].distinct(), masters.distinct()
    )
    invoices = tables["src_invoices"]
    invoicing, contacts, headers, auth_steps = (
        details.where(F.col("detail_kind") == kind).withColumnRenamed(
            "owner_id", parent_key
        )
        for kind, parent_key in erp.DETAIL_PARENT_KEYS.items()
    )
    setup = union_all(
        map(erp.encoded_setup, map(tables.undeclared, setup_tables))
    ).distinct()
    store.publish(
        party_info=erp.build_party_info(masters, invoicing, contacts),
        supplier_invoices=erp.build_supplier_invoices(invoices, headers, auth_steps),
        erp_rows=setup.where("encodable").drop("encodable"),
        unencodable=setup.where("NOT encodable").drop("encodable"),
        orphans=erp.orphans(details, masters, invoices),
    )
