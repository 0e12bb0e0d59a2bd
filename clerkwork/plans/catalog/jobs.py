"""Job that cleans catalog descriptions."""

from __future__ import annotations

from clerkwork.operators.rows import apply_changes
from clerkwork.plans.catalog import cleaning
from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables


def fix_descriptions(tables: Tables, store: Store, apply: bool = False) -> None:
    """Build the change set that cleans catalog descriptions; a dry run by default.

    Overwrites ``changes``. If ``apply`` is set, also overwrites ``sales_catalog`` with a cleaned
    copy.
    """
    catalog = tables["sales_catalog"]
    with store.transaction() as transaction:
        transaction.replace("changes", cleaning.build_description_fixes(catalog))
        if apply:
            key_columns = ["objid", "objversion"]
            changes = transaction.read("changes")
            changes = changes.selectExpr(
                *key_columns, "catalog_desc_clean AS catalog_desc"
            )
            transaction.replace(
                "sales_catalog", apply_changes(catalog, changes, key_columns)
            )
