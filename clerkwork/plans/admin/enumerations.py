"""Resequence the values of custom enumerations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.text import integer, null_to_empty
from clerkwork.operators.sequences import OrderedGroups, running_count
from clerkwork.sources.tables import select_erp_table

ENUMERATION_KEY = ["install_id", "lu"]


def extract_enum_values(erp_df: DataFrame) -> DataFrame:
    field_mapping = {"lu": "LU", "client_value": "CLIENT_VALUE", "seq_no": "SEQ_NO"}
    values_df = select_erp_table(erp_df, "custom_field_enum_values", **field_mapping)
    return values_df.withColumn("seq_no", integer("seq_no"))


def resequence(values_df: DataFrame) -> DataFrame:
    """Number each enumeration's values from 1, ordered by ``client_value`` with nulls last."""
    sortable_df = values_df.where("lu IS NOT NULL").withColumns(
        {"unnamed": F.isnull("client_value"), "text": null_to_empty("client_value")}
    )
    groups = OrderedGroups.of(
        sortable_df, ENUMERATION_KEY, ["unnamed", "text", "objid"]
    )
    return groups.scan(place=running_count()).rows.selectExpr(
        "objid",
        *ENUMERATION_KEY,
        "client_value",
        "seq_no AS old_seq_no",
        "int(place) AS new_seq_no",
        "seq_no IS DISTINCT FROM place AS changed",
    )
