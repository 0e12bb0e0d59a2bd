"""Align tax declaration line ids with those of a model company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.attributes import encode_attributes
from clerkwork.functions.text import integer
from clerkwork.operators.joins import lookup_join
from clerkwork.sources.tables import select_erp_table

MODEL_COMPANY = "COMP"

_POSITION_KEY = ["install_id", "config_type_id", "config_id", "seq_no"]


def extract_tax_lines(erp_df: DataFrame) -> DataFrame:
    columns = ("config_type_id", "config_id", "company_id", "seq_no", "id")
    lines_df = select_erp_table(
        erp_df, "tax_config_det", **{name: name.upper() for name in columns}
    )
    return lines_df.withColumn("seq_no", integer("seq_no", "bigint"))


def match_model_ids(
    lines_df: DataFrame, model_company: str = MODEL_COMPANY
) -> DataFrame:
    """Look up the model company's id for other companies' lines, requiring a unique match on position."""
    is_model = F.col("company_id") == model_company
    model_ids_df = (
        lines_df.where(is_model)
        .groupBy(*_POSITION_KEY)
        .agg(F.count("*").alias("matches"), F.max("id").alias("model_id"))
    )
    is_unique = F.col("matches") == 1
    outcome = (
        F.when(is_unique, "COPY")
        .when(F.isnull("matches"), "NO_MATCH")
        .otherwise("AMBIGUOUS")
    )
    return lookup_join(
        lines_df.where(~is_model),
        model_ids_df,
        _POSITION_KEY,
        "left",
        spread_by=["objid"],
    ).select(
        "objid",
        "objversion",
        "install_id",
        "company_id",
        F.col("id").alias("old_id"),
        F.when(is_unique, F.col("model_id")).alias("new_id"),
        outcome.alias("outcome"),
        F.when(is_unique, encode_attributes({"ID": "model_id"})).alias("attr"),
    )
