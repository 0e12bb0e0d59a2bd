"""Detect, profile and clean dirty catalog descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.functions import descriptions
from clerkwork.functions.attributes import encode_attributes
from clerkwork.operators.rows import with_columns_once


def _filter_dirty(catalog_df: DataFrame) -> DataFrame:
    return catalog_df.where(descriptions.needs_cleaning(F.col("catalog_desc")))


def build_description_fixes(catalog_df: DataFrame) -> DataFrame:
    """Build the change set that updates each dirty description to its cleaned text."""
    return (
        _filter_dirty(catalog_df)
        .select("objid", "objversion", "contract", "catalog_no", "catalog_desc")
        .withColumn("catalog_desc_clean", descriptions.cleaned(F.col("catalog_desc")))
        .withColumn("attr", encode_attributes({"CATALOG_DESC": "catalog_desc_clean"}))
    )


def mark_invisible_chars(catalog_df: DataFrame) -> DataFrame:
    """Return dirty descriptions with control characters and whitespace marked in separate columns."""
    description = F.col("catalog_desc")
    return _filter_dirty(catalog_df).select(
        "objid",
        descriptions.mark_control_chars(description).alias("ctrl_marked"),
        descriptions.mark_whitespace(description).alias("marked"),
    )


def profile_description_issues(catalog_df: DataFrame) -> DataFrame:
    """Count the descriptions with each type of data quality issue, per site."""
    description = F.col("catalog_desc")
    issue_checks = {
        "missing": description.isNull(),
        "edge_space": descriptions.has_edge_whitespace(description),
        "control": descriptions.contains_any(description, descriptions.CONTROL_CHARS),
        "no_break": descriptions.contains_any(
            description, descriptions.NO_BREAK_SPACES
        ),
        "zero_width": descriptions.contains_any(description, descriptions.ZERO_WIDTH),
        "dirty": descriptions.needs_cleaning(description),
        "stays_dirty": descriptions.contains_any(description, descriptions.PAGE_BREAKS),
    }
    issue_counts = (
        F.count_if(condition).alias(issue) for issue, condition in issue_checks.items()
    )
    return catalog_df.groupBy("contract").agg(
        F.count("*").alias("part_count"), *issue_counts
    )


def find_description_collisions(catalog_df: DataFrame) -> DataFrame:
    """Find distinct descriptions within a site that become identical after cleaning."""
    description = F.col("catalog_desc")
    final_description = F.when(
        descriptions.needs_cleaning(description), descriptions.cleaned(description)
    ).otherwise(description)
    return (
        with_columns_once(catalog_df, final_desc=final_description)
        .where("final_desc <> ''")
        .groupBy("contract", "final_desc")
        .agg(
            F.count("*").alias("part_count"),
            F.count_distinct(description).alias("spellings"),
            F.min("catalog_no").alias("first_catalog_no"),
            F.max("catalog_no").alias("last_catalog_no"),
        )
        .where("spellings > 1")
    )
