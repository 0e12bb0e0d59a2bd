"""Catalog queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clerkwork.plans.catalog import cleaning, jobs
from clerkwork.plans.runs import run_in_new_store
from clerkwork.sources.tables import Tables


def catalog_desc_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change set that cleans descriptions with extra or invisible whitespace."""
    return run_in_new_store(jobs.fix_descriptions, spark, data_dir, apply=True).read(
        "changes"
    )


def catalog_desc_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dirty descriptions with each invisible character replaced by a visible marker."""
    return cleaning.mark_invisible_chars(Tables(spark, data_dir)["sales_catalog"])


def catalog_dirt_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count descriptions per site and type of invisible character."""
    return cleaning.profile_description_issues(Tables(spark, data_dir)["sales_catalog"])


def catalog_desc_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles within a site whose descriptions become duplicates after cleaning."""
    return cleaning.find_description_collisions(
        Tables(spark, data_dir)["sales_catalog"]
    )
