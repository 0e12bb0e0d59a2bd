"""Master data queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clerkwork.plans.parties import customs, duplicates
from clerkwork.sources.tables import Tables


def party_shared_tax_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tax numbers shared by more than one customer or supplier."""
    return duplicates.find_shared_tax_numbers(Tables(spark, data_dir)["party_info"])


def party_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's cluster of records connected by tax numbers and email addresses."""
    return duplicates.cluster_parties(Tables(spark, data_dir)["party_info"])


def party_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of parties in the same country with identical or similar names."""
    return duplicates.find_name_matches(Tables(spark, data_dir)["party_info"])


def eori_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation link for each customer's EORI number."""
    return customs.build_validation_links(Tables(spark, data_dir)["party_info"])
