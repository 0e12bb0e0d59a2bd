"""Administration queries that run against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clerkwork.plans.admin import artifacts, jobs, roles
from clerkwork.plans.runs import run_in_new_store
from clerkwork.sources.tables import Tables


def artifact_minimal_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each installation's custom menus, events, event actions and quick reports."""
    return artifacts.build_minimal_catalog(Tables(spark, data_dir)["erp_rows"])


def artifact_full_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each installation's custom artifacts of all nine kinds."""
    return artifacts.build_full_catalog(Tables(spark, data_dir)["erp_rows"])


def artifact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each installation's export lines along with their source."""
    return run_in_new_store(jobs.export_artifacts, spark, data_dir).read("artifacts")


def role_grants_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all role grants, with installation-specific field names normalized to a common schema."""
    return run_in_new_store(jobs.unify_grants, spark, data_dir).read("grants")


def role_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roles to grant and those the target user already has, per copy request."""
    return run_in_new_store(jobs.copy_roles, spark, data_dir, apply=True).read("plan")


def role_copy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roles each user gains transitively through copy requests."""
    erp_df = Tables(spark, data_dir)["erp_rows"]
    return roles.compute_role_closure(
        roles.resolve_grants(roles.extract_grant_rows(erp_df)),
        roles.extract_copy_requests(erp_df),
    )


def role_set_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of users with identical roles, each with a representative user to copy from."""
    return roles.count_role_sets(
        roles.resolve_grants(
            roles.extract_grant_rows(Tables(spark, data_dir)["erp_rows"])
        )
    )


def enum_resequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new (alphabetical) sequence number of each enumeration value."""
    return run_in_new_store(jobs.resequence_enumerations, spark, data_dir).read(
        "changes"
    )


def tax_config_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model company's id for each tax declaration line, or the rejection reason."""
    return run_in_new_store(jobs.copy_tax_line_ids, spark, data_dir).read("changes")
