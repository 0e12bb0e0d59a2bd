"""Normalize role grants and process requests to copy roles between users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.attributes import attribute
from clerkwork.operators.joins import lookup_join, many_to_many_join
from clerkwork.operators.propagation import propagate_labels
from clerkwork.operators.rows import with_columns_once
from clerkwork.operators.scratch import materialize
from clerkwork.sources.tables import select_erp_table

# Installation-specific names for a grant's user and role fields, in priority order.
USER_FIELDS = ("USER_NAME", "IDENTITY", "USER_ID", "USERNAME")
ROLE_FIELDS = ("ROLE", "PERMISSION_SET", "ROLE_NAME", "PERM_SET")

GRANT = ["install_id", "user_name", "role_name"]


def extract_grant_rows(erp_df: DataFrame) -> DataFrame:
    """Return distinct grant rows with the rank and value of their first non-null user and role fields."""

    def coalesce_fields(prefix: str, field_names: tuple[str, ...]) -> Column:
        def with_rank(rank: int, value: Column) -> Column:
            ranked_value = F.struct(
                F.lit(rank).alias(f"{prefix}_rank"), value.alias(f"{prefix}_name")
            )
            return F.when(value.isNotNull(), ranked_value)

        return F.coalesce(
            *(
                with_rank(rank, attribute(name))
                for rank, name in enumerate(field_names, 1)
            )
        )

    grant_rows_df = with_columns_once(
        erp_df.where("source_table = 'user_role'"),
        user=coalesce_fields("user", USER_FIELDS),
        role=coalesce_fields("role", ROLE_FIELDS),
    )
    return materialize(
        grant_rows_df.select("install_id", "user.*", "role.*").distinct()
    )


def _select_field_ranks(grant_rows_df: DataFrame) -> DataFrame:
    min_ranks = (
        F.min(rank_col).alias(rank_col) for rank_col in ("user_rank", "role_rank")
    )
    return grant_rows_df.groupBy("install_id").agg(*min_ranks)


def _field_name_columns() -> list[Column]:
    return [
        F.elt("user_rank", *map(F.lit, USER_FIELDS)).alias("user_field"),
        F.elt("role_rank", *map(F.lit, ROLE_FIELDS)).alias("role_field"),
    ]


def resolve_grants(grant_rows_df: DataFrame) -> DataFrame:
    """Resolve grants using each installation's highest-priority user and role fields.

    Expects the output of ``extract_grant_rows``. No row populates a higher-priority field than
    the one selected for its installation, so a row has the selected field if and only if that is
    its first non-null field.
    """
    field_ranks_df = _select_field_ranks(grant_rows_df)
    grants_df = lookup_join(
        grant_rows_df, field_ranks_df, field_ranks_df.columns, "semi", spread_by=GRANT
    )
    return grants_df.select(*GRANT, *_field_name_columns())


def unreadable_installations(grant_rows_df: DataFrame) -> DataFrame:
    """Return installations whose grant rows lack a user or role field, with the field names tried."""
    missing_fields_df = _select_field_ranks(grant_rows_df).where(
        "user_rank IS NULL OR role_rank IS NULL"
    )
    return missing_fields_df.select(
        "install_id",
        *_field_name_columns(),
        F.lit(list(USER_FIELDS)).alias("user_fields_tried"),
        F.lit(list(ROLE_FIELDS)).alias("role_fields_tried"),
    )


def extract_copy_requests(erp_df: DataFrame) -> DataFrame:
    requests_df = select_erp_table(
        erp_df, "role_copy_request", src_user="SRC_USER", dst_user="DST_USER"
    )
    return validate_requests(
        requests_df.select("install_id", "src_user", "dst_user").distinct()
    )


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Validate (installation, source user, target user) rows, adding a ``refusal`` that is null if valid."""
    reject_reason = F.when(
        F.expr("src_user IS NULL OR dst_user IS NULL"), "MISSING_USER"
    ).when(F.upper("src_user") == F.upper("dst_user"), "SAME_USER")
    return requests_df.toDF("install_id", "src_user", "dst_user").withColumn(
        "refusal", reject_reason
    )


def build_copy_plan(grants_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return one row per valid request and source role: GRANT, or SKIP if the target already has it."""
    grants_df = grants_df.select(*GRANT)
    source_roles_df = many_to_many_join(
        requests_df.where("refusal IS NULL").drop("refusal"),
        grants_df.withColumnRenamed("user_name", "src_user"),
        ["install_id", "src_user"],
    )
    target_roles_df = grants_df.withColumnRenamed("user_name", "dst_user").withColumn(
        "outcome", F.lit("SKIP")
    )
    return (
        source_roles_df.join(
            target_roles_df, ["install_id", "dst_user", "role_name"], "left"
        )
        .fillna({"outcome": "GRANT"})
        .select("install_id", "src_user", "dst_user", "role_name", "outcome")
    )


def apply_copy_plan(grants_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return the deduplicated union of existing and planned grants."""
    new_grants_df = plan_df.where("outcome = 'GRANT'").withColumnRenamed(
        "dst_user", "user_name"
    )
    return grants_df.select(*GRANT).union(new_grants_df.select(*GRANT)).distinct()


def compute_role_closure(grants_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the roles gained through the transitive closure of the requests, with their hop counts."""

    def user_node(user_col: str) -> Column:
        return F.struct("install_id", F.col(user_col).alias("user_name"))

    labels_df = grants_df.select(
        user_node("user_name").alias("node"), F.col("role_name").alias("label")
    )
    edges_df = requests_df.where("refusal IS NULL").select(
        user_node("src_user").alias("source"), user_node("dst_user").alias("target")
    )
    return propagate_labels(labels_df, edges_df).selectExpr(
        "node.*", "label AS role_name", "hops"
    )


def count_role_sets(grants_df: DataFrame) -> DataFrame:
    """Count the users with each distinct set of roles, per installation."""
    return (
        grants_df.groupBy("install_id", "user_name")
        .agg(F.sort_array(F.collect_list("role_name")).alias("role_names"))
        .groupBy("install_id", "role_names")
        .agg(F.min("user_name").alias("model_user"), F.count("*").alias("user_count"))
        .select("install_id", "model_user", "role_names", "user_count")
    )
