"""Jobs that export and synchronize the configuration of ERP installations."""

from __future__ import annotations

from pyspark.sql import functions as F

from clerkwork.operators.rows import apply_changes
from clerkwork.plans.admin import artifacts, enumerations, roles, tax_lines
from clerkwork.sinks.exports import replacing
from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables


def export_artifacts(
    tables: Tables,
    store: Store,
    language: str = artifacts.MENU_LANGUAGE,
    to: str | None = None,
) -> None:
    """Export each installation's custom artifacts from its most complete source.

    Overwrites the ``origins`` and ``artifacts`` tables and the directory ``to`` (default: the
    store's ``lines`` subdirectory), which holds the same lines as UTF-8 text files partitioned
    by installation.
    """
    erp_df = tables["erp_rows"]
    export_context = replacing(tables.spark, to or f"{store.root}/lines")
    with export_context as output_dir, store.transaction() as transaction:
        transaction.replace("origins", artifacts.origins(erp_df))
        lines_df = artifacts.build_export_lines(
            erp_df, transaction.read("origins"), language
        )
        transaction.replace("artifacts", lines_df)
        # Rebalance so that small installations get a single file while large ones are still split.
        output_df = (
            transaction.read("artifacts").drop("origin").hint("rebalance", "install_id")
        )
        output_df.write.partitionBy("install_id").text(output_dir)


def unify_grants(tables: Tables, store: Store) -> None:
    """Consolidate the role grants of all installations into one table.

    Overwrites ``grants`` and ``unreadable_installations``.
    """
    grant_rows_df = roles.extract_grant_rows(tables["erp_rows"])
    store.publish(
        grants=roles.resolve_grants(grant_rows_df),
        unreadable_installations=roles.unreadable_installations(grant_rows_df),
    )


def copy_roles(
    tables: Tables,
    store: Store,
    apply: bool = False,
    pair: tuple[str, str, str] | None = None,
) -> None:
    """Build the plan for all role copy requests. This is a dry run unless ``apply`` is set.

    If given, ``pair`` (installation, source user, target user) is used instead of the stored requests.
    Overwrites ``plan``, ``rejects`` and, when applying, ``grants`` (existing plus new grants).
    """
    erp_df = tables["erp_rows"]
    requests_df = roles.extract_copy_requests(erp_df)
    if pair is not None:
        erp_df = erp_df.where(F.col("install_id") == pair[0])
        requests_df = roles.validate_requests(
            tables.spark.range(1).select(*map(F.lit, pair))
        )
    with store.transaction() as transaction:
        transaction.replace("rejects", requests_df.where("refusal IS NOT NULL"))
        grants_df = roles.resolve_grants(roles.extract_grant_rows(erp_df))
        transaction.replace("plan", roles.build_copy_plan(grants_df, requests_df))
        if apply:
            transaction.replace(
                "grants", roles.apply_copy_plan(grants_df, transaction.read("plan"))
            )


def resequence_enumerations(
    tables: Tables, store: Store, name: str | None = None
) -> None:
    """Renumber enumeration values alphabetically, optionally only for enumerations matching ``name``.

    Overwrites ``changes``, ``values`` (a renumbered copy) and ``to_publish`` (the enumerations
    whose order changed).
    """
    values_df = enumerations.extract_enum_values(tables["erp_rows"])
    selected_df = values_df if name is None else values_df.where(F.col("lu") == name)
    with store.transaction() as transaction:
        transaction.replace("changes", enumerations.resequence(selected_df))
        changed_df = transaction.read("changes").where("changed")
        updates_df = changed_df.selectExpr("objid", "new_seq_no AS seq_no")
        transaction.replace("values", apply_changes(values_df, updates_df, ["objid"]))
        transaction.replace(
            "to_publish", changed_df.select(*enumerations.ENUMERATION_KEY).distinct()
        )


def copy_tax_line_ids(
    tables: Tables,
    store: Store,
    model_company: str = tax_lines.MODEL_COMPANY,
    declaration: tuple[str, str] | None = None,
) -> None:
    """Copy the model company's tax declaration line ids to all other companies.

    ``declaration`` (type id, config id) limits the job to one declaration. Overwrites ``changes``,
    ``rejects``, ``lines`` (an updated copy) and ``totals``.
    """
    lines_df = selected_df = tax_lines.extract_tax_lines(tables["erp_rows"])
    if declaration is not None:
        type_id, config_id = declaration
        selected_df = lines_df.where(F.col("config_type_id") == type_id)
        selected_df = selected_df.where(F.col("config_id") == config_id)
    with store.transaction() as transaction:
        transaction.replace(
            "changes", tax_lines.match_model_ids(selected_df, model_company)
        )
        changes_df = transaction.read("changes")
        updates_df = changes_df.where("outcome = 'COPY'").selectExpr(
            "objid", "objversion", "new_id AS id"
        )
        totals_df = changes_df.selectExpr(
            "count(*) AS processed", "count_if(outcome = 'COPY') AS copied"
        )
        transaction.replace(
            "lines", apply_changes(lines_df, updates_df, ["objid", "objversion"])
        )
        transaction.replace("rejects", changes_df.where("outcome <> 'COPY'"))
        transaction.replace("totals", totals_df)
