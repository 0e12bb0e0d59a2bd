"""Build a catalog of the custom artifacts in each installation.

Artifact kinds are defined declaratively. Regardless of how many there are, the export is scanned
once for the artifacts and once for the rows they reference, followed by a single join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.attributes import attribute, attribute_value_sql
from clerkwork.functions.text import null_to_empty
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.rows import with_columns_once, union_all
from clerkwork.sources.tables import select_erp_table

ARTIFACT_COLUMNS = (
    "application_object",
    "type_db",
    "title",
    "object_name",
    "approved",
    "published",
    "info",
    "po_id",
)
# Export columns in output order, mapped to their field names in the custom_objects_all view.
LINE_FIELDS = {
    "object_name": "NAME",
    "info": "INFO",
    "application_object": "APPLICATION_OBJECT",
    "type_db": "TYPE",
    "title": "TITLE",
    "approved": "APPROVED",
    "published": "PUBLISHED",
    "po_id": "PO_ID",
}
MENU_LANGUAGE = "en"


@dataclass(frozen=True)
class RowSource:
    """An ERP table with a column-to-field mapping (``columns``) and equality filters (``having``)."""

    source_table: str
    columns: Mapping[str, str] = field(default_factory=dict)
    having: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ArtifactKind:
    """An artifact definition: ``rows``, optionally inner-joined to ``partner`` on the ``link`` fields."""

    type_db: str
    rows: RowSource
    partner: RowSource | None = None
    link: tuple[str, ...] = ()
    always_live: bool = False
    applies: str = "true"
    """A SQL predicate on the source rows. Each row is assigned to the first kind that matches."""


def _menu_kind(language: str, **extra_columns: str) -> ArtifactKind:
    menus = RowSource(
        "custom_menu",
        {"application_object": "WINDOW", "object_name": "MENU_ID", **extra_columns},
    )
    titles = RowSource(
        "custom_menu_text", {"title": "TITLE"}, {"LANGUAGE_CODE": language}
    )
    return ArtifactKind("CUSTOM_MENU", menus, titles, ("MENU_ID",), always_live=True)


def _event_and_report_kinds() -> list[ArtifactKind]:
    def build_event_source(
        source_table: str, enabled_field: str, **extra_columns: str
    ) -> RowSource:
        base_columns = {
            "application_object": "EVENT_LU_NAME",
            "object_name": "EVENT_ID",
        }
        return RowSource(
            source_table,
            {
                **base_columns,
                "approved": enabled_field,
                "published": enabled_field,
                **extra_columns,
            },
        )

    custom_events = RowSource("fnd_event", having={"EVENT_TYPE_DB": "CUSTOM"})
    events = build_event_source("fnd_event", "EVENT_ENABLE", info="EVENT_DESCRIPTION")
    actions = build_event_source(
        "fnd_event_action",
        "ACTION_ENABLE",
        title="FND_EVENT_ACTION_TYPE",
        info="DESCRIPTION",
    )
    report_columns = {
        "application_object": "CATEGORY_DESCRIPTION",
        "title": "DESCRIPTION",
        "object_name": "QUICK_REPORT_ID",
        "info": "COMMENTS",
        "po_id": "PO_ID",
    }
    return [
        ArtifactKind("CUSTOM_EVENT", replace(events, having=custom_events.having)),
        ArtifactKind(
            "CUSTOM_EVENT_ACTION", actions, custom_events, ("EVENT_ID", "EVENT_LU_NAME")
        ),
        ArtifactKind(
            "QUICK_REPORT", RowSource("quick_report", report_columns), always_live=True
        ),
    ]


def _unit_and_attribute_kinds() -> list[ArtifactKind]:
    unit_columns = {
        "application_object": "LU",
        "approved": "USED_DB",
        "published": "PUBLISHED_DB",
    }
    attribute_columns = {
        **unit_columns,
        "title": "PROMPT",
        "object_name": "ATTRIBUTE_NAME",
        "info": "NOTE",
    }

    def build_attribute_kind(
        type_db: str, unit_type: str, parent_source: RowSource
    ) -> ArtifactKind:
        source = RowSource(
            "custom_field_attributes", attribute_columns, {"LU_TYPE": unit_type}
        )
        return ArtifactKind(type_db, source, parent_source, ("LU", "LU_TYPE"))

    page_columns = {"po_id": "PO_ID"}
    return [
        ArtifactKind(
            "CUSTOM_LU",
            RowSource("custom_lus", {**unit_columns, "object_name": "PACKAGE_NAME"}),
        ),
        ArtifactKind(
            "CUSTOM_ENUMERATION",
            RowSource("custom_enumerations", {**unit_columns, "object_name": "LU"}),
        ),
        build_attribute_kind(
            "CUSTOM_FIELD", "CUSTOM_FIELD", RowSource("custom_fields_tab", page_columns)
        ),
        build_attribute_kind(
            "INFORMATION_CARD",
            "INFO_CARD",
            RowSource("custom_info_cards_tab", page_columns),
        ),
        build_attribute_kind(
            "CUSTOM_LU_ATTRIBUTE", "CUSTOM_LU", RowSource("custom_lus")
        ),
    ]


def build_minimal_catalog(
    erp_df: DataFrame, language: str = MENU_LANGUAGE
) -> DataFrame:
    """Catalog menus, events, event actions and quick reports, whose tables exist in every installation."""
    return _build_catalog(erp_df, [_menu_kind(language), *_event_and_report_kinds()])


def build_full_catalog(erp_df: DataFrame, language: str = MENU_LANGUAGE) -> DataFrame:
    """Build the minimal catalog plus custom fields, logical units, enumerations and information cards."""
    menu_kind = _menu_kind(language, po_id="PO_ID")
    return _build_catalog(
        erp_df, [menu_kind, *_event_and_report_kinds(), *_unit_and_attribute_kinds()]
    )


def _build_catalog(
    erp_df: DataFrame, kinds: Sequence[ArtifactKind], *passthrough_cols: str
) -> DataFrame:
    artifacts_df = _read(
        erp_df, [(kind, kind.rows) for kind in kinds], "own", *passthrough_cols
    )
    lookup_df = _read(
        erp_df, [(kind, kind.partner) for kind in kinds if kind.partner], "partner"
    )
    merged_exprs = (
        f"coalesce(own.{name}, partner.{name}) AS {name}" for name in ARTIFACT_COLUMNS
    )
    is_standalone = F.col("own.type_db").isin(
        [kind.type_db for kind in kinds if not kind.partner]
    )
    return (
        lookup_join(
            artifacts_df, lookup_df, ["install_id", "link"], "left", spread_by=["own"]
        )
        .where(is_standalone | F.isnotnull("partner"))
        .selectExpr("install_id", *passthrough_cols, *merged_exprs)
        .distinct()
    )


def _read(
    erp_df: DataFrame,
    sources: Sequence[tuple[ArtifactKind, RowSource]],
    struct_col: str,
    *passthrough_cols: str,
) -> DataFrame:
    """Return the distinct rows of ``sources`` as (install_id, link, struct of catalog columns)."""
    source_df = erp_df.where(
        F.col("source_table").isin([source.source_table for _, source in sources])
    )
    field_mapping = F.coalesce(
        *(_field_mapping(kind, source) for kind, source in sources)
    )
    mapped_df = with_columns_once(source_df, layout=field_mapping).where(
        "layout IS NOT NULL"
    )

    column_exprs = {
        column: attribute_value_sql(f"layout.fields.{column}")
        for column in ARTIFACT_COLUMNS
    }
    column_exprs["type_db"] = "layout.type_db"
    for flag in ("approved", "published"):
        column_exprs[flag] = f"if(layout.always_live, 'TRUE', {column_exprs[flag]})"
    artifact_struct = F.struct(
        *(F.expr(f"{sql} AS {column}") for column, sql in column_exprs.items())
    )
    # Key standalone kinds by content hash to avoid skew from all their rows sharing one join key.
    join_key_sql = f"""array(layout.type_db) || if(
        size(layout.link) = 0, array(md5(attr)), transform(layout.link, n -> {attribute_value_sql("n")}))"""
    parsed_df = with_columns_once(
        mapped_df, link=F.expr(join_key_sql), **{struct_col: artifact_struct}
    )
    joinable_df = parsed_df.where("size(array_compact(link)) = size(link)")
    return joinable_df.select(
        "install_id", "link", struct_col, *passthrough_cols
    ).distinct()


def _field_mapping(kind: ArtifactKind, source: RowSource) -> Column:
    """Return a constant struct naming the fields to read for rows matching ``source``, else null."""
    condition = (F.col("source_table") == source.source_table) & F.expr(kind.applies)
    for name, value in source.having.items():
        condition &= attribute(name) == value
    fields_sql = ", ".join(
        f"nullif('{source.columns.get(c, '')}', '') AS {c}" for c in ARTIFACT_COLUMNS
    )
    mapping_sql = f"""struct('{kind.type_db}' AS type_db, {kind.always_live} AS always_live,
        CAST(array({", ".join(map(repr, kind.link))}) AS array<string>) AS link,
        struct({fields_sql}) AS fields)"""
    return F.when(condition, F.expr(mapping_sql))


def origins(erp_df: DataFrame) -> DataFrame:
    """Return the most complete source available for each installation: VIEW, FULL or MINIMAL."""
    origin = (
        F.when(F.bool_or(F.col("source_table") == "custom_objects_all"), "VIEW")
        .when(F.bool_or(F.col("source_table") == "custom_fields_tab"), "FULL")
        .otherwise("MINIMAL")
    )
    return erp_df.groupBy("install_id").agg(origin.alias("origin"))


def build_export_lines(
    erp_df: DataFrame, origins_df: DataFrame, language: str = MENU_LANGUAGE
) -> DataFrame:
    """Format each installation's artifacts as semicolon-separated lines, using its source in ``origins_df``."""
    non_view_origins_df = origins_df.where("origin <> 'VIEW'")
    source_df = lookup_join(
        erp_df, non_view_origins_df, ["install_id"], spread_by=["objid"]
    )
    full_only_kinds = [
        replace(kind, applies="origin = 'FULL'") for kind in _unit_and_attribute_kinds()
    ]
    kinds = [
        replace(_menu_kind(language), applies="origin = 'MINIMAL'"),
        _menu_kind(language, po_id="PO_ID"),
        *_event_and_report_kinds(),
        *full_only_kinds,
    ]
    view_artifacts_df = _read_view_artifacts(erp_df).withColumn("origin", F.lit("VIEW"))
    artifact_dfs = [view_artifacts_df, _build_catalog(source_df, kinds, "origin")]
    sanitized_info = F.translate("info", "\n;\r\t", " ,")
    line = F.concat_ws(";", *map(null_to_empty, [*LINE_FIELDS, "package"]))
    artifacts_df = union_all(artifact_dfs).withColumn("info", sanitized_info)
    return artifacts_df.select("install_id", "origin", line.alias("line_text"))


def _read_view_artifacts(erp_df: DataFrame) -> DataFrame:
    packages_df = (
        select_erp_table(
            erp_df, "package_item", objkey="OBJKEY", package="PACKAGE_NAME"
        )
        .groupBy("install_id", "objkey")
        .agg(F.min("package").alias("package"))
    )
    objects_df = select_erp_table(
        erp_df, "custom_objects_all", objkey="OBJKEY", **LINE_FIELDS
    )
    return lookup_join(
        objects_df, packages_df, ["install_id", "objkey"], "left", spread_by=["objid"]
    )
