"""Build input tables from ERP source tables read over JDBC or from a catalog.

Example::

    erp = partial(spark.read.jdbc, url, properties=login)
    parties = build_party_info(union_party_masters(erp("customer_info"), erp("supplier_info")))
    report_tax_numbers(Tables(spark, party_info=parties), store)
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clerkwork.functions.attributes import FIELD_TERMINATOR, NAME_TERMINATOR
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.rows import union_all
from clerkwork.sources.schemas import SCHEMAS

# Maps each detail kind in src_details to the parent key that its owner_id references.
DETAIL_PARENT_KEYS = {
    "INVOICING": "identity",
    "CONTACT": "identity",
    "HEAD": "invoice_id",
    "STEP": "invoice_id",
}

_PARTY_KEY_RENAMES = {"party_type_db": "party_type", "identity": "party_id"}
_INVOICE_KEY = ["company", "invoice_id"]


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast to an input table's declared schema, filling missing columns with null."""
    existing_columns = {name.lower() for name in df.columns}
    return df.select(
        *(
            (F.col(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(SCHEMAS[table_name])
        )
    )


def _rename_party_keys(df: DataFrame) -> DataFrame:
    """Rename the ERP's party key columns to ``party_type`` and ``party_id``.

    The ERP's own ``party_type`` is a translated label; the code is in ``party_type_db``.
    """
    renamed_df = df.drop("party_type").withColumnsRenamed(_PARTY_KEY_RENAMES)
    return renamed_df.withColumn("party_id", F.col("party_id").cast("string"))


def union_party_masters(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Union the customer and supplier masters, keyed by ``party_type_db`` and ``identity``."""
    return union_all(
        df.withColumn("identity", F.col(f"{party_type}_id").cast("string"))
        .withColumn("party_type_db", F.lit(party_type.upper()))
        .drop(f"{party_type}_id")
        for party_type, df in {"customer": customers, "supplier": suppliers}.items()
    )


def _collect_ordered_details(details: DataFrame, *fields: str) -> Column:
    """Collect the fields into an array of structs per group, sorted by ``detail_id`` if present."""
    sortable_struct = F.struct(_place(details), F.struct(*fields).alias("fields"))
    return F.sort_array(F.collect_list(sortable_struct))["fields"]


def _place(details: DataFrame) -> Column:
    return (
        F.col("detail_id")
        if "detail_id" in map(str.lower, details.columns)
        else F.lit(0)
    )


def _fill_null_arrays(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.coalesce(name, F.array()) for name in columns})


def build_party_info(
    masters: DataFrame,
    invoicing: DataFrame | None = None,
    contacts: DataFrame | None = None,
) -> DataFrame:
    """Build ``party_info`` from the party master records.

    ``invoicing`` has one row per party and company, and ``contacts`` one per party, name and value.
    Neither is required for the tax number reports.
    """
    join_key = list(_PARTY_KEY_RENAMES.values())
    parties = _rename_party_keys(masters).withColumnRenamed("name", "party_name")
    if invoicing is not None:
        companies = F.sort_array(F.collect_set("company")).alias("companies")
        parties = parties.join(
            _rename_party_keys(invoicing).groupBy(join_key).agg(companies),
            join_key,
            "left",
        )
    if contacts is not None:
        comm_methods = _collect_ordered_details(contacts, "name", "value").alias(
            "comm_methods"
        )
        parties = parties.join(
            _rename_party_keys(contacts).groupBy(join_key).agg(comm_methods),
            join_key,
            "left",
        )
    return _fill_null_arrays(
        conform_to_schema(parties, "party_info"), "companies", "comm_methods"
    )


def build_party_properties(properties: DataFrame) -> DataFrame:
    """Build ``party_properties`` from the property codes and values per party and company."""
    renames = {"code": "prop_code", "value": "prop_value"}
    return conform_to_schema(
        _rename_party_keys(properties).withColumnsRenamed(renames), "party_properties"
    )


def build_supplier_invoices(
    invoices: DataFrame, posting_headers: DataFrame, steps: DataFrame
) -> DataFrame:
    """Build ``supplier_invoices`` from invoices, their first posting header and approval steps."""
    first_message_id = F.min_by("message_id", _place(posting_headers)).alias(
        "message_id"
    )
    auth_steps = _collect_ordered_details(steps, "authorizer", "objstate").alias(
        "auth_steps"
    )
    joined = (
        invoices.withColumnRenamed("identity", "supplier_id")
        .join(
            posting_headers.groupBy(*_INVOICE_KEY).agg(first_message_id),
            _INVOICE_KEY,
            "left",
        )
        .join(steps.groupBy(*_INVOICE_KEY).agg(auth_steps), _INVOICE_KEY, "left")
    )
    return _fill_null_arrays(
        conform_to_schema(joined, "supplier_invoices"), "auth_steps"
    )


def orphans(details: DataFrame, masters: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the ``src_details`` rows with no parent party or invoice, or with an unknown kind."""
    parent_key_by_kind = F.map_from_arrays(
        F.lit(list(DETAIL_PARENT_KEYS)), F.lit(list(DETAIL_PARENT_KEYS.values()))
    )
    keyed_details = details.withColumn(
        "owner", parent_key_by_kind[F.col("detail_kind")]
    ).withColumn("scope", F.expr("if(owner = 'identity', party_type_db, company)"))
    identity_expr = "try_cast(identity AS bigint)"
    party_keys = masters.selectExpr(
        "'identity'", "party_type_db", identity_expr, "true"
    )
    parent_keys = party_keys.union(
        invoices.selectExpr("'invoice_id'", *_INVOICE_KEY, "true").distinct()
    )
    join_key = ["owner", "scope", "owner_id"]
    joined = lookup_join(
        keyed_details,
        parent_keys.toDF(*join_key, "known"),
        join_key,
        "left",
        spread_by=["detail_id"],
    )
    return joined.where("known IS NULL").select(*details.columns)


def encoded_setup(rows: DataFrame) -> DataFrame:
    """Encode setup rows as ``erp_rows``.

    The input needs install_id, source_table, row_id and objversion; all other columns are
    serialized into the attribute string. Null fields are omitted, and integer fields must have
    integer types. ``encodable`` is false for rows that contain an attribute string delimiter.
    """
    string_columns = {
        name.upper(): F.col(f"`{name}`").cast("string") for name in rows.columns
    }
    encoded_fields = (
        F.concat(F.lit(name + NAME_TERMINATOR), value, F.lit(FIELD_TERMINATOR))
        for name, value in string_columns.items()
        if name not in ("INSTALL_ID", "SOURCE_TABLE", "ROW_ID", "OBJVERSION")
    )
    return rows.select(
        F.concat_ws("/", "install_id", "source_table", string_columns["ROW_ID"]).alias(
            "objid"
        ),
        "install_id",
        "source_table",
        F.concat_ws("", *encoded_fields).alias("attr"),
        string_columns["OBJVERSION"].alias("objversion"),
        (
            ~F.concat_ws("", *string_columns.values()).rlike(
                f"[{NAME_TERMINATOR}{FIELD_TERMINATOR}]"
            )
        ).alias("encodable"),
    )


def build_erp_rows(install_id: str, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Build ``erp_rows`` from an installation's setup tables, which may have any schema.

    Each row is keyed by installation/table/objid. Views without ``objid`` are deduplicated and
    use a row hash instead. A row that cannot be encoded fails the job.
    """

    def encode_table(source_table: str, rows: DataFrame) -> DataFrame:
        column_names = {name.lower() for name in rows.columns}
        if "objid" not in column_names:
            rows = rows.distinct().withColumn("objid", F.md5(F.to_json(F.struct("*"))))
        if "objversion" not in column_names:
            rows = rows.withColumn("objversion", F.lit(""))
        lineage_columns = {
            "install_id": F.lit(install_id),
            "source_table": F.lit(source_table),
        }
        return encoded_setup(
            rows.withColumns(lineage_columns).withColumnRenamed("objid", "row_id")
        )

    encoding_error = F.raise_error(
        F.format_string("%s holds U+001E or U+001F", "objid")
    )
    attr = F.when(F.col("encodable"), F.col("attr")).otherwise(encoding_error)
    rows = union_all(encode_table(name, rows) for name, rows in sources.items())
    return rows.withColumn("attr", attr).drop("encodable")
