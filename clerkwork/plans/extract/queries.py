"""Query over a directory containing a raw ERP extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.operators.rows import union_all
from clerkwork.plans.extract.jobs import build_source_tables
from clerkwork.plans.runs import run_in_new_store

_DERIVED_TABLES = ("party_info", "supplier_invoices", "erp_rows")
_KEY_COLUMNS = ("table_name", "party_type", "party_id", "objid")


def erp_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the three tables built from the extract, tagged by ``table_name``."""
    store = run_in_new_store(build_source_tables, spark, data_dir)
    df = union_all(
        store.read(name).withColumn("table_name", F.lit(name))
        for name in _DERIVED_TABLES
    )
    return df.select(*_KEY_COLUMNS, *df.drop(*_KEY_COLUMNS).columns)
