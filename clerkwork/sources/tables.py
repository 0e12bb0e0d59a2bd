"""Read and validate input tables by name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clerkwork.functions.attributes import attribute
from clerkwork.sources.schemas import SCHEMAS


class InputError(ValueError):
    """An input table is missing or does not match its declared schema."""


class Tables:
    """Input tables stored at ``<folder>/<name>.parquet``.

    A DataFrame passed as a keyword argument, e.g. from a database or a catalog, overrides the
    table with that name.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        self.spark = spark
        self.folder = folder
        self._frames = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def undeclared(self, name: str) -> DataFrame:
        """Read a table without applying its declared schema."""
        return (
            self[name]
            if name in self._frames
            else self.spark.read.parquet(self._path(name))
        )

    def location(self, name: str) -> str | None:
        """Return the table's path, or None if it was passed as a DataFrame."""
        return None if name in self._frames else self._path(name)

    def check(self, *names: str) -> None:
        """Raise InputError if a table is missing, or a declared column is missing or mistyped.

        Reading with a declared schema would silently fill a missing column with nulls.
        """
        errors = [error for name in names for error in self._problems(name)]
        if errors:
            raise InputError("; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        df = self._frames.get(name)
        if df is None:
            try:
                df = self.spark.read.parquet(self._path(name))
            except AnalysisException as error:
                return [f"{name} cannot be read: {error.getCondition()}"]
        actual_types = dict(df.dtypes)
        expected_types = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
        }
        return [
            f"{name}.{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
            for column, data_type in expected_types.items()
            if actual_types.get(column) != data_type
        ]

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise InputError(f"no DataFrame and no folder was given for {name}")
        return f"{self.folder}/{name}.parquet"


def filter_by_keys(df: DataFrame, **keys: object) -> DataFrame:
    """Filter to rows whose columns equal the given values. None matches any value.

    Values are bound as query parameters to prevent SQL injection. The predicates are pushed down
    to Parquet and JDBC sources, and those for None values are optimized away.
    """
    condition = " AND ".join(f"(:{name} IS NULL OR {name} = :{name})" for name in keys)
    return df.sparkSession.sql(
        f"SELECT * FROM {{rows}} WHERE {condition}", args=keys, rows=df
    )


def select_file_lines(tool_files_df: DataFrame, file_kind: str) -> DataFrame:
    """Return the lines of all tool files of the given kind."""
    return tool_files_df.where(F.col("file_kind") == file_kind).drop("file_kind")


def select_erp_table(
    erp_rows: DataFrame, source_table: str, **fields: str
) -> DataFrame:
    """Select one exported ERP table, extracting a column for each ``column="FIELD"`` argument."""
    return erp_rows.where(F.col("source_table") == source_table).select(
        "objid",
        "objversion",
        "install_id",
        *(attribute(field).alias(column) for column, field in fields.items()),
    )


def select_suppliers(parties_df: DataFrame) -> DataFrame:
    """Return the suppliers, keyed by ``supplier_id``. A customer may share the same party ID."""
    return parties_df.where("party_type = 'SUPPLIER'").withColumnRenamed(
        "party_id", "supplier_id"
    )
