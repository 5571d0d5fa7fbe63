"""Read the input tables in a data directory and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rollgap.sources.delimited import read_address_rows, read_voter_rows
from rollgap.sources.files import HadoopFolder
from rollgap.sources.schemas import LAYER_SRIDS, SCHEMAS, normalize_column_name
from rollgap.sources.warehouse import Warehouse

OPTIONAL_TABLES = ("validation_cache", "geocode_cache")

# Allowed casts, keyed by (stored type, declared type). Timestamps without a time zone are interpreted as UTC.
_TYPE_CONVERSIONS = {
    ("int", "bigint"): "bigint({})",
    ("bigint", "int"): "int({})",
    ("float", "double"): "double({})",
    (
        "timestamp_ntz",
        "timestamp",
    ): "timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {}))",
}


class SchemaError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def normalize_columns(df: DataFrame, prefix: str = "") -> DataFrame:
    """Strip and lower-case all column names, replace spaces with ``_`` and add a prefix."""
    return df.toDF(*(normalize_column_name(name, prefix) for name in df.columns))


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to an input table's declared schema, or raise ``SchemaError``. Extra columns pass through."""
    df = normalize_columns(df)
    actual_types, errors = dict(df.dtypes), []
    for name, expected_type in SCHEMAS[table].items():
        if cast_template := _TYPE_CONVERSIONS.get(
            (actual_types.get(name), expected_type)
        ):
            df = df.withColumn(name, expr(cast_template.format(name)))
        elif actual_types.get(name) != expected_type:
            errors.append(
                f"{table}.{name} must be {expected_type} but is {actual_types.get(name, 'missing')}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return df


class InputReader:
    """Reads the tables imported into ``data_dir``, falling back to ``<data_dir>/<table>.parquet``.

    Addresses and voters can be read from directories of delimited text files instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        address_files: str | None = None,
        voter_files: str | None = None,
    ):
        self.spark = spark
        self._imported = Warehouse(spark, data_dir)
        self.folder = self._imported.folder
        self._text_folders = {
            "address_points": address_files,
            "voter_records": voter_files,
        }
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return an input table with only its declared columns."""
        return self._load(name).selectExpr(*SCHEMAS[name])

    def optional(self, name: str) -> DataFrame | None:
        """Return an input table, or None if it is not in the data directory."""
        return (
            self.table(name)
            if self._imported.exists(name) or self.folder.exists(f"{name}.parquet")
            else None
        )

    def addresses(self) -> DataFrame:
        """Return the raw address rows, with null strings replaced by ``''``."""
        return self.table("address_points").fillna("")

    def voters(self) -> DataFrame:
        """Return the raw voter rows, with null strings replaced by ``''``."""
        return self.table("voter_records").fillna("")

    def layer(self, name: str) -> DataFrame:
        """Return the ``zip``, ``district`` or ``precinct`` layer with all its attributes and its source ``srid``."""
        return self._load(f"{name}_areas").withColumn("srid", lit(LAYER_SRIDS[name]))

    def check(self, names: Iterable[str]) -> None:
        """Validate the named tables against their schemas, raising a single ``SchemaError`` that lists all errors."""
        errors = []
        for name in names:
            try:
                read_table = self.optional if name in OPTIONAL_TABLES else self.table
                read_table(name)
            except SchemaError as error:
                errors.append(str(error))
        if errors:
            raise SchemaError("; ".join(errors))

    def stamps(self) -> list:
        """Return version stamps that change whenever an input is replaced."""
        table_stamps = [
            self._imported.latest(name) or self.folder.stamp(f"{name}.parquet")
            for name in SCHEMAS
        ]
        text_stamps = [
            HadoopFolder(self.spark, folder).stamp()
            for folder in self._text_folders.values()
            if folder
        ]
        return [self.folder.path, *table_stamps, *text_stamps]

    def _load(self, name: str) -> DataFrame:
        if name not in self._tables:
            if folder := self._text_folders.get(name):
                df = (
                    read_address_rows if name == "address_points" else read_voter_rows
                )(self.spark, folder)
            elif self._imported.exists(name):
                df = self._imported.read(name)
            elif self.folder.exists(f"{name}.parquet"):
                df = self.spark.read.parquet(f"{self.folder.path}/{name}.parquet")
            else:
                raise SchemaError(f"{name}.parquet is missing from {self.folder.path}")
            self._tables[name] = conform_to_schema(df, name)
        return self._tables[name]
