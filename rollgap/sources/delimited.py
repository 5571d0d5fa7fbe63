"""Read and write address and voter rows as delimited text, partitioned by ``source_file``.

These files are trusted: the header must match the declared schema, and a malformed line fails the job. Raw deliveries,
whose malformed lines are quarantined instead, are read by :mod:`rollgap.sources.deliveries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rollgap.sources.schemas import SCHEMAS, schema_ddl

# RFC 4180 quoting with no trimming or rounding, so that every value round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Quoted line breaks make a file unsplittable, so files are kept small enough for one task each.
_ROWS_PER_FILE = 1_000_000

# Files above this size are scanned for quoted line breaks, and are split across tasks if they have none.
LARGE_FILE_BYTES = 256 << 20


def _find_splittable_files(
    spark: SparkSession, folder: str, large_bytes: int
) -> list[str]:
    """Return the large files with balanced quotes on every line, meaning that no record spans multiple lines."""
    lines_df = spark.read.text(folder, lineSep="\n").filter(
        col("_metadata.file_size") > large_bytes
    )
    has_unclosed_quote = expr(
        """bool_or((length(value) - length(replace(value, '"'))) % 2 = 1) AS stays_open"""
    )
    files_df = lines_df.groupBy(col("_metadata.file_path").alias("path")).agg(
        has_unclosed_quote
    )
    return [row.path for row in files_df.filter("NOT stays_open").collect()]


def _read(
    spark: SparkSession, folder: str, table: str, separator: str, large_bytes: int
) -> DataFrame:
    def read_csv(multi_line: bool) -> DataFrame:
        reader = spark.read.schema(schema_ddl(table)).options(**_CSV_OPTIONS)
        return reader.csv(
            folder,
            sep=separator,
            multiLine=multi_line,
            enforceSchema=False,
            mode="FAILFAST",
        )

    if not (splittable_paths := _find_splittable_files(spark, folder, large_bytes)):
        return read_csv(True).fillna("")
    is_splittable = col("_metadata.file_path").isin(splittable_paths)
    return (
        read_csv(False)
        .filter(is_splittable)
        .union(read_csv(True).filter(~is_splittable))
        .fillna("")
    )


def _write(df: DataFrame, folder: str, table: str, separator: str) -> None:
    rebalanced_df = df.select(*SCHEMAS[table]).hint("rebalance", "source_file")
    writer = rebalanced_df.write.partitionBy("source_file").options(
        maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS
    )
    writer.csv(folder, sep=separator)


def read_address_rows(
    spark: SparkSession, folder: str, large_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read address rows from CSV files, preserving empty strings, ``NA`` and leading zeros."""
    return _read(spark, folder, "address_points", ",", large_bytes)


def read_voter_rows(
    spark: SparkSession, folder: str, large_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read voter rows from tab-separated files, preserving empty strings, ``NA`` and leading zeros."""
    return _read(spark, folder, "voter_records", "\t", large_bytes)


def write_address_rows(df: DataFrame, folder: str) -> None:
    """Write address rows to a new directory in the format that ``read_address_rows`` expects."""
    _write(df, folder, "address_points", ",")


def write_voter_rows(df: DataFrame, folder: str) -> None:
    """Write voter rows to a new directory in the format that ``read_voter_rows`` expects."""
    _write(df, folder, "voter_records", "\t")
