"""Readers for TSV extracts and CSV files, and writers for CSV and JSON Lines."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
)
from pyspark.sql.types import DataType

from patentloom.functions.dates import iso_date
from patentloom.operators.actions import run_and_count, run_concurrently
from patentloom.schemas import DATE, LONG, TEXT, Table
from patentloom.sources import files

logger = logging.getLogger(__name__)

# U+FFFF is a Unicode noncharacter, used for options that must be set but should never match data.
_SENTINEL_CHAR = chr(0xFFFF)

# Split on tabs with quoting disabled. Short rows are padded with nulls; extra fields are ignored.
TSV_OPTIONS = {
    "header": True,
    "sep": "\t",
    "quote": _SENTINEL_CHAR,
    "mode": "PERMISSIVE",
}

# RFC 4180 CSV. An unquoted empty field is null and a quoted one is an empty string.
_CSV_READ_OPTIONS = {"header": True, "escape": '"', "nullValue": _SENTINEL_CHAR}
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Source file name column, needed because a generated line_no only orders rows within one file.
LINE_FILE = "line_file"
# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROWS_PER_PARTITION = 1 << 33


class MissingColumnsError(ValueError):
    """Raised when a file header is missing columns required by the table schema."""


def read_available_tables(
    spark: SparkSession,
    folder: str,
    tables: Iterable[Table],
    extension: str,
    read: Callable[[Table, str], DataFrame],
    aliases: Mapping[Table, str] | None = None,
) -> dict[Table, DataFrame]:
    """Read the tables found in `folder` with `read(table, path)`, and warn about missing ones.

    Each table is a subdirectory or a plain or gzipped file, named after the table or its alias.
    """
    paths = {}
    suffixes = ("", f".{extension}", f".{extension}.gz")
    for table in tables:
        stems = [table.name, aliases[table]] if aliases else [table.name]
        candidates = (
            files.join(folder, stem + suffix) for stem in stems for suffix in suffixes
        )
        if path := next(
            (path for path in candidates if files.exists(spark, path)), None
        ):
            paths[table] = path
        else:
            logger.warning("%s is missing from %s and is skipped", table.name, folder)
    if not paths:
        raise FileNotFoundError(
            f"{folder} holds none of the expected .{extension} files"
        )
    return run_concurrently(spark, paths, lambda table: read(table, paths[table]))


def read_tsv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read TSV files as string columns, preserving quotes and backslashes."""
    return _read_with_header(spark, path, TSV_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, line_breaks: bool | None = None
) -> DataFrame:
    """Read CSV files as string columns.

    Files are only splittable if they have no multiline values. If `line_breaks` is None, a parallel
    scan detects multiline values by looking for lines with unbalanced quotes.
    """
    if line_breaks is None:
        quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
        line_breaks = spark.read.text(path).filter(quote_count % 2 == 1).count() > 0
    return _read_with_header(
        spark, path, {**_CSV_READ_OPTIONS, "multiLine": line_breaks}
    )


def conform_to_schema(
    df: DataFrame, table: Table, optional: Collection[str] = ()
) -> DataFrame:
    """Select the table's columns by name and cast them to its schema; invalid values become null.

    `line_no` and `line_file` are preserved even if the schema does not declare them. Only
    `optional` columns may be missing.
    """
    missing_columns = [
        name for name in table.columns if name not in (*df.columns, *optional)
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{table.name} needs the columns {missing_columns}, but its header holds {df.columns}"
        )
    column_types = {
        "line_no": LONG,
        **{f.name: f.dataType for f in table.schema},
        LINE_FILE: TEXT,
    }
    return df.select(
        *[
            _cast_column(name, column_types[name])
            for name in column_types
            if name in df.columns
        ]
    )


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add `line_file` and a `line_no` that increases within each file, unless `line_no` exists.

    `df` must come directly from a file read. The number is the input split's offset plus the row's
    index within its partition. It is not consecutive, but needs no shuffle or second pass.
    """
    if "line_no" in df.columns:
        return df
    row_index = monotonically_increasing_id() % _ROWS_PER_PARTITION
    return df.select(
        "*",
        (col("_metadata.file_block_start") + row_index).alias("line_no"),
        col("_metadata.file_name").alias(LINE_FILE),
    )


def line_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that sort rows in source file order, most significant first."""
    return [name for name in (LINE_FILE, "line_no") if name in df.columns]


def line_sort_key(df: DataFrame) -> Column:
    """Return a sort key that puts rows in source file order."""
    return struct(LINE_FILE, "line_no") if LINE_FILE in df.columns else col("line_no")


def write_csv(rows: DataFrame, folder: str, name: str) -> int:
    """Write or overwrite `<folder>/<name>` as CSV and return the record count."""
    path = files.checked_output_path(rows.sparkSession, folder, name, "csv")
    return run_and_count(
        rows, lambda df: df.write.csv(path, "overwrite", **CSV_WRITE_OPTIONS)
    )


def write_json(rows: DataFrame, folder: str, name: str) -> int:
    """Write or overwrite `<folder>/<name>` as JSON Lines and return the record count."""
    path = files.checked_output_path(rows.sparkSession, folder, name, "json")
    return run_and_count(
        rows, lambda df: df.write.json(path, "overwrite", ignoreNullFields=False)
    )


def _read_with_header(
    spark: SparkSession, path: str | Sequence[str], options: dict
) -> DataFrame:
    # With enforceSchema=False, the read fails if headers differ between files.
    df = spark.read.csv(path, inferSchema=False, enforceSchema=False, **options)
    return df.toDF(*[name.strip().strip('"').strip() for name in df.columns])


def _cast_column(name: str, data_type: DataType) -> Column:
    value = iso_date(name) if data_type == DATE else col(name).try_cast(data_type)
    return value.alias(name)
