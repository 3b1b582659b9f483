"""Streaming file sources with explicit schemas.

Files are processed in modification-time order. Extract and XML streams contain only file paths,
and each micro-batch reads its files with the same readers as the batch jobs. This keeps behavior
identical: header columns are matched by name, and lines are ordered by file name and offset.
"""

from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from patentloom.delivery.extract import unquote_fields
from patentloom.grants.records import read_folder
from patentloom.operators.actions import create_local_df
from patentloom.schemas import Table, TableReader
from patentloom.sources import delimited, files

# Each micro-batch's paths are collected to the driver, so the file count is always capped.
FILES_PER_BATCH = 1000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from a directory of Parquet files."""
    return (
        _make_stream_reader(spark, files_per_batch)
        .schema(table.schema)
        .parquet(input_dir)
    )


def read_extract_stream(
    spark: SparkSession,
    input_dir: str,
    extract: Table,
    files_per_batch: int = FILES_PER_BATCH,
    tab_separated: bool = False,
) -> DataFrame:
    """Stream the paths of an extract's Parquet or TSV files. These streams can be unioned."""
    return _stream_file_paths(spark, input_dir, files_per_batch).withColumns(
        {"extract": lit(extract.name), "tab_separated": lit(tab_separated)}
    )


def make_batch_reader(batch_df: DataFrame) -> TableReader:
    """Return a reader for the extracts in a micro-batch from `read_extract_stream`.

    The reader unquotes fields and returns an empty DataFrame for an extract with no files.
    It raises `MissingColumnsError` if a header is missing a column from the schema.
    """
    spark = batch_df.sparkSession
    batch_files = batch_df.collect()

    def read_extract(extract: Table) -> DataFrame:
        paths_by_header = defaultdict(list)
        for path, extract_name, tab_separated in batch_files:
            if extract_name == extract.name:
                header = files.read_first_line(spark, path) if tab_separated else None
                paths_by_header[header].append(files.escape_glob(path))
        dfs = [
            _read_extract_files(spark, extract, *group)
            for group in paths_by_header.items()
        ]
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        return unquote_fields(
            reduce(union_by_name, dfs or [create_local_df(spark, [], extract.schema)])
        )

    return read_extract


def read_xml_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the paths of bulk XML files, regardless of file name or size."""
    return _stream_file_paths(spark, input_dir, files_per_batch)


def read_batch_records(batch_df: DataFrame) -> DataFrame:
    """Read the grant records for a micro-batch from `read_xml_stream`.

    A micro-batch that already contains records is returned unchanged.
    """
    if "path" not in batch_df.columns:
        return batch_df
    return read_folder(
        batch_df.sparkSession,
        [files.escape_glob(path) for (path,) in batch_df.collect()],
    )


def _read_extract_files(
    spark: SparkSession, extract: Table, header: str | None, paths: list[str]
) -> DataFrame:
    if header is None:
        return spark.read.schema(extract.schema).parquet(*paths)
    return delimited.conform_to_schema(
        delimited.with_line_numbers(delimited.read_tsv(spark, paths)), extract
    )


def _stream_file_paths(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    return (
        _make_stream_reader(spark, files_per_batch)
        .load(input_dir, "binaryFile", _BINARY_FILE_SCHEMA)
        .select("path")
    )


def _make_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
