"""Read grant records from raw XML downloads or from a Parquet landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from patentloom.grants.records import (
    deduplicate_records,
    extract_file_number,
    assign_record_numbers,
    read_folder,
    split_files,
)
from patentloom.schemas import GRANT_FILES
from patentloom.sources import files
from patentloom.sources.parquet import has_table, read_table

FIRST_FILES, WIDENING = 4, 8


def open_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from a folder's `grant_files` table, falling back to its bulk XML files."""
    if has_table(spark, folder, GRANT_FILES):
        return split_files(read_table(spark, folder, GRANT_FILES))
    return read_folder(spark, folder)


def read_first_records(spark: SparkSession, folder: str, limit: int) -> DataFrame:
    """Return the first `limit` numbered records, scanning progressively more files as needed."""
    reader = (
        _read_first_rows if has_table(spark, folder, GRANT_FILES) else _read_first_files
    )
    max_files = FIRST_FILES
    while True:
        records, file_count = reader(spark, folder, max_files)
        if file_count < max_files or records.count() >= limit:
            return records.orderBy("file_no", "record_no").limit(limit)
        max_files *= WIDENING


def _read_first_rows(
    spark: SparkSession, folder: str, wanted: int
) -> tuple[DataFrame, int]:
    grant_files = read_table(spark, folder, GRANT_FILES)
    file_numbers = (
        grant_files.select("file_no").distinct().orderBy("file_no").limit(wanted)
    )
    file_count, max_file_no = file_numbers.agg(count("*"), F.max("file_no")).first()
    return (
        deduplicate_records(
            split_files(grant_files.filter(col("file_no") <= lit(max_file_no)))
        ),
        file_count,
    )


def _read_first_files(
    spark: SparkSession, folder: str, wanted: int
) -> tuple[DataFrame, int]:
    listing = spark.read.format("binaryFile").load(folder).select("path")
    first_files = (
        listing.orderBy(extract_file_number("path"), "path").limit(wanted).collect()
    )
    paths = [files.escape_glob(row.path) for row in first_files]
    return assign_record_numbers(read_folder(spark, paths or folder)), len(paths)
