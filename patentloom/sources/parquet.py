"""Read tables with declared schemas from a plain Parquet directory."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from patentloom.schemas import Table, TableReader
from patentloom.sources import files


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` with its declared schema to avoid an inference job."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    return files.exists(spark, table_path(data_dir, table))


def table_path(data_dir: str, table: Table) -> str:
    return files.join(data_dir, f"{table.name}.parquet")


def folder_reader(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a memoised reader that lists each table's files once, on first access."""
    return cache(lambda table: read_table(spark, data_dir, table))
