"""Read a delivery from downloaded TSV files or raw Parquet tables."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from patentloom import schemas
from patentloom.delivery.extract import unquote_fields
from patentloom.operators.actions import create_local_df
from patentloom.schemas import Table, TableReader
from patentloom.sources import delimited, parquet

# Extract file names used in the patent office's bulk download.
BULK_NAMES = {
    schemas.RAW_PATENTS: "g_patent",
    schemas.RAW_INVENTORS: "g_inventor",
    schemas.RAW_ASSIGNEES: "g_assignee",
    schemas.RAW_ABSTRACTS: "g_abstract",
    schemas.RAW_CPC: "g_cpc",
}


def read_delivery(spark: SparkSession, input_dir: str) -> dict[Table, DataFrame]:
    """Read the TSV extracts in a directory and unquote their fields.

    Only the patents extract is required. Other extracts may be missing or lack `patent_id`.
    """

    def read_extract(extract: Table, path: str) -> DataFrame:
        df = delimited.with_line_numbers(delimited.read_tsv(spark, path))
        optional_cols = [] if extract == schemas.RAW_PATENTS else ["patent_id"]
        return unquote_fields(delimited.conform_to_schema(df, extract, optional_cols))

    delivery = delimited.read_available_tables(
        spark, input_dir, schemas.EXTRACTS, "tsv", read_extract, BULK_NAMES
    )
    if schemas.RAW_PATENTS not in delivery:
        raise FileNotFoundError(
            f"{input_dir} holds no {schemas.RAW_PATENTS.name} extract"
        )
    return delivery


def read_available_extracts(
    spark: SparkSession, input_dir: str
) -> dict[Table, DataFrame]:
    """Read and unquote a directory's `raw_*` Parquet tables, falling back to its TSV files."""
    parquet_tables = [
        table
        for table in schemas.EXTRACTS
        if parquet.has_table(spark, input_dir, table)
    ]
    if not parquet_tables:
        return read_delivery(spark, input_dir)
    return {
        table: unquote_fields(parquet.read_table(spark, input_dir, table))
        for table in parquet_tables
    }


def open_delivery(spark: SparkSession, input_dir: str) -> TableReader:
    """Like `read_available_extracts`, but lazy. Missing extracts other than patents are empty."""
    parquet_tables = [
        table
        for table in schemas.EXTRACTS
        if parquet.has_table(spark, input_dir, table)
    ]
    tsv_extracts = {} if parquet_tables else read_delivery(spark, input_dir)

    @cache
    def read_extract(extract: Table) -> DataFrame:
        if parquet_tables and extract in (schemas.RAW_PATENTS, *parquet_tables):
            return unquote_fields(parquet.read_table(spark, input_dir, extract))
        empty_df = create_local_df(spark, [], extract.schema)
        return empty_df.unionByName(
            tsv_extracts.get(extract, empty_df), allowMissingColumns=True
        )

    return read_extract
