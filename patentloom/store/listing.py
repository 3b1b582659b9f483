"""Combine rows from several store tables to report what a job inserted or deleted."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from patentloom.operators.joins import prefilter_by_keys
from patentloom.schemas import STORE_TABLES, Table
from patentloom.sources.warehouse import Snapshot

_COLUMN_ALIASES = {
    **dict.fromkeys(("inventor_id", "company_id"), "party_id"),
    **dict.fromkeys(
        ("title", "full_name", "company_name", "abstract_text"), "text_value"
    ),
}


def listed(tables: Mapping[Table, DataFrame], *value_columns: str) -> DataFrame:
    """Union tables as `table_name`, `patent_id`, `party_id` and `value_columns`, null where absent."""
    dfs = [
        df.withColumnsRenamed(_COLUMN_ALIASES).withColumn("table_name", lit(table.name))
        for table, df in tables.items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined_df.select("table_name", "patent_id", "party_id", *value_columns)


def find_inserted_rows(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the rows whose keys are new in the `after` snapshot, with their main columns.

    The store's keyed writes only rewrite an existing key when replacing the file that contains it,
    so files shared by both snapshots are not read.
    """

    def get_new_rows(table: Table) -> DataFrame:
        written_df = after.written_since(before, table)
        dropped_df = after.dropped_since(before, table)
        existing_keys = prefilter_by_keys(
            dropped_df.select(*table.key), written_df, table.key
        )
        return written_df.join(existing_keys, list(table.key), "left_anti")

    inserted_by_table = {table: get_new_rows(table) for table in STORE_TABLES}
    return listed(
        inserted_by_table, "text_value", "filing_date", "cpc_section", "country"
    )
