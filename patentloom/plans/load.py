"""Stage 3: load a cleaned delivery into the store. Existing rows are kept on key conflicts."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from patentloom.operators.actions import run_concurrently
from patentloom.operators.dedupe import first_per_key
from patentloom.operators.joins import prefilter_by_keys
from patentloom.schemas import DERIVED_TABLES, STORE_TABLES, YEARLY_SUMMARY, Table
from patentloom.sources import delimited
from patentloom.sources.warehouse import Warehouse
from patentloom.store.increments import update_summaries
from patentloom.store.merge import insert_new, upsert
from patentloom.store.summaries import yearly_summary
from patentloom.store.tables import Store


class LoadCounts(NamedTuple):
    rows_before: int
    inserted: int
    skipped: int
    rows_after: int


def read_cleaned(
    spark: SparkSession,
    cleaned_dir: str,
    tables: Sequence[Table] = STORE_TABLES,
    *,
    unique_keys: bool = False,
    line_breaks: bool | None = None,
) -> dict[Table, DataFrame]:
    """Read CSV files as typed tables, deduplicated to the first row per key with a line count.

    A job that wrote the files itself can set `unique_keys` to skip deduplication and its shuffle,
    and `line_breaks` to skip the scan for multiline values.
    """

    def read_table(table: Table, path: str) -> DataFrame:
        df = delimited.read_csv(spark, path, line_breaks)
        if unique_keys:
            return delimited.conform_to_schema(df, table)
        df = delimited.conform_to_schema(delimited.with_line_numbers(df), table)
        return first_per_key(df, table.key, delimited.line_sort_key(df), "lines")

    return delimited.read_available_tables(
        spark, cleaned_dir, tables, "csv", read_table
    )


def load(
    warehouse: Warehouse,
    incoming_dfs: Mapping[Table, DataFrame],
    refresh_follows: bool = False,
) -> dict[Table, LoadCounts]:
    """Append rows with new keys to the given tables in a single atomic transaction.

    Summaries are updated in the same transaction, so the load is idempotent for both rows and
    aggregates. If `refresh_follows` is set, the summaries are only marked as outdated.
    """
    spark = warehouse.spark
    with warehouse.change() as txn:
        counts_before = run_concurrently(
            spark, incoming_dfs, lambda table: txn.read(table).count()
        )
        results = run_concurrently(
            spark,
            incoming_dfs,
            lambda table: insert_new(txn, table, incoming_dfs[table]),
        )
        inserted_dfs = {
            table: result.rows for table, result in results.items() if result.inserted
        }
        if not refresh_follows:
            update_summaries(txn, inserted_dfs)
        elif inserted_dfs:
            for summary in filter(txn.has, DERIVED_TABLES):
                txn.mark_outdated(summary)
    return {
        table: LoadCounts(
            counts_before[table],
            result.inserted,
            result.skipped,
            counts_before[table] + result.inserted,
        )
        for table, result in results.items()
    }


def append(warehouse: Warehouse, table: Table, incoming_df: DataFrame) -> DataFrame:
    """Append rows with new keys to a single table and return the inserted rows."""
    with warehouse.change() as txn:
        inserted_df = insert_new(txn, table, incoming_df).rows
        update_summaries(txn, {table: inserted_df})
    return inserted_df


def upsert_corrections(
    warehouse: Warehouse, table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Upsert rows into a single table, replacing existing rows on key conflicts.

    Returns the whole table with each row's `action`: 'inserted', 'replaced' or 'kept'.
    """
    key_columns = list(table.key)
    with warehouse.change() as txn:
        upserted_df = upsert(txn, table, incoming_df).rows
        update_summaries(txn, {table: upserted_df})

    existing_keys_df = prefilter_by_keys(
        txn.base.read(table).select(key_columns), upserted_df, key_columns
    )
    actions_df = (
        upserted_df.select(key_columns)
        .join(
            existing_keys_df.withColumn("action", lit("replaced")), key_columns, "left"
        )
        .fillna({"action": "inserted"})
    )
    return (
        txn.read(table).join(actions_df, key_columns, "left").fillna({"action": "kept"})
    )


def load_and_compare(
    warehouse: Warehouse, incoming_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Load the tables and return the yearly summary with `count_before` and `count_after`."""
    with warehouse.change() as txn:
        if not txn.has(YEARLY_SUMMARY):
            txn.replace(YEARLY_SUMMARY, yearly_summary(Store(txn.read)))
    before_df = warehouse.read(YEARLY_SUMMARY).withColumnRenamed(
        "count", "count_before"
    )
    load(warehouse, incoming_dfs)
    after_df = warehouse.read(YEARLY_SUMMARY).withColumnRenamed("count", "count_after")
    return before_df.join(after_df, list(YEARLY_SUMMARY.key), "right").fillna(
        {"count_before": 0}
    )
