"""Stage 4: rebuild the summary tables from the store."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from patentloom.schemas import (
    DERIVED_TABLES,
    MONTHLY_SUMMARY,
    PATENTS,
    SUMMARY_TABLES,
    Table,
)
from patentloom.sources.warehouse import Warehouse
from patentloom.store.summaries import rebuild_summaries
from patentloom.store.tables import Store


def refresh(warehouse: Warehouse) -> dict[Table, int]:
    """Atomically rebuild all three summary tables and return their row counts."""
    with warehouse.change() as txn:
        if not txn.has(PATENTS):
            raise FileNotFoundError(f"{warehouse.root} holds no store")
        row_counts = rebuild_summaries(txn, DERIVED_TABLES)
    return {table: row_counts[table] for table in SUMMARY_TABLES}


def control_totals(store: Store) -> DataFrame:
    """Return each summary's row count and summed counts per year, to reconcile against patents."""

    def compute_totals(table: Table) -> DataFrame:
        year = F.year("month") if table == MONTHLY_SUMMARY else col("year")
        return (
            store.read(table)
            .groupBy(lit(table.name).alias("table_name"), year.alias("year"))
            .agg(count("*").alias("row_count"), F.sum("count").alias("count_sum"))
        )

    return reduce(DataFrame.unionByName, map(compute_totals, SUMMARY_TABLES))
