"""Data quality checks for issues a load ignores: broken references and skipped corrections."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from patentloom import schemas
from patentloom.functions.text import null_if_empty
from patentloom.operators.joins import prefilter_by_keys
from patentloom.schemas import Table
from patentloom.store.tables import Store

# (child, parent) pairs, where the child table references the parent's key.
FOREIGN_KEYS = (
    (schemas.PATENT_INVENTORS, schemas.PATENTS),
    (schemas.PATENT_INVENTORS, schemas.INVENTORS),
    (schemas.PATENT_COMPANIES, schemas.PATENTS),
    (schemas.PATENT_COMPANIES, schemas.COMPANIES),
    (schemas.ABSTRACTS, schemas.PATENTS),
)

# The columns whose values are supplied by a delivery.
DELIVERED_COLUMNS = {
    schemas.PATENTS: ("title", "filing_date", "cpc_section"),
    schemas.INVENTORS: ("full_name", "country"),
    schemas.COMPANIES: ("company_name",),
    schemas.ABSTRACTS: ("abstract_text",),
}


def find_broken_references(store: Store) -> DataFrame:
    """Return each referenced id that is missing, with the number of rows that reference it."""
    findings = [
        _find_missing_ids(store, child, parent) for child, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, findings)


def find_conflicts(store: Store, delivered: Store) -> DataFrame:
    """Return each delivered value that differs from the stored value, which takes precedence."""
    findings = [
        _find_table_conflicts(store, delivered, table) for table in DELIVERED_COLUMNS
    ]
    return reduce(DataFrame.unionByName, findings)


def _find_missing_ids(store: Store, child: Table, parent: Table) -> DataFrame:
    (key,) = parent.key
    return (
        store.read(child)
        .groupBy(key)
        .agg(count("*").alias("row_count"))
        .join(store.read(parent), key, "left_anti")
        .select(
            lit(child.name).alias("table_name"),
            lit(key).alias("column_name"),
            col(key).alias("missing_id"),
            "row_count",
        )
    )


def _find_table_conflicts(store: Store, delivered: Store, table: Table) -> DataFrame:
    def normalize_value(side: str, column: str) -> Column:
        return null_if_empty(col(f"{side}.{column}").cast("string")).alias(
            f"{side}_value"
        )

    (key,) = table.key
    delivered_df = delivered.read(table)
    stored_df = prefilter_by_keys(store.read(table), delivered_df, table.key)
    comparisons = [
        struct(
            lit(column).alias("column_name"),
            normalize_value("stored", column),
            normalize_value("delivered", column),
        )
        for column in DELIVERED_COLUMNS[table]
    ]
    return (
        stored_df.alias("stored")
        .join(delivered_df.alias("delivered"), key)
        .select(
            lit(table.name).alias("table_name"),
            col(key).alias("record_id"),
            inline(array(*comparisons)),
        )
        .filter(~col("stored_value").eqNullSafe(col("delivered_value")))
    )
