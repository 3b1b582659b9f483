"""Streaming queries that incrementally update patent count tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, trunc
from pyspark.sql.streaming import StreamingQuery

from patentloom.delivery.extract import flag_patents, kept
from patentloom.functions.dates import REPORTING_YEARS, YearRange, iso_date
from patentloom.functions.text import is_filled
from patentloom.operators.joins import prefilter_by_keys
from patentloom.schemas import (
    DATE,
    INT,
    INVENTORS,
    LONG,
    PATENT_INVENTORS,
    PATENTS,
    RAW_PATENTS,
    TEXT,
    Table,
    define_table,
)
from patentloom.sources.delimited import line_sort_key
from patentloom.sources.warehouse import Transaction, Warehouse
from patentloom.store.merge import insert_new
from patentloom.store.selection import Selection, patents_by_country, filter_patents
from patentloom.store.tables import Store
from patentloom.streaming.arrivals import make_batch_reader
from patentloom.streaming.sink import start_merge_stream

# Each count table has a ledger of the keys already counted, used to deduplicate across batches.
MONTHLY_VOLUME = define_table("monthly_volume", ["month"], month=DATE, count=LONG)
MONTHLY_LEDGER = define_table(
    "monthly_volume_ledger",
    ["patent_id"],
    sorted_by=["patent_id"],
    patent_id=TEXT,
    month=DATE,
)
COUNTRY_OUTPUT = define_table(
    "country_output", ["country", "year"], country=TEXT, year=INT, count=LONG
)
COUNTRY_LEDGER = define_table(
    "country_output_ledger",
    ["patent_id", "country"],
    sorted_by=["patent_id"],
    patent_id=TEXT,
    country=TEXT,
    year=INT,
)


def count_per_month(
    patent_stream: DataFrame,
    warehouse: Warehouse,
    years: YearRange = REPORTING_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Count each patent once, in the month of its first valid row, with no cutoff for late data."""

    def merge_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        valid_df = kept(flag_patents(make_batch_reader(batch_df)(RAW_PATENTS), years))
        valid_df = valid_df.filter(is_filled("patent_id"))
        first_month = min_by(
            trunc(iso_date("patent_date"), "month"), line_sort_key(valid_df)
        )
        patent_months = valid_df.groupBy("patent_id").agg(first_month.alias("month"))
        _merge_incremental_counts(txn, patent_months, MONTHLY_LEDGER, MONTHLY_VOLUME)

    return start_merge_stream(
        warehouse, patent_stream, "count_per_month", merge_batch, every
    )


def count_per_country(
    link_stream: DataFrame,
    store: Store,
    warehouse: Warehouse,
    years: YearRange = REPORTING_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Count the store's patents per country and year as their inventor links arrive."""
    patents = filter_patents(store, Selection(years)).select("patent_id", "year")

    def merge_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        inventors = prefilter_by_keys(store.inventors, batch_df, INVENTORS.key)
        batch_store = Store.of({PATENT_INVENTORS: batch_df, INVENTORS: inventors})
        patent_countries = patents_by_country(
            batch_store, prefilter_by_keys(patents, batch_df, PATENTS.key)
        )
        _merge_incremental_counts(txn, patent_countries, COUNTRY_LEDGER, COUNTRY_OUTPUT)

    return start_merge_stream(
        warehouse, link_stream, "count_per_country", merge_batch, every
    )


def _merge_incremental_counts(
    txn: Transaction, df: DataFrame, ledger_table: Table, counts_table: Table
) -> None:
    """Insert rows with new keys into the ledger and increment the counts for those rows."""
    new_rows = insert_new(txn, ledger_table, df, allow_empty_keys=True).rows
    increments = new_rows.select(*counts_table.key, lit(1).alias("count"))
    grouped_counts = (
        txn.read(counts_table).unionByName(increments).groupBy(*counts_table.key)
    )
    txn.replace(counts_table, grouped_counts.agg(F.sum("count").alias("count")))
