"""Streaming ingestion of patents, inventor links and grants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from patentloom.delivery import clean
from patentloom.delivery.extract import flag_patents, valid_ids
from patentloom.functions.dates import REPORTING_YEARS, YearRange
from patentloom.grants.parse import flat_records
from patentloom.grants.table import number_after_stored_files, merge_grants
from patentloom.operators.actions import run_concurrently, create_local_df
from patentloom.operators.scratch import materialize
from patentloom.schemas import (
    LONG,
    PATENT_INVENTORS,
    PATENTS,
    RAW_INVENTORS,
    RAW_PATENTS,
    TEXT,
    define_table,
)
from patentloom.sources.warehouse import Transaction, Warehouse
from patentloom.store.increments import update_summaries
from patentloom.store.merge import insert_new
from patentloom.streaming.arrivals import make_batch_reader, read_batch_records
from patentloom.streaming.sink import start_merge_stream
from patentloom.streaming.waiting import release_matched_rows

# Audit tables: the source line of each ingested patent, and row counts per micro-batch.
PATENT_ORIGINS = define_table(
    "patent_origins", ["patent_id"], patent_id=TEXT, line_no=LONG
)
INGEST_LOG = define_table(
    "ingest_log",
    ["batch_id"],
    batch_id=LONG,
    rows_read=LONG,
    inserted=LONG,
    skipped=LONG,
)
# State tables: valid patent IDs seen so far, and links whose patent has not arrived yet.
ARRIVED_PATENTS = define_table(
    "arrived_patents", ["patent_id"], sorted_by=["patent_id"], patent_id=TEXT
)
PENDING_LINKS = define_table(
    "early_links", ["patent_id", "inventor_id"], patent_id=TEXT, inventor_id=TEXT
)


def ingest_patents(
    patent_stream: DataFrame,
    warehouse: Warehouse,
    years: YearRange = REPORTING_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Insert the first valid row of each new patent, with a null CPC section.

    Each micro-batch adds a row to `INGEST_LOG`, where `skipped` counts all rows not inserted.
    """

    def merge_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        # Group invalid rows under a null ID so that a single pass counts every row read.
        flagged_df = flag_patents(make_batch_reader(batch_df)(RAW_PATENTS), years)
        validated_df = flagged_df.withColumn(
            "patent_id", when(col("kept"), col("patent_id"))
        )
        source_df = materialize(clean.extract_patent_attributes(validated_df), "batch")
        inserts = insert_new(
            txn, PATENTS, source_df.withColumn("cpc_section", lit(None).cast("string"))
        )
        log_row = (
            batch_id,
            inserts.inserted + inserts.skipped,
            inserts.inserted,
            inserts.skipped,
        )
        log_df = create_local_df(txn.spark, [log_row], INGEST_LOG.schema)
        audit_dfs = {
            PATENT_ORIGINS: source_df.join(inserts.rows, "patent_id", "left_semi"),
            INGEST_LOG: log_df.join(txn.read(INGEST_LOG), "batch_id", "left_anti"),
        }
        run_concurrently(
            txn.spark, audit_dfs, lambda table: txn.append(table, audit_dfs[table])
        )
        update_summaries(txn, {PATENTS: inserts.rows})

    return start_merge_stream(
        warehouse, patent_stream, "ingest_patents", merge_batch, every
    )


def read_ingested_patents(warehouse: Warehouse) -> DataFrame:
    """Return the patents inserted by `ingest_patents`, with their source line numbers."""
    snapshot = warehouse.snapshot()
    patents = snapshot.read(PATENTS).select("patent_id", "title", "filing_date")
    return patents.join(snapshot.read(PATENT_ORIGINS), "patent_id")


def link_inventors(
    patent_stream: DataFrame,
    inventor_stream: DataFrame,
    warehouse: Warehouse,
    years: YearRange = REPORTING_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Insert each distinct inventor link once both it and a valid patent row have arrived."""

    def merge_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        read_extract = make_batch_reader(batch_df)
        new_patents = insert_new(
            txn, ARRIVED_PATENTS, valid_ids(read_extract(RAW_PATENTS), years)
        )
        links = clean.filter_valid_keys(
            clean.patent_inventors(read_extract(RAW_INVENTORS)), PATENT_INVENTORS
        )
        matched_links = release_matched_rows(
            txn, PENDING_LINKS, links, ARRIVED_PATENTS, new_patents, "inventor_id"
        )
        inserts = insert_new(txn, PATENT_INVENTORS, matched_links.distinct())
        update_summaries(txn, {PATENT_INVENTORS: inserts.rows})

    return start_merge_stream(
        warehouse,
        patent_stream.union(inventor_stream),
        "link_inventors",
        merge_batch,
        every,
    )


def upsert_grants(
    grant_stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest issue of each grant, regardless of file arrival order."""

    def merge_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        merge_grants(
            txn,
            flat_records(number_after_stored_files(txn, read_batch_records(batch_df))),
        )

    return start_merge_stream(
        warehouse, grant_stream, "upsert_grants", merge_batch, every
    )
