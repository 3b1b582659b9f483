"""Streaming load of all five extracts into the store.

The final store matches the batch job's output regardless of micro-batch boundaries or the relative
arrival order of the extracts. To guarantee this, state tables track rows whose patent has not
arrived, inserted patents with no CPC code yet, and the source line of each inserted inventor and
assignee, since an earlier line for the same key may still be pending.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from patentloom import schemas
from patentloom.delivery import clean
from patentloom.delivery.extract import flag_patents, kept
from patentloom.functions.dates import REPORTING_YEARS, YearRange
from patentloom.functions.text import is_filled
from patentloom.operators.actions import run_concurrently, create_local_df
from patentloom.operators.joins import prefilter_by_keys
from patentloom.operators.scratch import materialize
from patentloom.schemas import (
    LONG,
    PATENTS,
    RAW_CPC,
    RAW_PATENTS,
    TEXT,
    Table,
    define_table,
)
from patentloom.sources.delimited import LINE_FILE
from patentloom.sources.warehouse import Transaction, Warehouse, WriteResult
from patentloom.store.increments import update_summaries
from patentloom.store.merge import InsertResult, insert_new, remove, upsert
from patentloom.streaming.arrivals import make_batch_reader
from patentloom.streaming.sink import is_batch_committed, start_merge_stream
from patentloom.streaming.waiting import release_matched_rows

# Row counts per micro-batch and table. `skipped` counts eligible rows that were not inserted.
DELIVERY_LOG = define_table(
    "delivery_log",
    ["batch_id", "table_name"],
    batch_id=LONG,
    table_name=TEXT,
    inserted=LONG,
    skipped=LONG,
    revised=LONG,
)
DELIVERED_PATENTS = define_table(
    "delivered_patents", ["patent_id"], sorted_by=["patent_id"], patent_id=TEXT
)
UNCODED_PATENTS = define_table(
    "uncoded_patents", ["patent_id"], sorted_by=["patent_id"], patent_id=TEXT
)
_SOURCE_FILE_FIELD = StructField(LINE_FILE, TEXT)
PENDING_TABLES = {
    extract: Table(
        f"waiting_{extract.name}", (), StructType([*extract.schema, _SOURCE_FILE_FIELD])
    )
    for extract in schemas.DEPENDENT_EXTRACTS
}
_ORIGIN = StructType([_SOURCE_FILE_FIELD, StructField("line_no", LONG)])
ORIGIN_TABLES = {
    table: define_table(
        f"{table.name}_origins", table.key, **{table.key[0]: TEXT}, origin=_ORIGIN
    )
    for table in (schemas.INVENTORS, schemas.COMPANIES)
}


def load_delivery(
    extract_streams: Sequence[DataFrame],
    warehouse: Warehouse,
    years: YearRange = REPORTING_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Insert rows with new keys into the six store tables and update the summary tables.

    Args:
        extract_streams: streams from `read_extract_stream`.
    """

    def merge_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(txn, DELIVERY_LOG, batch_id):
            return
        spark = txn.spark
        read_extract = make_batch_reader(batch_df)
        extract_dfs = run_concurrently(
            spark,
            schemas.EXTRACTS,
            lambda table: _with_batch_order(read_extract(table), batch_id),
        )
        valid_patents = kept(flag_patents(extract_dfs[RAW_PATENTS], years))
        patent_attrs = materialize(
            clean.extract_patent_attributes(valid_patents), "facts"
        )
        new_patents = insert_new(txn, DELIVERED_PATENTS, patent_attrs)

        def release_extract_rows(extract: Table) -> DataFrame:
            keyed_df = extract_dfs[extract].filter(is_filled("patent_id"))
            return release_matched_rows(
                txn,
                PENDING_TABLES[extract],
                keyed_df,
                DELIVERED_PATENTS,
                new_patents,
                "line_no",
            )

        matched_dfs = run_concurrently(spark, PENDING_TABLES, release_extract_rows)

        def load_table(table: Table) -> tuple[InsertResult, WriteResult]:
            if table == PATENTS:
                return _upsert_patents(txn, patent_attrs, matched_dfs[RAW_CPC])
            source_df = clean.build_tally(matched_dfs.__getitem__, table)
            if table in ORIGIN_TABLES:
                return _upsert_parties(txn, table, materialize(source_df, table.name))
            inserts = insert_new(txn, table, source_df)
            return inserts, WriteResult(inserts.rows.limit(0), 0)

        results = run_concurrently(spark, schemas.STORE_TABLES, load_table).items()
        log_rows = [
            (batch_id, t.name, inserts.inserted, inserts.skipped, n)
            for t, (inserts, (_, n)) in results
        ]
        txn.append(
            DELIVERY_LOG,
            create_local_df(spark, log_rows, DELIVERY_LOG.schema).coalesce(1),
        )
        for summary in schemas.DERIVED_TABLES:
            if not txn.has(summary):
                txn.mark_outdated(summary)
        changed_rows = {
            table: inserts.rows.unionByName(updates.rows)
            for table, (inserts, updates) in results
            if inserts.inserted or updates.row_count
        }
        update_summaries(txn, changed_rows)

    return start_merge_stream(
        warehouse,
        reduce(DataFrame.union, extract_streams),
        "load_delivery",
        merge_batch,
        every,
    )


def _with_batch_order(df: DataFrame, batch_id: int) -> DataFrame:
    """Prefix the source file column with the zero-padded batch ID so rows sort across batches."""
    file_cols = [LINE_FILE] if LINE_FILE in df.columns else []
    return df.withColumn(LINE_FILE, concat_ws("/", lit(f"{batch_id:019d}"), *file_cols))


def _upsert_patents(
    txn: Transaction, patent_attrs: DataFrame, cpc_codes: DataFrame
) -> tuple[InsertResult, WriteResult]:
    """Insert new patents and backfill the section of those whose first CPC code arrived late."""
    sections = materialize(clean.get_first_sections(cpc_codes), "sections")
    late_sections = materialize(
        sections.join(txn.read(UNCODED_PATENTS), "patent_id", "left_semi"), "late-codes"
    )
    inserts = insert_new(txn, PATENTS, patent_attrs.join(sections, "patent_id", "left"))
    txn.append(UNCODED_PATENTS, inserts.rows.join(sections, "patent_id", "left_anti"))
    if late_sections.isEmpty():
        return inserts, WriteResult(inserts.rows.limit(0), 0)
    remove(txn, UNCODED_PATENTS, late_sections.select("patent_id"))
    existing_patents = prefilter_by_keys(
        txn.base.read(PATENTS), late_sections, PATENTS.key
    ).drop("cpc_section")
    return inserts, upsert(
        txn, PATENTS, existing_patents.join(late_sections.dropna(), "patent_id")
    )


def _upsert_parties(
    txn: Transaction, table: Table, source_df: DataFrame
) -> tuple[InsertResult, WriteResult]:
    """Insert new inventors or assignees, and update those streamed from a later source line."""
    origin_table = ORIGIN_TABLES[table]
    key_cols = list(table.key)
    stored_origins = prefilter_by_keys(
        txn.read(origin_table), source_df, key_cols
    ).withColumnRenamed("origin", "noted")
    earlier_rows = materialize(
        source_df.join(stored_origins, key_cols).filter("origin < noted").drop("noted"),
        "earlier",
    )
    inserts = insert_new(txn, table, source_df)
    txn.append(origin_table, source_df.join(inserts.rows, key_cols, "left_semi"))
    if earlier_rows.isEmpty():
        return inserts, WriteResult(inserts.rows.limit(0), 0)
    upsert(txn, origin_table, earlier_rows)
    return inserts, upsert(txn, table, earlier_rows)
