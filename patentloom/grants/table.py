"""Maintain the warehouse table that holds the latest issue of each grant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from patentloom.grants.parse import issue_order, get_latest_issues
from patentloom.grants.records import offset_file_numbers
from patentloom.operators.joins import prefilter_by_keys
from patentloom.operators.scratch import materialize_if_needed
from patentloom.schemas import GRANTS
from patentloom.sources.warehouse import Transaction, Snapshot
from patentloom.store.merge import upsert


def number_after_stored_files(snapshot: Snapshot, records: DataFrame) -> DataFrame:
    """Offset generated file numbers so that they start after the highest stored `file_no`."""
    if "file_no" in records.columns or not snapshot.has(GRANTS):
        return records
    return offset_file_numbers(
        records, snapshot.read(GRANTS).agg(F.max("file_no")).first()[0] or 0
    )


def merge_grants(transaction: Transaction, flat_records: DataFrame) -> int:
    """Upsert new grants and newer issues of existing grants, and return the upserted row count.

    Issues are compared by `file_no` and `record_no`, so the result is independent of load order.
    """
    incoming = materialize_if_needed(get_latest_issues(flat_records), "grants")
    existing = prefilter_by_keys(transaction.read(GRANTS), incoming, GRANTS.key).select(
        "doc_number", issue_order().alias("stored_issue")
    )
    updates = incoming.join(existing, "doc_number", "left").filter(
        col("stored_issue").isNull() | (issue_order() > col("stored_issue"))
    )
    return upsert(transaction, GRANTS, updates).row_count
