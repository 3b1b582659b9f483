"""Buffer streaming rows until the patent they reference has arrived."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from patentloom.operators.joins import lookup_join, prefilter_by_keys
from patentloom.operators.scratch import materialize
from patentloom.schemas import Table
from patentloom.sources.warehouse import Transaction
from patentloom.store.merge import InsertResult


def release_matched_rows(
    txn: Transaction,
    pending_table: Table,
    batch_df: DataFrame,
    ledger_table: Table,
    new_patents: InsertResult,
    spread_by: str,
) -> DataFrame:
    """Return incoming and pending rows that match a known patent. Only unmatched rows stay pending.

    Args:
        ledger_table: all patents seen so far, including this batch's `new_patents`.
    """

    def flag_matches(df: DataFrame, patents: DataFrame) -> DataFrame:
        match_flags = patents.select("patent_id", lit(True).alias("ready"))
        return lookup_join(df, match_flags, "patent_id", "left", spread_by=spread_by)

    batch_df = batch_df.select(*pending_table.columns)
    flagged_df = flag_matches(
        batch_df, prefilter_by_keys(txn.read(ledger_table), batch_df, ["patent_id"])
    )
    if new_patents.inserted:
        flagged_df = flagged_df.unionByName(
            flag_matches(txn.read(pending_table), new_patents.rows)
        )
    flagged_df = materialize(flagged_df, pending_table.name)
    write = txn.replace if new_patents.inserted else txn.append
    write(pending_table, flagged_df.filter(col("ready").isNull()))
    return flagged_df.filter("ready").drop("ready")
