"""Exactly-once `foreachBatch` sink for a warehouse.

Duplicates and late rows can arrive after any delay, so no watermark could safely expire a key. Keys
are therefore tracked in regular tables instead of Spark's state store. Each micro-batch commits its
keys and its output atomically, which makes replaying it after a restart idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from patentloom.operators.scratch import scratch_scope
from patentloom.schemas import Table
from patentloom.sources import files
from patentloom.sources.warehouse import Transaction, Warehouse

BatchMerge = Callable[[Transaction, DataFrame, int], object]

MAX_MERGE_ATTEMPTS = 5
# Each batch adds a directory per table. Without compaction, later batches list and open them all.
BATCHES_PER_COMPACTION = 25


def is_batch_committed(txn: Transaction, log_table: Table, batch_id: int) -> bool:
    """Return whether the micro-batch has already been committed, based on its log entry."""
    return not txn.read(log_table).filter(col("batch_id") == batch_id).isEmpty()


def start_merge_stream(
    warehouse: Warehouse,
    stream: DataFrame,
    name: str,
    merge_batch: BatchMerge,
    every: str | None,
) -> StreamingQuery:
    """Start a query that runs `merge_batch(txn, batch_df, batch_id)` in one transaction per batch.

    `every` is the trigger interval. Without it, the query processes the available files and stops.
    If a concurrent writer commits first, the batch is retried against the new snapshot.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for attempt in range(1, MAX_MERGE_ATTEMPTS + 1):
            try:
                with scratch_scope(warehouse.spark), warehouse.change() as txn:
                    merge_batch(txn, batch_df, batch_id)
                    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                        txn.compact()
                return
            except FileExistsError:
                if attempt == MAX_MERGE_ATTEMPTS:
                    raise

    checkpoint_dir = files.join(warehouse.root, "_checkpoints", name)
    writer = stream.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)
    return writer.trigger(
        **{"processingTime": every} if every else {"availableNow": True}
    ).start()
