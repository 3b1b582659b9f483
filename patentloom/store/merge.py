"""Idempotent inserts, upserts and deletes by key for warehouse tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from patentloom.operators.dedupe import has_key
from patentloom.operators.joins import lookup_join, prefilter_by_keys
from patentloom.operators.scratch import materialize
from patentloom.schemas import Table
from patentloom.sources.warehouse import FILE_PATH, Transaction, WriteResult

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class InsertResult:
    """The result of `insert_new`: the new `rows` and the inserted and skipped counts."""

    rows: DataFrame
    inserted: int
    skipped: int


def insert_new(
    txn: Transaction, table: Table, source_df: DataFrame, allow_empty_keys: bool = False
) -> InsertResult:
    """Append source rows whose key is non-empty and not yet stored. Existing rows are unchanged.

    `source_df` must be unique by key. If it has a `lines` column with the number of input lines
    per row, the duplicate lines also count as skipped.
    """
    has_valid_key = lit(True) if allow_empty_keys else has_key(table.key)
    line_count = col("lines") if "lines" in source_df.columns else lit(1)
    matching_keys = prefilter_by_keys(
        txn.read(table).select(*table.key), source_df, table.key
    ).alias("stored")
    for column in table.key:
        matching_keys = matching_keys.filter(
            col(f"stored.{column}") == col(f"offered.{column}").outer()
        )

    # Observe after the key comparison, in the write stage, so the count stays exact on task retries.
    observation = Observation()
    new_df = (
        source_df.alias("offered")
        .withColumn("_stored", matching_keys.exists())
        .observe(observation, coalesce(F.sum(line_count), lit(0)).alias("offered"))
        .filter(~col("_stored") & has_valid_key)
    )
    inserted_df, inserted = txn.append(table, new_df)
    skipped = observation.get["offered"] - inserted
    logger.info("%s: inserting %d rows, skipping %d", table.name, inserted, skipped)
    return InsertResult(inserted_df, inserted, skipped)


def upsert(txn: Transaction, table: Table, source_df: DataFrame) -> WriteResult:
    """Insert the source rows, fully replacing any existing row with the same key.

    The key must be a single column that is unique in `source_df`. Only files containing a replaced
    row are rewritten.
    """
    previous_paths = txn.paths.get(table.name, [])
    result = txn.append(table, source_df)
    if result.row_count and previous_paths:
        new_folder, txn.paths[table.name] = txn.paths[table.name][-1], previous_paths
        remove(txn, table, result.rows.select(*table.key))
        txn.paths[table.name] = [*txn.paths[table.name], new_folder]
    return result


def remove(txn: Transaction, table: Table, *id_sets: DataFrame) -> DataFrame:
    """Delete the rows that match any of the `id_sets`, and return their distinct keys.

    Each set must contain distinct values of a single table column. Only files containing a
    matching row are rewritten.
    """

    def flag_matches(df: DataFrame) -> DataFrame:
        df = df.withColumns({"_spread": xxhash64(*table.key), "_matches": lit(False)})
        for ids in id_sets:
            (column,) = ids.columns
            lookup_df = ids.withColumn("_hit", lit(True))
            df = lookup_join(
                df, lookup_df, column, "left", spread_by="_spread", keys_like=target_df
            )
            df = df.withColumn("_matches", coalesce("_hit", "_matches")).drop("_hit")
        return df

    target_df = txn.read(table)
    if not txn.has(table):
        return target_df.select(*table.key)
    keys_with_file = target_df.select(*table.key, col(FILE_PATH).alias("_file"))
    matched_df = materialize(
        flag_matches(keys_with_file).filter("_matches").select(*keys_with_file.columns),
        "removed",
    )
    if affected_files := [
        uri for (uri,) in matched_df.select("_file").distinct().collect()
    ]:
        affected_df = target_df.filter(col(FILE_PATH).isin(affected_files))
        retained_df = flag_matches(affected_df).filter(~col("_matches"))
        txn.write(table, retained_df, keep=txn.retire(table, affected_files))
    return matched_df.select(*table.key).distinct()
