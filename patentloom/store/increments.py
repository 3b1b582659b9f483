"""Update summaries incrementally when the store changes, avoiding a full recompute.

Every summary counts patents, so only patents affected by the changed rows can alter it. These are
counted before and after the transaction, and the delta is applied. Most files are unchanged by a
transaction, so a single scan of each table supplies the rows for both counts.
"""

from collections.abc import Callable, Mapping
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from patentloom import schemas
from patentloom.operators.actions import run_concurrently
from patentloom.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    build_key_prefilter,
)
from patentloom.operators.scratch import materialize, materialize_if_needed
from patentloom.operators.sizes import is_broadcastable
from patentloom.schemas import Table, TableReader
from patentloom.sources.warehouse import Transaction, Snapshot
from patentloom.store.summaries import BUILDERS, rebuild_summaries
from patentloom.store.tables import Store

# Once this fraction of patents is affected, a full recompute is cheaper than computing the delta.
RECOUNT_SHARE = 0.1

# Maps each party table to the table that links it to patents.
_LINK_TABLES = {
    schemas.INVENTORS: schemas.PATENT_INVENTORS,
    schemas.COMPANIES: schemas.PATENT_COMPANIES,
}

_KeyFilter = Callable[[DataFrame, str], DataFrame]


def update_summaries(txn: Transaction, changes: Mapping[Table, DataFrame]) -> None:
    """Update the existing summaries from `changes`, which holds all rows the transaction wrote.

    For deletes, pass the keys of the deleted rows. If any summary is outdated, all are rebuilt.
    """
    summaries = list(filter(txn.has, schemas.DERIVED_TABLES))
    if outdated := list(filter(txn.is_outdated, schemas.DERIVED_TABLES)):
        rebuild_summaries(txn, [*summaries, *outdated])
        return
    changes = {
        table: rows for table, rows in changes.items() if table != schemas.ABSTRACTS
    }
    if not summaries or not changes:
        return
    affected_ids = _affected_ids_if_incremental(txn, changes)
    if affected_ids is None:
        rebuild_summaries(txn, summaries)
        return

    read_affected = _affected_rows_reader(txn, affected_ids)
    before = _store_from_flagged_rows(read_affected, "_before")
    after = _store_from_flagged_rows(read_affected, "_after")
    updated = {
        summary: txn.read(summary)
        .unionByName(BUILDERS[summary](after))
        .unionByName(BUILDERS[summary](before).withColumn("count", -col("count")))
        .groupBy(*[column for column in summary.columns if column != "count"])
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > 0)
        for summary in summaries
    }
    run_concurrently(
        txn.spark, summaries, lambda summary: txn.replace(summary, updated[summary])
    )


def _affected_ids_if_incremental(
    txn: Transaction, changes: Mapping[Table, DataFrame]
) -> DataFrame | None:
    """Return the affected patent ids, or None if a full recompute is cheaper."""
    rebuild_threshold = RECOUNT_SHARE * _row_count(txn.read(schemas.PATENTS))
    if _row_count(changes.get(schemas.PATENTS)) >= rebuild_threshold:
        return None
    affected_ids = materialize(_affected_patent_ids(txn.base, changes), "touched")
    return affected_ids if _row_count(affected_ids) < rebuild_threshold else None


def _row_count(rows: DataFrame | None) -> int:
    """Count rows. Byte sizes would mislead because small incremental files compress poorly."""
    return 0 if rows is None else rows.count()


def _build_id_filter(ids: DataFrame, key: str) -> _KeyFilter:
    """Build a semi-join filter on `ids` that shuffles few non-matching rows."""
    prefilter = build_key_prefilter(ids, [key])

    def filter_by_ids(rows: DataFrame, spread_by: str) -> DataFrame:
        candidates_df = rows if is_broadcastable(ids) else prefilter(rows)
        if spread_by == key:
            # A table's primary key is never skewed.
            return candidates_df.join(ids, key, "left_semi")
        return lookup_join(
            _materialize_subset(candidates_df, rows),
            ids,
            key,
            "left_semi",
            spread_by=spread_by,
        )

    return filter_by_ids


def _materialize_subset(subset_df: DataFrame, table: DataFrame) -> DataFrame:
    """Materialize a subset of a table so that reusing it does not rescan the table."""
    return table if subset_df is table else materialize_if_needed(subset_df, "nearby")


def _affected_patent_ids(
    base: Snapshot, changes: Mapping[Table, DataFrame]
) -> DataFrame:
    def get_affected_rows(table: Table) -> DataFrame:
        if table not in _LINK_TABLES:
            return changes[table]
        # Even a new inventor or company can have existing links that were orphaned until now.
        return _build_id_filter(changes[table], table.key[0])(
            base.read(_LINK_TABLES[table]), "patent_id"
        )

    ids = [get_affected_rows(table).select("patent_id") for table in changes]
    return reduce(DataFrame.union, ids).distinct()


def _affected_rows_reader(txn: Transaction, affected_ids: DataFrame) -> TableReader:
    """Return a reader of affected patents, links and parties, flagged by `_read_with_change_flags`."""
    filter_affected = _build_id_filter(affected_ids, "patent_id")

    @cache
    def read(table: Table) -> DataFrame:
        rows = _read_with_change_flags(txn, table)
        if table in _LINK_TABLES:
            return _materialize_subset(
                prefilter_by_keys(rows, read(_LINK_TABLES[table]), table.key), rows
            )
        return materialize_if_needed(filter_affected(rows, table.key[-1]), table.name)

    return read


def _read_with_change_flags(txn: Transaction, table: Table) -> DataFrame:
    """Read old and new rows, flagging whether each exists `_before` and `_after` the transaction."""

    def add_flags(rows: DataFrame, before: bool, after: bool) -> DataFrame:
        return rows.withColumns({"_before": lit(before), "_after": lit(after)})

    return (
        add_flags(txn.kept_since(txn.base, table), before=True, after=True)
        .union(add_flags(txn.dropped_since(txn.base, table), before=True, after=False))
        .union(add_flags(txn.written_since(txn.base, table), before=False, after=True))
    )


def _store_from_flagged_rows(read_affected: TableReader, flag: str) -> Store:
    """Build a store of the flagged rows. Its cube is computed once and shared across summaries."""

    @cache
    def read(table: Table) -> DataFrame:
        if table == schemas.COUNTRY_CUBE:
            return materialize(BUILDERS[table](Store(read)), table.name)
        return read_affected(table).filter(flag).select(*table.columns)

    return Store(read, summaries=[schemas.COUNTRY_CUBE])
