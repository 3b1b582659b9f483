"""Cascading deletes of patents, inventors and owners, including all rows that reference them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from patentloom import schemas
from patentloom.functions.dates import ALL_YEARS, YearRange
from patentloom.operators.actions import run_concurrently
from patentloom.operators.scratch import materialize
from patentloom.schemas import Table
from patentloom.sources.warehouse import Warehouse
from patentloom.store.increments import update_summaries
from patentloom.store.merge import remove

ENTITIES = (schemas.PATENTS, schemas.INVENTORS, schemas.COMPANIES)


def cascade_delete(
    warehouse: Warehouse,
    ids: Mapping[Table, DataFrame],
    keep_years: YearRange = ALL_YEARS,
) -> dict[Table, DataFrame]:
    """Atomically delete from all six tables and update the summaries.

    Deleting a patent cascades to its links and abstract; deleting an inventor or owner cascades to
    its links. Ids missing from their entity table are ignored. Returns the deleted keys per table.

    Args:
        ids: maps any of `ENTITIES` to a DataFrame of the ids to delete.
        keep_years: patents filed outside this range are also deleted; undated ones are retained.
    """
    with warehouse.change() as txn:
        if not txn.has(schemas.PATENTS):
            raise FileNotFoundError(f"{warehouse.root} holds no store")

        def find_ids_to_delete(entity: Table) -> DataFrame:
            stored, (key,) = txn.read(entity), entity.key
            has_date = "filing_date" in stored.columns
            is_expired = (
                ~keep_years.holds_date(col("filing_date")) if has_date else lit(False)
            )
            ids_df = stored.filter(is_expired).select(key)
            if entity in ids:
                ids_df = ids_df.union(
                    stored.select(key).join(ids[entity], key, "left_semi")
                )
            return materialize(ids_df.distinct(), "doomed")

        ids_to_delete = run_concurrently(warehouse.spark, ENTITIES, find_ids_to_delete)

        def delete_rows(table: Table) -> DataFrame:
            key_dfs = [
                ids_to_delete[entity]
                for entity in ENTITIES
                if entity.key[0] in table.key
            ]
            return remove(txn, table, *key_dfs)

        deleted_keys = run_concurrently(
            warehouse.spark, schemas.STORE_TABLES, delete_rows
        )
        update_summaries(
            txn, {t: df for t, df in deleted_keys.items() if txn.has_changed(t)}
        )
    return deleted_keys
