"""A catalog copy of the store, bucketed so that joins on `patent_id` avoid a shuffle.

Useful for teams that run many analyses between loads, especially on the abstracts.
"""

from functools import cache

from pyspark.sql import SparkSession

from patentloom.operators.actions import run_concurrently
from patentloom.schemas import STORE_TABLES, Table, TableReader

# A location of the form `catalog:<database>` refers to a bucketed copy.
CATALOG_PREFIX = "catalog:"


def publish_bucketed(
    spark: SparkSession, read: TableReader, database: str, buckets: int
) -> None:
    """Create the six tables, which must not exist yet, with one sorted file per bucket.

    Link tables are bucketed by patent, because inventor and owner ids can be heavily skewed.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])

    def write_table(table: Table) -> None:
        key = table.key[0]
        writer = (
            read(table)
            .repartition(buckets, key)
            .write.bucketBy(buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(f"{database}.{table.name}", "parquet")

    run_concurrently(spark, STORE_TABLES, write_table)


def catalog_reader(spark: SparkSession, database: str) -> TableReader:
    return cache(lambda table: spark.table(f"{database}.{table.name}"))
