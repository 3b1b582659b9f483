"""Access to the store's tables, independent of the storage backend."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from patentloom import schemas
from patentloom.operators.scratch import scratch_folder
from patentloom.schemas import Table, TableReader
from patentloom.sources import files, versions
from patentloom.sources.parquet import folder_reader, table_path
from patentloom.sources.warehouse import Warehouse
from patentloom.store.bucketed import CATALOG_PREFIX, catalog_reader


@dataclass(frozen=True)
class Store:
    """The input tables for every analysis, opened lazily.

    Where possible, analyses read the precomputed `summaries` instead of counting patents.
    """

    read: TableReader
    summaries: Collection[Table] = ()

    @classmethod
    def of(cls, tables: Mapping[Table, DataFrame]) -> Self:
        return cls(tables.__getitem__)

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Self:
        snapshot = warehouse.snapshot()
        return cls(
            cache(snapshot.read), list(filter(snapshot.has, schemas.DERIVED_TABLES))
        )

    @property
    def patents(self) -> DataFrame:
        return self.read(schemas.PATENTS)

    @property
    def inventors(self) -> DataFrame:
        return self.read(schemas.INVENTORS)

    @property
    def companies(self) -> DataFrame:
        return self.read(schemas.COMPANIES)

    @property
    def patent_inventors(self) -> DataFrame:
        return self.read(schemas.PATENT_INVENTORS)

    @property
    def patent_companies(self) -> DataFrame:
        return self.read(schemas.PATENT_COMPANIES)

    @property
    def abstracts(self) -> DataFrame:
        return self.read(schemas.ABSTRACTS)


def open_store(spark: SparkSession, location: str) -> Store:
    """Open a bucketed copy, a versioned warehouse, or a folder of `<table>.parquet`."""
    if location.startswith(CATALOG_PREFIX):
        return Store(catalog_reader(spark, location.removeprefix(CATALOG_PREFIX)))
    if versions.get_latest_version(spark, location).paths:
        return Store.from_warehouse(Warehouse(spark, location))
    return Store(folder_reader(spark, location))


def create_writable_copy(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Warehouse:
    """Shallow-clone a warehouse or a folder of `<table>.parquet` into a warehouse at `root`.

    Source files are shared and never copied or modified. A warehouse that already contains a store
    is returned unchanged. Without a `root`, the clone lasts only until the application exits.
    """
    warehouse = Warehouse(spark, root or scratch_folder(spark, "store"))
    published_paths = versions.get_latest_version(spark, data_dir).paths
    with warehouse.change() as txn:
        if not any(map(txn.has, schemas.STORE_TABLES)):
            for table in schemas.STORE_TABLES:
                paths = published_paths.get(table.name, [table_path(data_dir, table)])
                if files.exists(spark, paths[0]):
                    txn.adopt(table, *paths)
    return warehouse
