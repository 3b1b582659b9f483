"""Parquet tables with atomic multi-table commits.

Spark's writers cannot commit several tables at once, and an overwrite deletes the old rows before
the new ones exist. Every write therefore goes to a new folder, and a version file, published last,
lists the paths that make up each table. Data is never modified or deleted in place.

The version file lists folders. When a file's rows are rewritten, a tombstone for that file is
listed as well, until every file in the folder is tombstoned and the folder is dropped from the list.
"""

import posixpath
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote, urlparse

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from patentloom.operators.actions import run_and_count, create_local_df
from patentloom.operators.scratch import drop_materialized, materialize
from patentloom.operators.sizes import is_broadcastable
from patentloom.schemas import GRANTS, STORE_TABLES, Table
from patentloom.sources import files, versions

FILE_PATH = "_metadata.file_path"
_TOMBSTONE_PREFIX = "retired "
_TABLES_BY_NAME = {table.name: table for table in (*STORE_TABLES, GRANTS)}


class WriteResult(NamedTuple):
    """The written rows, read back from their files, and the row count."""

    rows: DataFrame
    row_count: int


class Snapshot:
    """A point-in-time view of the warehouse tables."""

    def __init__(self, spark: SparkSession, paths: dict[str, list[str]]) -> None:
        self.spark = spark
        self.paths = paths

    def has(self, table: Table) -> bool:
        return bool(self.paths.get(table.name))

    def is_outdated(self, table: Table) -> bool:
        """Return whether a derived table is tracked but must be recomputed before use."""
        return self.paths.get(table.name) == []

    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame with its schema if it was never written."""
        return self._rows_in(self.paths.get(table.name, []), table)

    def written_since(self, base: "Snapshot", table: Table) -> DataFrame:
        """Return the new and rewritten rows in folders added since the `base` snapshot."""
        base_folders, _ = _split_folders_and_tombstones(base.paths.get(table.name, []))
        paths = [
            path for path in self.paths.get(table.name, []) if path not in base_folders
        ]
        return self._rows_in(paths, table)

    def kept_since(self, base: "Snapshot", table: Table) -> DataFrame:
        """Return the rows in files shared by both snapshots."""
        base_folders, _ = _split_folders_and_tombstones(base.paths.get(table.name, []))
        paths = self.paths.get(table.name, [])
        retained_paths = [
            path
            for path in paths
            if path in base_folders or path.startswith(_TOMBSTONE_PREFIX)
        ]
        return self._rows_in(retained_paths, table)

    def dropped_since(self, base: "Snapshot", table: Table) -> DataFrame:
        """Return the deleted and rewritten rows in files removed since the `base` snapshot."""
        base_folders, base_tombstones = _split_folders_and_tombstones(
            base.paths.get(table.name, [])
        )
        folders, tombstones = _split_folders_and_tombstones(
            self.paths.get(table.name, [])
        )
        base_locations = set(map(_folder_location, base_folders))
        paths = [path for path in base.paths.get(table.name, []) if path not in folders]
        for uri in sorted(set(tombstones) - set(base_tombstones)):
            if posixpath.dirname(_location(uri)) in base_locations:
                paths.append(files.escape_glob(unquote(uri)))
        return self._rows_in(paths, table)

    def _rows_in(self, paths: list[str], table: Table) -> DataFrame:
        folders, _ = _split_folders_and_tombstones(paths)
        if not folders:
            return create_local_df(self.spark, [], table.schema)
        return _scan_active_files(self.spark.read.schema(table.schema), paths)


class Transaction(Snapshot):
    """Uncommitted writes on top of `base`. Each table may be written from its own thread."""

    def __init__(
        self, spark: SparkSession, paths: dict[str, list[str]], root: str
    ) -> None:
        super().__init__(spark, dict(paths))
        self.base = Snapshot(spark, paths)
        self._root = root

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        return self.write(table, df, keep=self.paths.get(table.name, []))

    def replace(self, table: Table, df: DataFrame) -> WriteResult:
        return self.write(table, df, keep=[])

    def write(self, table: Table, df: DataFrame, keep: list[str]) -> WriteResult:
        """Write `df` to the table, retaining only the existing paths listed in `keep`."""
        path = files.join(self._root, table.name, uuid.uuid4().hex)
        df = staged_df = df.to(table.schema)
        if table.order and not is_broadcastable(df):
            # Range partitioning samples the input in an extra pass; materialize to compute it once.
            staged_df = materialize(df, "unsorted")
            is_small = is_broadcastable(staged_df)
            df = (
                staged_df.coalesce(1)
                if is_small
                else staged_df.repartitionByRange(*table.order)
            )
        if table.order:
            df = df.sortWithinPartitions(*table.order)
        row_count = run_and_count(df, lambda output_df: output_df.write.parquet(path))
        drop_materialized(staged_df)
        self.paths[table.name] = keep if keep and not row_count else [*keep, path]
        return WriteResult(
            self.spark.read.schema(table.schema).parquet(path), row_count
        )

    def retire(self, table: Table, file_uris: Collection[str]) -> list[str]:
        """Return the paths to `keep` for a write that replaces `file_uris` (`FILE_PATH` values)."""
        folders, tombstones = _split_folders_and_tombstones(self.paths[table.name])
        tombstones_by_location = defaultdict(set)
        for uri in (*tombstones, *file_uris):
            for location in (_location(uri), posixpath.dirname(_location(uri))):
                tombstones_by_location[location].add(uri)
        keep = []
        for folder in folders:
            removed_uris = tombstones_by_location[_folder_location(folder)]
            names = files.list_names(self.spark, folder) if removed_uris else []
            if not removed_uris or len(removed_uris) < sum(
                not name.startswith(("_", ".")) for name in names
            ):
                keep += [
                    folder,
                    *sorted(_TOMBSTONE_PREFIX + uri for uri in removed_uris),
                ]
        return keep

    def mark_outdated(self, table: Table) -> None:
        self.paths[table.name] = []

    def has_changed(self, table: Table) -> bool:
        return self.paths.get(table.name) != self.base.paths.get(table.name)

    def adopt(self, table: Table, *paths: str) -> None:
        """Initialize the table from existing Parquet data, which is never copied or modified."""
        self.paths[table.name] = [
            (
                path
                if path.startswith(_TOMBSTONE_PREFIX)
                else files.qualify_path(self.spark, path)
            )
            for path in paths
        ]

    def compact(self, small_bytes: int = 128 << 20) -> None:
        """Compact each table's folders smaller than `small_bytes` into a single folder."""
        for name, paths in list(self.paths.items()):
            folders, tombstones = _split_folders_and_tombstones(paths)
            small_folders = [
                path for path in folders if files.size(self.spark, path) < small_bytes
            ]
            if len(small_folders) > 1:
                table = _TABLES_BY_NAME.get(name) or Table(
                    name,
                    (),
                    self.spark.read.parquet(*small_folders, mergeSchema=True).schema,
                )
                tombstone_entries = [_TOMBSTONE_PREFIX + uri for uri in tombstones]
                df = _scan_active_files(
                    self.spark.read.schema(table.schema),
                    [*small_folders, *tombstone_entries],
                )
                self.paths[name] = [path for path in paths if path not in small_folders]
                self.write(table, df.hint("rebalance"), keep=self.retire(table, ()))


class Warehouse:
    """A folder of tables with a history of published versions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def snapshot(self) -> Snapshot:
        return Snapshot(
            self.spark, versions.get_latest_version(self.spark, self.root).paths
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits all writes on exit, or none if the block raises."""
        base = versions.get_latest_version(self.spark, self.root)
        txn = Transaction(self.spark, base.paths, self.root)
        yield txn
        if txn.paths != base.paths:
            versions.publish(self.spark, self.root, base.number + 1, txn.paths)


def _split_folders_and_tombstones(paths: list[str]) -> tuple[list[str], list[str]]:
    """Split a table's paths into folders and tombstoned file URIs."""
    tombstones = [
        path.removeprefix(_TOMBSTONE_PREFIX)
        for path in paths
        if path.startswith(_TOMBSTONE_PREFIX)
    ]
    return [
        path for path in paths if not path.startswith(_TOMBSTONE_PREFIX)
    ], tombstones


def _scan_active_files(reader: DataFrameReader, paths: list[str]) -> DataFrame:
    """Read the active files. Spark uses the path filter to prune tombstoned files from the scan."""
    folders, tombstones = _split_folders_and_tombstones(paths)
    df = reader.parquet(*folders)
    return df.filter(~col(FILE_PATH).isin(tombstones)) if tombstones else df


def _location(uri: str) -> str:
    return unquote(urlparse(uri).path)


def _folder_location(folder: str) -> str:
    return _location(quote(folder, safe="/:"))
