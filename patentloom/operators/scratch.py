"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators.sizes import is_broadcastable
from patentloom.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new folder that lasts until the enclosing `scratch_scope` or application ends."""
    return _new_folder(spark, label).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch tables created within this context on exit.

    Long-running applications, especially streams, would otherwise fill the checkpoint folder.
    """
    folder = files.TemporaryFolder(spark, _checkpoint_folder(spark), "patentloom-scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, label: str, replacing: DataFrame | None = None
) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that reads it.

    Args:
        replacing: a previous iteration's table, dropped once the new one is written.
    """
    spark = rows.sparkSession
    folder = _new_folder(spark, label)
    rows.write.mode("append").parquet(folder.path)
    table = spark.read.schema(rows.schema).parquet(folder.path)
    _folders[table] = folder
    if replacing is not None:
        drop_materialized(replacing)
    return table


def drop_materialized(table: DataFrame) -> None:
    """Delete the files of a table returned by `materialize`. No-op for any other DataFrame."""
    if folder := _folders.pop(table, None):
        folder.remove()


def materialize_if_needed(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a reused DataFrame, unless its input is so small that recomputing is cheaper."""
    return rows if is_broadcastable(rows) else materialize(rows, label)


def _new_folder(spark: SparkSession, label: str) -> files.TemporaryFolder:
    parent = _scope.get() or _checkpoint_folder(spark)
    return files.TemporaryFolder(
        spark, parent, f"patentloom-{label}", nested=bool(_scope.get())
    )


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
