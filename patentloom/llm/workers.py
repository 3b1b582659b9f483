"""Helpers for running NumPy code over a text column in Spark's Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextvars import Context
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patentloom.llm.arrays import batch_by_size
from patentloom.operators.batches import limit_arrow_batch_size
from patentloom.operators.scratch import scratch_folder
from patentloom.operators.sizes import input_bytes
from patentloom.sources import files

SLICE_BYTES = 1 << 20
# Even an empty text uses memory, so this per-row overhead also caps the rows in a slice.
_ROW_BYTES = 512
# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch of texts into slices of roughly equal byte size."""
    return batch_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, target_bytes)


def with_text_columns(
    df: DataFrame,
    text: Column | str,
    schema: str,
    compute: Callable[[pa.Array], tuple],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, replacing existing columns with the same names.

    `compute` takes a slice of non-null texts and returns one array per new column. Only the text
    column is serialized to Python, and only the new columns are returned to the JVM.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        struct_arrays = [
            pa.record_batch(
                list(compute(texts[row_slice])), schema=arrow_schema
            ).to_struct_array()
            for row_slice in slice_by_bytes(texts, slice_bytes)
        ]
        return pa.concat_arrays(struct_arrays)

    result = compute_columns(text_or_empty(text))
    return df.withColumns({name: result[name] for name in spark_schema.names})


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition the input only if it has too few splits to use all cores in the cluster."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if input_bytes(df) < cores * _MIN_SPLIT_BYTES else df


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors, even if it is not installed there.

    Also limits the size of the Arrow batches sent to Python workers.
    """
    limit_arrow_batch_size(spark)
    _distribute_package_once(spark.sparkContext)


@cache
def _distribute_package_once(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    # Write the archive outside any scratch scope so executors added later can still fetch it.
    path = files.join(
        Context().run(scratch_folder, spark, "code"), f"{package_dir.name}-code.zip"
    )
    files.write_bytes_atomic(spark, path, archive.getvalue())
    context.addPyFile(files.qualify_path(spark, path))
