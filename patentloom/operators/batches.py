"""Arrow batch size limits for Python workers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 8 MiB, unless a limit is already configured.

    Each batch is copied several times in transit, outside the heap that Spark manages.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 1 MiB, overriding the session configuration.

    Use this for row-by-row processing, which gains nothing from larger batches.
    On exit, the limit reverts to the one determined by `limit_arrow_batch_size`.
    """
    limit_arrow_batch_size(spark)
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_KEY)
    spark.conf.set(_MAX_BATCH_BYTES_KEY, "1m")
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, previous_limit)
