"""Deterministic, bounded sampling of labelled rows for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a reproducible, hash-based sample of at most `limit` distinct rows.

    Rows are pre-filtered before the shuffle, so the single task that applies the final limit
    receives little more than `limit` rows, regardless of the number of partitions.
    """
    sample_key = draw(*df.columns)
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return df.filter(sample_key < fraction).distinct().orderBy(sample_key).limit(limit)
