"""Deduplicate rows by key using an explicit ordering.

Both operators are aggregations, so duplicates of a hot key are combined before the shuffle.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, max_by, min_by, struct

from patentloom.functions.text import is_filled


def has_key(key: Sequence[str]) -> Column:
    """Return true where none of the key's string columns is null or empty."""
    return reduce(lambda left, right: left & right, map(is_filled, key))


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Column | str,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the lowest `order` per key; `count_as` adds a per-key row count column."""
    return _deduplicate_by_key(
        rows, key, lambda values: min_by(values, order), count_as
    )


def last_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Column | str,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the highest `order` per key; `count_as` adds a per-key row count column."""
    return _deduplicate_by_key(
        rows, key, lambda values: max_by(values, order), count_as
    )


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    agg_func: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    values = struct(*[column for column in rows.columns if column not in key])
    count_cols = [count_as] if count_as else []
    deduplicated = rows.groupBy(*key).agg(
        agg_func(values).alias("_chosen"),
        *[count("*").alias(name) for name in count_cols],
    )
    columns = [
        column if column in key else f"_chosen.{column}" for column in rows.columns
    ]
    return deduplicated.select(*columns, *count_cols)
