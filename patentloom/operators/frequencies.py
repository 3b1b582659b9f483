"""Item frequency counts for array columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    posexplode_outer,
    size,
)


def item_counts(
    df: DataFrame, items: Column | str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each `item`'s total `occurrences` and the `rows` containing it, in one aggregation.

    Each array is concatenated with its distinct items before exploding. The first part counts
    occurrences and the second counts rows, which avoids shuffling a row id.
    """
    is_occurrence = col("place") < col("length")
    combined_items = concat("items", array_distinct("items")).alias("listed")
    return (
        df.select(*group_cols, items)
        .toDF(*group_cols, "items")
        .select(*group_cols, size("items").alias("length"), combined_items)
        .select(
            *group_cols, "length", posexplode_outer("listed").alias("place", "item")
        )
        .groupBy(*group_cols, "item")
        .agg(
            count_if(is_occurrence).alias("occurrences"),
            count_if(~is_occurrence).alias("rows"),
        )
        .filter(col("rows") > 0)
    )
