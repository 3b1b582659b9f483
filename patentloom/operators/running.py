"""Running sums over groups of any size.

A window over a whole group sorts it in a single task. Here the rows are range-partitioned into
blocks: each block is summed independently, and only the block totals go through a per-group window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id

from patentloom.operators.scratch import materialize


def in_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a `block` number that is non-decreasing in `order_by`, with blocks of similar size.

    The range boundaries come from a sample, so the result is materialized to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "block", spark_partition_id()
    )
    return materialize(partitioned_df, "blocks")


def with_running_sums(
    df: DataFrame,
    sums: Mapping[str, Column],
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each value's inclusive running sum as `<name>` and its group total as `<name>_total`.

    Args:
        df: must have a `block` column that is non-decreasing in `order_by` within a group.
        order_by: the sort columns, which must produce no ties within a group.
        within: the non-null grouping columns; if empty, all rows form one group.
    """
    block_keys = [*within, "block"]
    group_window = Window.partitionBy(*within)
    preceding_blocks = group_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_sums = [F.sum(value).alias(name) for name, value in sums.items()]
    offsets = (
        df.groupBy(*block_keys)
        .agg(*block_sums)
        .select(
            *block_keys,
            *[
                F.sum(name).over(preceding_blocks).alias(f"_before_{name}")
                for name in sums
            ],
            *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sums],
        )
    )
    running_sums = {
        name: coalesce(f"_before_{name}", lit(0)) + F.sum(value).over(block_window)
        for name, value in sums.items()
    }
    summed_df = df.join(offsets, block_keys).withColumns(running_sums)
    return summed_df.drop(*[f"_before_{name}" for name in sums])
