"""Exact stratified sampling without sorting a whole stratum."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from patentloom.operators.joins import lookup_join
from patentloom.operators.scratch import materialize, materialize_if_needed

BLOCK_BITS = 16


def flag_stratified(
    df: DataFrame, stratum: str, key: str, fraction: float, seed: int
) -> DataFrame:
    """Add a `sampled` flag that is true for `fraction` of each stratum, to the nearest row.

    The rows with the lowest hashes of their unique `key` are selected, so the sample does not
    depend on row order. A histogram of the leading hash bits identifies the block in which the
    sample size is reached, and only that block is ranked to find the cutoff hash.
    """
    sort_key = struct(xxhash64(lit(seed), key).alias("hash"), key)
    block = shiftright(sort_key["hash"], 64 - BLOCK_BITS).alias("block")
    hashed_df = df.select(stratum, sort_key.alias("draw"), block)

    stratum_window = Window.partitionBy(stratum)
    sample_size = F.round(F.sum("count").over(stratum_window) * fraction)
    preceding_count = F.sum("count").over(stratum_window.orderBy("block")) - col(
        "count"
    )
    cutoff_blocks = (
        hashed_df.groupBy(stratum, "block")
        .count()
        .withColumn("still_needed", sample_size - preceding_count)
        .filter(col("still_needed").between(1, col("count")))
    )
    cutoff_keys = (
        hashed_df.join(
            materialize_if_needed(cutoff_blocks, "last-blocks"), [stratum, "block"]
        )
        .withColumn("place", row_number().over(stratum_window.orderBy("draw")))
        .filter(col("place") == col("still_needed"))
        .select(stratum, col("draw").alias("last_draw"))
    )
    is_sampled = coalesce(sort_key <= col("last_draw"), lit(False))
    cutoffs = materialize(cutoff_keys, "last-draws")
    return lookup_join(df, cutoffs, stratum, "left", spread_by=key).select(
        *df.columns, is_sampled.alias("sampled")
    )
