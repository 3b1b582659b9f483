"""Skew handling for oversized LSH buckets, for joins that need clusters but not every edge.

Each text in an oversized bucket is first compared with a bounded number of others, which connects
most of a near-duplicate cluster. A bucket's largest connected component is its core. More edges
within the core cannot change the clusters, so only non-core texts are then compared with every
member of the bucket.

A membership row maps a text (`node`) to a `bucket` and carries the bucket's `texts` and `shingles`
counts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from patentloom.operators.joins import lookup_join
from patentloom.operators.scratch import materialize

# Pairing a text in two of its buckets also connects components across those buckets.
_MAX_PAIRING_BUCKETS = 2


def assign_initial_block_pairs(
    skewed_memberships: DataFrame,
    texts: DataFrame,
    count_blocks: Callable[[Column, Column], Column],
) -> DataFrame:
    """Assign each text a `block` and up to three `partner_blocks` in each of its largest buckets.

    A bucket's blocks form a binary tree, and each block is paired with its parent and children.
    """
    buckets_by_size = sort_array(collect_list(struct("texts", "bucket")), asc=False)
    bucketed_texts = materialize(
        skewed_memberships.groupBy("node")
        .agg(
            F.slice(buckets_by_size["bucket"], 1, _MAX_PAIRING_BUCKETS).alias("buckets")
        )
        .select("node", explode("buckets").alias("bucket"))
        .join(texts, "node"),
        "guests",
    )
    block_counts = bucketed_texts.groupBy("bucket").agg(
        count_blocks(count("*"), F.sum("size")).alias("cells")
    )
    block_idx = pmod(xxhash64("wording", "bucket"), "cells")
    neighbors = array_distinct(
        array(shiftright(block_idx, 1), 2 * block_idx, 2 * block_idx + 1)
    )
    valid_neighbors = F.filter(neighbors, lambda idx: idx < col("cells"))
    return lookup_join(bucketed_texts, block_counts, "bucket", spread_by="node").select(
        *texts.columns,
        xxhash64("bucket", block_idx).alias("block"),
        transform(valid_neighbors, lambda idx: xxhash64("bucket", idx)).alias(
            "partner_blocks"
        ),
    )


def with_core_membership(memberships: DataFrame, components: DataFrame) -> DataFrame:
    """Add the bucket's core size as `core_texts` and an `in_core` flag for each text.

    `shingles` becomes the total for the text's own subset of the bucket: core or non-core.

    Args:
        components: the `size` and component `label` of each `node` that has an edge so far.
    """
    labelled = memberships.join(components, "node", "left")
    cores = materialize(
        labelled.filter(col("label").isNotNull())
        .groupBy("bucket", "label")
        .agg(count("*").alias("texts"), F.sum("size").alias("shingles"))
        .groupBy("bucket")
        .agg(F.max(struct("texts", "shingles", "label")).alias("core")),
        "cores",
    )
    in_core = coalesce(col("label") == col("core.label"), lit(False))
    core_shingles = coalesce("core.shingles", lit(0))
    return lookup_join(
        labelled, cores, "bucket", "left", spread_by="node", keys_like=memberships
    ).select(
        "node",
        "bucket",
        "texts",
        when(in_core, core_shingles)
        .otherwise(col("shingles") - core_shingles)
        .alias("shingles"),
        coalesce("core.texts", lit(0)).alias("core_texts"),
        in_core.alias("in_core"),
    )


def with_empty_cores(memberships: DataFrame) -> DataFrame:
    """Add the `with_core_membership` columns with empty cores, so all pairs are compared."""
    return memberships.withColumns({"core_texts": lit(0), "in_core": lit(False)})
