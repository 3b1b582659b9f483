"""Near-duplicate clustering with a self-join on the Jaccard similarity of word shingles.

1. Documents with the same words are collapsed into one text with a MinHash signature.
2. Texts whose signatures match in a band share an LSH bucket and become candidate pairs.
3. Candidates are pruned by comparing their signatures incrementally (`minhash.BayesianPruner`).
4. Only texts with a remaining candidate are read again for an exact shingle set comparison.
5. Verified pairs (links) are the edges of a graph whose connected components are the clusters.

Steps 3 and 4 run in `tiles`. Bucket sizes and candidate counts are not capped: a large bucket is
split into many tiles. Exact duplicates add no cost, but counting the edges among distinct near
duplicates takes time proportional to the number of edges. Dropping near duplicates needs no counts,
so it skips pairs in large clusters that are already known to be connected (see `crowds`).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from patentloom.llm import crowds, minhash, tiles
from patentloom.llm.arrays import to_binary
from patentloom.llm.workers import ensure_min_partitions, with_text_columns
from patentloom.network.components import label_connected_components
from patentloom.operators.joins import lookup_join
from patentloom.operators.scratch import materialize
from patentloom.operators.sieve import BloomFilter


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity and partitioning settings for the Jaccard self-join.

    Attributes:
        tolerance: a candidate is pruned once its probability of reaching `threshold` is below this.
            With the defaults, the false negative rate is under 1 in 100,000 at the threshold and
            far lower for more similar pairs. Pairs below the threshold are never linked.
        block_texts, block_shingles: target block size, which bounds memory use per task.
        crowd_texts: bucket size above which the skew handling in `crowds` is worth its extra scan.
            Does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7
    block_texts: int = 192
    block_shingles: int = 1 << 17
    crowd_texts: int = 1 << 13

    def cells_for(self, text_count: Column, shingle_count: Column) -> Column:
        """Return the number of verification blocks needed for the given text and shingle counts."""
        return ceil(
            greatest(text_count / self.block_texts, shingle_count / self.block_shingles)
        )


def cluster_near_duplicates(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `class_id`, `n_links`, `class_size` and `kept` flag.

    `n_links` counts the other rows whose similarity to this row meets the threshold. A cluster is a
    connected component of these links. Its smallest id is the `class_id` and is the one kept.

    Matching ignores case and punctuation, and long texts are never truncated. Texts shorter than a
    shingle match only on identical words, and texts without words only on identical characters.
    Null is treated as empty. Repeated rows are linked to each other and share the same `kept` flag.
    Different texts with the same id are separate documents. A null id represents a cluster only if
    it has no non-null id. Other columns are ignored, and empty input produces an empty result.
    """
    return _assign_clusters(docs, config, id_col, text_col, count_all=True).select(
        col("document.id").alias(id_col),
        col("leader.id").alias("class_id"),
        "n_links",
        "class_size",
        (col("document") == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per cluster, as selected by `cluster_near_duplicates`, with all columns."""
    duplicates = materialize(
        _assign_clusters(docs, config, id_col, text_col, count_all=False)
        .filter(col("class_size") > 1)
        .groupBy("document", (col("document") != col("leader")).alias("follows"))
        .count()
        .filter("follows OR count > 1"),
        "surplus",
    )
    bloom_filter = BloomFilter(duplicates, "document")
    keyed_docs = docs.select(struct("*").alias("row"), _document_key(id_col, text_col))
    deduplicated = (
        bloom_filter.passing(keyed_docs, "document")
        .groupBy("document")
        .agg(first("row").alias("row"))
        .join(duplicates, "document", "left")
        .filter("follows IS NOT TRUE")
    )
    return (
        bloom_filter.failing(keyed_docs, "document")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that identifies and orders documents despite null or duplicate ids."""
    return struct(
        isnull(id_col).alias("lacks_id"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    ).alias("document")


def _assign_clusters(
    docs: DataFrame,
    config: JaccardJoinConfig,
    id_col: str,
    text_col: str,
    count_all: bool,
) -> DataFrame:
    """Return each row's `document` key, cluster representative (`leader`) and `class_size`.

    Also returns `n_links`, which is accurate only when `count_all` is true.
    """
    if not 0 < config.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    keyed_docs = ensure_min_partitions(
        docs.select(_document_key(id_col, text_col), col(text_col).alias("text"))
    )
    signatures = materialize(_compute_signatures(keyed_docs, config), "signatures")
    texts = materialize(
        signatures.groupBy("wording")
        .agg(
            F.min("document").alias("document"),
            count("*").alias("copies"),
            *[first(name).alias(name) for name in ("size", "sketch", "high_bytes")],
        )
        .withColumn("node", monotonically_increasing_id()),
        "texts",
    )
    clusters = materialize(
        _summarise_clusters(texts, _links(keyed_docs, texts, config, count_all)),
        "classes",
    )

    members = signatures.select("document", "wording")
    return lookup_join(
        members, clusters, "wording", "left", spread_by="document"
    ).select(
        "document",
        coalesce("leader", "document").alias("leader"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def _compute_signatures(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Replace each text with its shingle hash (`wording`), `size` and low/high MinHash bytes."""

    def hash_batch(texts: pa.Array) -> tuple:
        shingles = minhash.shingle_texts(texts.to_pylist(), config.shingle_words)
        values = minhash.signatures(shingles).ravel()
        offsets = np.arange(len(texts) + 1) * minhash.NUM_HASHES
        return (
            [xxhash.xxh3_128_digest(row) for row in shingles.rows()],
            shingles.lengths(),
            to_binary(values.astype(np.uint8), offsets),
            to_binary((values >> 8).astype(np.uint8), offsets),
        )

    schema = "wording binary, size long, sketch binary, high_bytes binary"
    return with_text_columns(docs, "text", schema, hash_batch).drop("text")


def _links(
    docs: DataFrame, texts: DataFrame, config: JaccardJoinConfig, count_all: bool
) -> DataFrame:
    """Find verified links per tile: all if `count_all`, otherwise enough for the same clusters."""
    pruner = minhash.BayesianPruner(config.threshold, config.tolerance)

    def verify(candidates: DataFrame) -> DataFrame:
        projected = candidates.select(
            "node", "block", "partner_blocks", "document", "copies", "sketch"
        )
        return materialize(
            _verify_candidates(
                docs, materialize(projected, "requests"), config, pruner
            ),
            "links",
        )

    buckets, memberships = _find_shared_buckets(texts, config)
    is_skewed = col("texts") > config.crowd_texts
    if count_all or buckets.filter(is_skewed).isEmpty():
        return verify(
            _prune_candidates(
                crowds.with_empty_cores(memberships), texts, config, pruner
            )
        )

    memberships = materialize(memberships, "seats")
    initial_links = verify(
        crowds.assign_initial_block_pairs(
            memberships.filter(is_skewed), texts, config.cells_for
        )
    )
    components = (
        _label_components(initial_links)
        .join(texts, "node")
        .select("node", "label", "size")
    )
    memberships = crowds.with_core_membership(
        memberships, materialize(components, "connected")
    )
    return initial_links.union(
        verify(_prune_candidates(memberships, texts, config, pruner))
    )


def _find_shared_buckets(
    texts: DataFrame, config: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the LSH buckets with multiple texts, and a membership row for each `node` in them."""
    band_width = minhash.rows_per_band(config.threshold)
    starts_expr = f"explode(sequence(1, {minhash.NUM_HASHES - band_width + 1}, {band_width})) AS start"
    band_expr = (
        f"substr(sketch, start, {band_width}), substr(high_bytes, start, {band_width})"
    )
    memberships = texts.selectExpr("*", starts_expr).selectExpr(
        "node", "size", f"xxhash64(start, {band_expr}) AS bucket"
    )
    buckets = materialize(
        memberships.groupBy("bucket")
        .agg(count("*").alias("texts"), F.sum("size").alias("shingles"))
        .filter(col("texts") > 1),
        "buckets",
    )
    prefiltered = BloomFilter(buckets, "bucket").passing(
        memberships.drop("size"), "bucket"
    )
    return buckets, lookup_join(
        prefiltered, buckets, "bucket", spread_by="node", keys_like=memberships
    )


def _prune_candidates(
    memberships: DataFrame,
    texts: DataFrame,
    config: JaccardJoinConfig,
    pruner: minhash.BayesianPruner,
) -> DataFrame:
    """Return the texts that still have candidates after pruning, with those candidates' cells.

    A cell is a text's verification block, a partition of its largest bucket. Similar texts usually
    share that bucket, so their shingles are shuffled once rather than once per band. A bucket's
    core blocks are numbered after its non-core blocks and are paired only with those.
    """
    text_hash = xxhash64("wording")
    largest_bucket = array_max("buckets")
    subset_size = when(
        largest_bucket["in_core"], largest_bucket["core_texts"]
    ).otherwise(largest_bucket["texts"] - largest_bucket["core_texts"])
    cell_idx = pmod(
        text_hash, config.cells_for(subset_size, largest_bucket["shingles"])
    )

    in_core = col("in_core")
    num_core_blocks = ceil(col("core_texts") / config.block_texts)
    num_non_core_blocks = ceil((col("texts") - col("core_texts")) / config.block_texts)
    block_idx = when(
        in_core, num_non_core_blocks + pmod(text_hash, num_core_blocks)
    ).otherwise(pmod(text_hash, num_non_core_blocks))
    partner_indices = sequence(
        lit(0).cast("long"),
        when(in_core, num_non_core_blocks).otherwise(
            num_non_core_blocks + num_core_blocks
        )
        - 1,
    )
    membership = struct("texts", "shingles", "bucket", "core_texts", "in_core")
    block_assignments = (
        memberships.filter(col("core_texts") < col("texts"))
        .groupBy("node")
        .agg(collect_list(membership).alias("buckets"))
        .join(texts, "node")
        .withColumn(
            "cell",
            xxhash64(largest_bucket["bucket"], largest_bucket["in_core"], cell_idx),
        )
        .select("node", "cell", "sketch", "wording", inline("buckets"))
        .select(
            "node",
            "cell",
            "sketch",
            xxhash64("bucket", block_idx).alias("block"),
            transform(partner_indices, lambda idx: xxhash64("bucket", idx)).alias(
                "partner_blocks"
            ),
        )
    )
    candidate_cells = tiles.tiled(block_assignments).mapInArrow(
        partial(tiles.promising_cells, pruner),
        "node long, cell long, partner_cells array<long>",
    )
    partner_cells = array_distinct(flatten(collect_set("partner_cells")))
    return (
        candidate_cells.groupBy("node")
        .agg(first("cell").alias("block"), partner_cells.alias("partner_blocks"))
        .join(texts.select("node", "document", "copies", "sketch"), "node")
    )


def _verify_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    config: JaccardJoinConfig,
    pruner: minhash.BayesianPruner,
) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> tuple:
        return (
            to_binary(
                *minhash.build_shingle_sets(texts.to_pylist(), config.shingle_words)
            ),
        )

    candidate_docs = (
        BloomFilter(candidates, "document")
        .passing(docs, "document")
        .dropDuplicates(["document"])
        .join(candidates, "document")
    )
    shingle_sets = with_text_columns(
        candidate_docs, "text", "shingles binary", shingle_batch
    ).drop("document", "text")
    return tiles.tiled(shingle_sets).mapInArrow(
        partial(tiles.verified_links, pruner, config.threshold),
        "node long, links long, root long",
    )


def _label_components(links: DataFrame) -> DataFrame:
    """Return each linked `node` with its `links` count and connected component `label`.

    Each tile has already computed its local components. Only the roots assigned to the same text
    by different tiles still need to be connected, which is a much smaller graph.
    """
    linked_nodes = links.groupBy("node").agg(
        F.sum("links").alias("links"),
        F.min("root").alias("root"),
        collect_set("root").alias("roots"),
    )
    edges = (
        linked_nodes.selectExpr("root AS src", "explode(roots) AS dst")
        .filter("src != dst")
        .distinct()
    )
    labels = label_connected_components(edges).withColumnRenamed("node", "root")
    return lookup_join(
        linked_nodes.drop("roots"), labels, "root", "left", spread_by="node"
    ).select("node", "links", coalesce("label", "root").alias("label"))


def _summarise_clusters(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_links`, `leader` and `class_size` for each `wording` with duplicates or links."""
    members = materialize(
        texts.join(_label_components(links), "node", "left")
        .select(
            "wording",
            "document",
            "copies",
            coalesce("label", "node").alias("label"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        .filter(col("n_links") > 0),
        "related",
    )
    cluster_stats = members.groupBy("label").agg(
        F.min("document").alias("leader"), F.sum("copies").alias("class_size")
    )
    return lookup_join(members, cluster_stats, "label", spread_by="wording").select(
        "wording", "n_links", "leader", "class_size"
    )
