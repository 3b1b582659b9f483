"""Detect benchmark contamination in training documents.

Every item-sized window of every document gets a SimHash fingerprint. Windows within a Hamming
radius of an item's fingerprint are verified by weighted shingle overlap. Items are broadcast in
bounded blocks, and the documents are scanned once per block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode_outer,
    greatest,
    length,
    md5,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
)

from patentloom.llm.item_index import ItemIndex, MatchConfig, WordWeights
from patentloom.llm.simhash import MAX_WEIGHT
from patentloom.llm.words import word_hashes
from patentloom.llm.workers import (
    ensure_min_partitions,
    text_or_empty,
    with_text_columns,
)
from patentloom.operators.joins import lookup_join
from patentloom.operators.scratch import materialize

# At the default radius, the index for a block of this size uses less than 100 MB.
BLOCK_ITEMS, BLOCK_CHARS = 10_000, 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    block_items: int = BLOCK_ITEMS,
    text_col: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag, the sorted matching `item_ids` and their maximum `similarity`.

    Matching ignores case and punctuation, and long texts are never truncated. Null or empty texts
    are uncontaminated, with no ids and similarity 0, as are all texts if the benchmark is empty.
    Items without words never match, and items shorter than a shingle only match verbatim. Matching
    ids are deduplicated, and a null id is retained. Returns one row per input row, replacing any
    existing columns with the output names.

    Args:
        benchmark: benchmark items with an integer `item_id` column and a `text` column.
    """
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty("text").alias("text")
    )
    items = items.distinct()
    weights = _compute_word_weights(items)

    new_cols = ("contaminated", "item_ids", "similarity")
    other_cols = [col("row")[name].alias(name) for name in docs.drop(*new_cols).columns]
    input_df = ensure_min_partitions(docs).select(
        struct("*").alias("row"), col(text_col).alias("text")
    )

    # Every block except the last runs as a separate pass and materializes its matches by text hash.
    matches, previous_matches = None, None
    for item_ids, texts in _iter_item_blocks(items, block_items):
        if matches is not None:
            previous_matches = materialize(
                _aggregate_matches_by_text(matches, previous_matches),
                "matches",
                replacing=previous_matches,
            )
        matches = _search(input_df, ItemIndex(texts, weights, config), item_ids)
    return _merge_matches(matches, previous_matches).select(
        *other_cols,
        (F.size("item_ids") > 0).alias("contaminated"),
        sort_array(array_distinct("item_ids")).alias("item_ids"),
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving the input columns."""
    wrapped = docs.select(struct("*").alias("original"), col(text_col).alias("text"))
    annotated = find_contamination(wrapped, benchmark, config)
    return annotated.filter(~col("contaminated")).select("original.*")


def _compute_word_weights(items: DataFrame) -> WordWeights:
    """Compute inverse document frequency (IDF) weights over the items to down-weight boilerplate.

    Only words that occur in more than 1/16 of the items get less than the maximum weight, so there
    are at most 16 times as many of them as there are words in an average item.
    """

    def hash_words(texts: pa.Array) -> tuple:
        words = word_hashes(texts.to_pylist())
        return (pa.ListArray.from_arrays(words.offsets, words.values.view(np.int64)),)

    smoothed_total = items.count() + 2**MAX_WEIGHT
    common_words = (
        with_text_columns(items, "text", "words array<long>", hash_words)
        .select(explode_outer(array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(count("word").alias("items"))
        .filter(col("items") > smoothed_total / 2**MAX_WEIGHT)
    )
    return WordWeights(
        {
            word % (1 << 64): max(int(math.log2(smoothed_total / n)), 1)
            for word, n in common_words.collect()
        }
    )


def _iter_item_blocks(
    items: DataFrame, block_items: int
) -> Iterator[tuple[list[int], list[str]]]:
    """Stream the items to the driver and yield their ids and texts in bounded blocks."""
    item_count, total_chars = items.agg(count("*"), F.sum(length("text"))).first()
    num_partitions = max(
        math.ceil(item_count / block_items),
        math.ceil((total_chars or 0) / BLOCK_CHARS),
        1,
    )
    ids, texts, size = [], [], 0
    for item_id, text in items.repartition(num_partitions).toLocalIterator():
        if ids and (len(ids) == block_items or size + len(text) > BLOCK_CHARS):
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text)
    yield ids, texts


def _search(docs: DataFrame, index: ItemIndex, item_ids: list[int]) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast((index, item_ids))

    def search_batch(texts: pa.Array) -> tuple:
        block_index, ids = broadcast_index.value
        matches = block_index.matches(texts.to_pylist())
        return (
            [[ids[item_idx] for item_idx in scores] for scores in matches],
            [max(scores.values(), default=0.0) for scores in matches],
        )

    return with_text_columns(
        docs, "text", "item_ids array<long>, similarity double", search_batch
    )


def _aggregate_matches_by_text(
    matches: DataFrame, previous_matches: DataFrame | None
) -> DataFrame:
    keyed = matches.select(md5("text").alias("digest"), "item_ids", "similarity")
    return (
        (keyed if previous_matches is None else keyed.union(previous_matches))
        # Use an outer explode and filter its output so Spark searches each text only once.
        .select("*", posexplode_outer("item_ids").alias("place", "item_id"))
        .filter(col("place").isNotNull())
        .groupBy("digest")
        .agg(collect_set(struct("item_id"))["item_id"], F.max("similarity"))
        .toDF(*keyed.columns)
    )


def _merge_matches(matches: DataFrame, previous_matches: DataFrame | None) -> DataFrame:
    if previous_matches is None:
        return matches
    keyed = matches.withColumns(
        {"digest": md5("text"), "spread": F.hash(to_json("row"))}
    )
    previous_matches = previous_matches.toDF(
        "digest", "earlier_ids", "earlier_similarity"
    )
    return lookup_join(
        keyed, previous_matches, "digest", "left", spread_by="spread"
    ).withColumns(
        {
            "item_ids": concat("item_ids", coalesce("earlier_ids", array())),
            "similarity": greatest("similarity", "earlier_similarity"),
        }
    )
