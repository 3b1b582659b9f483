"""A fixed-size Bloom filter that rules out rows with non-matching keys without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    getbit,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_zip_with,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from patentloom.operators.scratch import materialize

# 4,096 pages of 256 words of 64 bits: the broadcast never exceeds 8 MiB.
_PAGES, _WORDS = 1 << 12, 1 << 8


class BloomFilter:
    """A single-hash Bloom filter that sets one bit per key.

    This is only a prefilter: an exact join or aggregation must follow. The false positive rate
    climbs as the number of keys grows past a few tens of millions.
    """

    def __init__(self, keys_df: DataFrame, key: Column | str) -> None:
        page, word, bit = _bit_position(key)
        masks = (
            keys_df.groupBy(page.alias("page"), word.alias("word"))
            .agg(
                bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias(
                    "mask"
                )
            )
            .groupBy("page")
            .agg(map_from_entries(collect_list(struct("word", "mask"))).alias("masks"))
        )
        # Looking up words in `masks` from a lambda would rebuild that map for every word.
        word_indices = sequence(lit(0), lit(_WORDS - 1))
        zeros = map_from_arrays(word_indices, array_repeat(lit(0), _WORDS))
        dense_masks = map_zip_with(
            zeros, "masks", lambda _, zero, mask: coalesce(mask, zero)
        )
        all_words = sort_array(map_entries(dense_masks))["value"]
        pages = masks.select(
            col("page").alias("_sieve_page"), all_words.alias("_sieve_words")
        )
        self._pages = materialize(pages, "sieve")

    def passing(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._join(rows, key, "left_semi")

    def failing(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Return exactly the rows that `passing` excludes."""
        return self._join(rows, key, "left_anti")

    def _join(self, rows: DataFrame, key: Column | str, how: str) -> DataFrame:
        page, word, bit = _bit_position(key)
        is_set = getbit(get("_sieve_words", word), bit) == 1
        return rows.join(
            broadcast(self._pages), (page == col("_sieve_page")) & is_set, how
        )


def _bit_position(key: Column | str) -> tuple[Column, Column, Column]:
    key_hash = xxhash64(key)
    return tuple(
        shiftright(key_hash, shift).bitwiseAND(count - 1).cast("int")
        for shift, count in ((32, _PAGES), (8, _WORDS), (0, 64))
    )
