"""Skew-aware joins and join key prefilters."""

from collections.abc import Callable, Sequence
from functools import cache, lru_cache

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import DataType

from patentloom.operators.scratch import materialize
from patentloom.operators.sieve import BloomFilter
from patentloom.operators.sizes import input_bytes, is_broadcastable, shuffle_partitions

# Hot keys are detected from a sample. This affects only partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
MAX_HOT_KEYS = 256
SALTS_PER_PARTITION = 4
# Use the exact prefilter only if the table is this many times larger than the incoming data.
MIN_PREFILTER_SIZE_RATIO = 10
# A table smaller than the Bloom filter's bitmap is faster to shuffle than to filter.
MIN_BLOOM_FILTER_INPUT_BYTES = 8 << 20
MAX_BROADCAST_ROWS = 10_000


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return the most frequent values of `key`, limited to those occurring thousands of times.

    The result is computed once per snapshot of the data and cached.
    """
    if is_broadcastable(rows):
        return []
    values = rows.select(key)
    hot_key_cache = _get_hot_key_cache(values)
    if key not in hot_key_cache:
        hot_key_cache[key] = _find_frequent_keys(values, key, MAX_HOT_KEYS)
    return hot_key_cache[key]


def cache_hot_keys(rows: DataFrame, keys: Sequence[str]) -> None:
    """Compute and cache the `hot_keys` of several columns of the same type in a single pass."""
    if is_broadcastable(rows):
        return
    caches = {key: _get_hot_key_cache(rows.select(key)) for key in keys}
    if uncached := [key for key in keys if key not in caches[key]]:
        cells = rows.unpivot([], uncached, "column", "value").select(
            struct("*").alias("cell")
        )
        hot = _find_frequent_keys(cells, "cell", MAX_HOT_KEYS * len(uncached))
        for key in uncached:
            caches[key][key] = [value for column, value in hot if column == key][
                :MAX_HOT_KEYS
            ]


def _get_hot_key_cache(values: DataFrame) -> dict:
    return _hot_key_cache_for_plan(
        values.semanticHash(), input_bytes(values), values.schema
    )


@lru_cache(maxsize=256)
def _hot_key_cache_for_plan(*plan_identity: object) -> dict:
    return {}


def _find_frequent_keys(values: DataFrame, key: str, limit: int) -> list:
    frequent_keys = (
        values.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") >= MIN_SAMPLED_ROWS)
        .orderBy(desc("_rows"))
        .limit(limit)
    )
    return [row[key] for row in frequent_keys.collect()]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` with unique keys, salting the hot keys.

    A table within the broadcast threshold is joined without salting, as no shuffle is needed.

    Args:
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        spread_by: the column of `rows` to derive the salt from; it should vary within a key.
        keys_like: a cheaper DataFrame with the same hot keys, sampled instead of `rows`.
    """
    if is_broadcastable(table):
        return rows.join(table, key, how)
    hot = hot_keys(rows if keys_like is None else keys_like, key)
    return salted_join(rows, table, key, how, hot=hot, spread_by=spread_by)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    hot: Sequence,
    spread_by: str,
    salts_per_partition: int = SALTS_PER_PARTITION,
    prepare: Callable[[DataFrame, list[str]], DataFrame] = lambda df, _: df,
) -> DataFrame:
    """Join with the `hot` keys salted across all partitions, replicating their `table` rows.

    Null keys are salted too. The salt is a hash of the data, so a retried task partitions its rows
    the same way.

    Args:
        prepare: called with each side and the join keys, for work that can reuse the join shuffle.
    """
    if not hot:
        return prepare(rows, [key]).join(prepare(table, [key]), key, how)
    is_hot = col(key).isin(list(hot)) | col(key).isNull()
    num_salts = when(is_hot, salts_per_partition * shuffle_partitions(rows)).otherwise(
        1
    )
    # A non-nullable salt avoids the not-null filter that Spark would otherwise infer for it.
    salted = rows.withColumn(
        "_salt", coalesce(pmod(F.hash(spread_by), num_salts), lit(0))
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    join_keys = [key, "_salt"]
    return (
        prepare(salted, join_keys)
        .join(prepare(replicated, join_keys), join_keys, how)
        .drop("_salt")
    )


def limited(rows: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows for use in a join, with a broadcast hint for small limits."""
    limited_df = rows.limit(limit)
    return broadcast(limited_df) if limit <= MAX_BROADCAST_ROWS else limited_df


def prefilter_by_keys(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter a large table before comparing it with a small batch of `incoming` rows.

    The result is a superset of the stored rows that match an incoming key. The incoming keys are
    materialized first, so Spark knows their actual size and, if it can broadcast them, scans the
    table without a shuffle. Their min/max range lets the scan skip most files of a sorted table. If
    there are too many keys to broadcast, a Bloom filter drops most other rows before the shuffle.
    """
    if is_broadcastable(stored) or input_bytes(
        stored
    ) < MIN_PREFILTER_SIZE_RATIO * input_bytes(incoming):
        return build_key_prefilter(incoming, key)(stored)
    bounds = Observation()
    bound_aggs = [F.min(key[0]).alias("low"), F.max(key[0]).alias("high")]
    keys = materialize(
        incoming.select(*key).distinct().observe(bounds, *bound_aggs), "keys"
    )
    in_range = col(key[0]).between(lit(bounds.get["low"]), lit(bounds.get["high"]))
    candidates = (
        stored if is_broadcastable(keys) else build_key_prefilter(keys, key)(stored)
    )
    return candidates.filter(in_range).join(keys, list(key), "left_semi")


def build_key_prefilter(
    incoming: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter for larger tables that drops most rows with no incoming key."""

    @cache
    def get_bloom_filter(*key_types: DataType) -> BloomFilter:
        # Equal values have equal hashes only if they have the same type.
        cast_keys = [
            col(name).cast(data_type) for name, data_type in zip(key, key_types)
        ]
        return BloomFilter(incoming, struct(*cast_keys))

    def apply_prefilter(stored: DataFrame) -> DataFrame:
        if is_broadcastable(stored) or input_bytes(stored) < max(
            MIN_BLOOM_FILTER_INPUT_BYTES, input_bytes(incoming)
        ):
            return stored
        key_types = [stored.schema[name].dataType for name in key]
        return get_bloom_filter(*key_types).passing(stored, struct(*key))

    return apply_prefilter
