"""Exact deduplication using only built-in DataFrame functions.

Documents are grouped by a 128-bit hash of their text. Full texts are shuffled only for duplicate
hashes, and are compared so that a hash collision never merges different texts. Partial aggregation
reduces each text to one row per task, so heavily duplicated texts do not cause skew.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    min_by,
    struct,
    unhex,
)

from patentloom.operators.joins import lookup_join
from patentloom.operators.scratch import materialize
from patentloom.operators.sieve import BloomFilter

KeepStrategy = Literal["smallest", "largest"]


def md5_bytes(text: Column) -> Column:
    return unhex(md5(text))


def copy_groups(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    carry: Sequence[Column | str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return each row's id, its duplicate group's `keep_id` and `group_size`, and a `kept` flag.

    Texts are compared byte for byte at any length, with null treated as empty. Repeated rows are
    each counted and returned. A null id is kept only if its group has no non-null id. Empty input
    produces an empty result.

    Args:
        keep: which id to keep in each group.
        carry: passthrough columns or expressions to return; all other columns are ignored.
    """
    text = _to_bytes(text_col)
    hashed = docs.select(
        col(id_col).alias("id"),
        text.alias("text"),
        content_hash(text).alias("hash"),
        *([struct(*carry).alias("carried")] if carry else []),
    )
    digests = materialize(hashed.drop("text"), "digests")
    candidates = _build_duplicate_hash_filter(digests).passing(hashed, "hash")
    agg_func = {"smallest": F.min, "largest": F.max}[keep]
    text_groups = candidates.groupBy("hash", "text").agg(
        agg_func("id").alias("keep_id"), count("*").alias("group_size")
    )
    groups = materialize(text_groups.drop("text"), "copy-groups")

    collisions = groups.groupBy("hash").count().filter(col("count") > 1).select("hash")
    if collisions.isEmpty():
        assignments = lookup_join(digests, groups, "hash", "left", spread_by="id")
    else:
        non_colliding = lookup_join(
            digests, collisions, "hash", "left_anti", spread_by="id"
        )
        colliding_groups = text_groups.join(collisions, "hash").withColumnRenamed(
            "text", "variant"
        )
        resolved_collisions = (
            lookup_join(
                candidates, colliding_groups, "hash", spread_by="id", keys_like=digests
            )
            .filter(col("text") == col("variant"))
            .drop("text", "variant")
        )
        assignments = lookup_join(
            non_colliding, groups, "hash", "left", spread_by="id"
        ).unionByName(resolved_collisions)

    keep_id = coalesce("keep_id", "id")
    return assignments.select(
        col("id").alias(id_col),
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("id")).alias("kept"),
        *(["carried.*"] if carry else []),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return one row per distinct text, as selected by `copy_groups`, with all input columns.

    Only one row is kept when several share an id and text. Unique texts are not shuffled.
    """
    text = _to_bytes(text_col)
    hashed = docs.select(
        struct("*").alias("row"),
        col(id_col).alias("id"),
        content_hash(text).alias("hash"),
    )
    bloom_filter = _build_duplicate_hash_filter(hashed)
    row_to_keep = {
        "smallest": min_by("row", struct(isnull("id"), "id")),
        "largest": max_by("row", struct(isnotnull("id"), "id")),
    }[keep]
    deduplicated = (
        bloom_filter.passing(hashed, "hash")
        .groupBy("hash", _to_bytes(col("row")[text_col]))
        .agg(row_to_keep.alias("row"))
    )
    return (
        bloom_filter.failing(hashed, "hash")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _to_bytes(text: Column | str) -> Column:
    return coalesce(text, lit("")).cast("binary")


def _build_duplicate_hash_filter(hashed: DataFrame) -> BloomFilter:
    return BloomFilter(hashed.groupBy("hash").count().filter(col("count") > 1), "hash")
