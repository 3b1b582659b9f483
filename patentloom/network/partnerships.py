"""Edge lists of patent collaborations between inventors and between countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number

from patentloom.operators.joins import hot_keys, lookup_join, salted_join
from patentloom.operators.pairs import BLOCK_SIZE, bounded_pairs, tiled_pairs
from patentloom.operators.scratch import materialize_if_needed
from patentloom.operators.sizes import is_broadcastable, shuffle_partitions
from patentloom.store.selection import (
    DEFAULT_SELECTION,
    Selection,
    patents_by_country,
    filter_patents,
)
from patentloom.store.tables import Store

# A hot inventor key yields several pairs per link, so many salts are needed to avoid skew.
_SALTS_PER_PARTITION = 64


def build_inventor_edges(store: Store, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Build co-inventor edges with the first inventor's country and the shared patent count.

    `inv1` is the smaller id and must exist in the inventors table; `inv2` need not.
    """
    if not is_broadcastable(store.inventors):
        return _build_edges_with_shuffle_join(store, block_size)
    links = store.patent_inventors
    inventor_countries = store.inventors.select(
        "inventor_id", "country", lit(True).alias("known")
    )
    members = lookup_join(
        links, inventor_countries, "inventor_id", "left", spread_by="patent_id"
    )
    return (
        tiled_pairs(members, "patent_id", "inventor_id", block_size, groups_like=links)
        .filter("low.known")
        .groupBy(
            col("low.inventor_id").alias("inv1"),
            col("high.inventor_id").alias("inv2"),
            "low.country",
        )
        .agg(count("*").alias("shared_patents"))
    )


def count_country_collaborations(
    store: Store, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """For each year and country pair, count the patents with inventors in both countries."""
    patents = filter_patents(store, selection).select("patent_id", "year")
    patent_countries = materialize_if_needed(
        patents_by_country(store, patents, selection.countries), "hits"
    )
    return (
        tiled_pairs(patent_countries, "patent_id", "country")
        .groupBy(
            "low.year",
            col("low.country").alias("country_a"),
            col("high.country").alias("country_b"),
        )
        .agg(count("*").alias("patent_count"))
    )


def _build_edges_with_shuffle_join(store: Store, block_size: int) -> DataFrame:
    """Build the edges when the inventors table is too large to broadcast.

    Joining it to the links would require an extra shuffle. Instead the pairs are partitioned by
    their first inventor, so the aggregation and the join share one shuffle.
    """
    links = store.patent_inventors
    inventor_countries = store.inventors.select(
        col("inventor_id").alias("inv1"), "country"
    )
    hot = [
        inventor for inventor in hot_keys(links, "inventor_id") if inventor is not None
    ]
    pairs = _pairs_to_edges(tiled_pairs(links, "patent_id", "inventor_id", block_size))
    return salted_join(
        _drop_unmatched_hot_keys(
            _preaggregate_hot_pairs(pairs, links, hot), inventor_countries, hot
        ),
        inventor_countries,
        "inv1",
        hot=hot,
        spread_by="inv2",
        salts_per_partition=_SALTS_PER_PARTITION,
        prepare=_sort_aggregate_edges,
    ).select("inv1", "inv2", "country", "shared_patents")


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        col("low.inventor_id").alias("inv1"),
        col("high.inventor_id").alias("inv2"),
        lit(1).alias("shared_patents"),
    )


def _preaggregate_hot_pairs(
    edges: DataFrame, links: DataFrame, hot: list[str]
) -> DataFrame:
    """Pre-aggregate pairs in which both inventors are hot keys.

    Salting cannot spread duplicates of a single pair, and only these pairs can have many.
    """
    if len(hot) < 2:
        return edges
    hot_links = links.filter(col("inventor_id").isin(hot))
    hot_pairs = _pairs_to_edges(bounded_pairs(hot_links, "patent_id", "inventor_id"))
    hot_edges = hot_pairs.groupBy("inv1", "inv2").agg(
        count("*").alias("shared_patents")
    )
    return edges.filter(~(col("inv1").isin(hot) & col("inv2").isin(hot))).union(
        hot_edges
    )


def _drop_unmatched_hot_keys(
    edges: DataFrame, inventor_countries: DataFrame, hot: list[str]
) -> DataFrame:
    """Before the shuffle, drop edges whose `inv1` is a hot key missing from the inventors table."""
    if not hot:
        return edges
    matched_rows = (
        inventor_countries.filter(col("inv1").isin(hot)).select("inv1").collect()
    )
    unmatched_ids = set(hot) - {inventor for (inventor,) in matched_rows}
    return edges.filter(~col("inv1").isin(sorted(unmatched_ids)))


def _sort_aggregate_edges(rows: DataFrame, on: list[str]) -> DataFrame:
    """Deduplicate rows and sum `shared_patents` if present, reusing the join's shuffle and sort.

    A groupBy would keep hash tables in memory in addition to the sort. The partition count is
    doubled because duplicate pairs are not combined before the shuffle.
    """
    value_cols = rows.drop(*on, "shared_patents").columns
    window = Window.partitionBy(*on, *value_cols).orderBy(*value_cols)
    columns = {"_copy": row_number().over(window)}
    if "shared_patents" in rows.columns:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns["shared_patents"] = F.sum("shared_patents").over(unbounded_window)
    repartitioned = rows.repartition(2 * shuffle_partitions(rows), *on)
    return repartitioned.withColumns(columns).filter(col("_copy") == 1).drop("_copy")
