"""Inventor rankings and concentration of patent output.

Links are aggregated before names are joined, so prolific inventors do not skew the join.
Ties are always broken by ascending id, which makes the results deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    year,
)

from patentloom.operators.joins import lookup_join
from patentloom.operators.running import in_blocks, with_running_sums
from patentloom.store.selection import count_distinct_patents
from patentloom.store.tables import Store


def patent_counts(store: Store, how: str = "inner") -> DataFrame:
    """Return inventors with their patent counts. With `how='left'`, unlinked inventors get 0."""
    counts = count_distinct_patents(store.patent_inventors, per="inventor_id")
    return store.inventors.join(counts, "inventor_id", how).fillna({"patent_count": 0})


def get_top_inventors(store: Store, limit: int = 10) -> DataFrame:
    """Return the top inventors by patent count."""
    return patent_counts(store).orderBy(*_ranking_order()).limit(limit)


def rank_top_inventors(store: Store, limit: int = 20) -> DataFrame:
    """Return the top inventors with their global and per-country ranks. Ties share a rank.

    Anyone who outranks a top inventor is also in the top `limit`, so both ranks can be computed
    from those rows alone.
    """
    rank_window = Window.orderBy(desc("patent_count"))
    return get_top_inventors(store, limit).select(
        "inventor_id",
        F.rank().over(rank_window).cast("bigint").alias("inventor_rank"),
        "full_name",
        "country",
        "patent_count",
        F.rank()
        .over(rank_window.partitionBy("country"))
        .cast("bigint")
        .alias("country_rank"),
    )


def compute_running_totals(store: Store) -> DataFrame:
    """Rank all inventors with linked patents and add a running patent total in rank order."""
    order = _ranking_order()
    counts = in_blocks(
        patent_counts(store).select("inventor_id", "patent_count"), order
    )

    # n links yield fewer than sqrt(2n) distinct counts, so this unpartitioned window stays small.
    preceding = Window.orderBy(desc("patent_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = 1 + coalesce(F.sum("count").over(preceding), lit(0))
    rank_lookup = (
        counts.groupBy("patent_count")
        .count()
        .select("patent_count", rank.alias("inventor_rank"))
    )

    totals = with_running_sums(counts, {"running_total": col("patent_count")}, order)
    return totals.join(broadcast(rank_lookup), "patent_count").select(
        "inventor_id", "patent_count", "inventor_rank", "running_total"
    )


def build_profiles(store: Store, limit: int = 50) -> DataFrame:
    """Return the top inventors with their patent count, first and last filing year, and `top_cpc`.

    Only patents present in the patents table are counted. `top_cpc` is the inventor's
    alphabetically last CPC section, not the most frequent one.
    """
    patents = store.patents.select(
        "patent_id", year("filing_date").alias("year"), "cpc_section"
    )
    inventor_stats = (
        lookup_join(
            store.patent_inventors, patents, "patent_id", spread_by="inventor_id"
        )
        .distinct()
        .groupBy("inventor_id")
        .agg(
            count("*").alias("patent_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.max("cpc_section").alias("top_cpc"),
        )
    )
    profiles = store.inventors.join(inventor_stats, "inventor_id")
    return profiles.orderBy(*_ranking_order()).limit(limit)


def summarise_teams_and_ownership(store: Store) -> DataFrame:
    """Compute mean team size and counts of patents with and without an owner, by filing year.

    Patents with no filing date are grouped under a null year.
    """

    def select_measures(df: DataFrame, **measures: Column) -> DataFrame:
        return df.select(
            "patent_id", *[value.alias(name) for name, value in measures.items()]
        )

    # Union the three tables and aggregate once to avoid two outer joins.
    marker = lit(1)
    patents = select_measures(
        store.patents, stored=marker, filing_year=year("filing_date")
    )
    per_patent = (
        patents.unionByName(select_measures(store.patent_inventors, team=marker), True)
        .unionByName(select_measures(store.patent_companies, owners=marker), True)
        .groupBy("patent_id")
        .agg(
            F.max("filing_year").alias("filing_year"),
            *[count(name).alias(name) for name in ("stored", "team", "owners")],
        )
        .filter(col("stored") > 0)
    )
    return per_patent.groupBy("filing_year").agg(
        count("*").alias("total_patents"),
        F.round(avg("team"), 2).alias("avg_inventors"),
        count_if(col("owners") > 0).alias("patents_with_company"),
        count_if(col("owners") == 0).alias("patents_without_company"),
    )


def _ranking_order() -> list[Column]:
    return [desc("patent_count"), asc("inventor_id")]
