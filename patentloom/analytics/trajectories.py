"""Cluster countries' innovation trajectories by recent patent volume and growth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from patentloom.analytics import countries
from patentloom.functions.aggregates import sum_if
from patentloom.operators.kmeans import fit_centres, nearest_centre
from patentloom.operators.scratch import materialize
from patentloom.store.selection import DEFAULT_SELECTION, Selection
from patentloom.store.tables import Store

RECENT_START_YEAR = 2015

# Cluster IDs and labels, in descending order of mean volume.
CLUSTERS = (
    (2, "Established Leaders"),
    (1, "Rising Stars"),
    (3, "Emerging"),
    (0, "Declining"),
)


def country_years(store: Store, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Materialize patent counts by country and year, since later steps read them repeatedly."""
    return materialize(countries.per_year(store, selection), "country-years")


def features(
    counts_df: DataFrame, recent_start_year: int = RECENT_START_YEAR
) -> DataFrame:
    """Compute each country's recent mean annual patent count and growth over the earlier mean.

    Means cover every year in which any country filed. The result is empty if there are fewer
    than two such years.
    """
    is_recent = col("year") >= recent_start_year
    years_df = counts_df.select("year").distinct()
    n_early, n_recent = years_df.agg(count_if(~is_recent), count_if(is_recent)).first()

    early_mean = sum_if(~is_recent, "count") / max(n_early, 1)
    recent_mean = sum_if(is_recent, "count") / max(n_recent, 1)
    growth = (
        (recent_mean - early_mean) / (early_mean + 1)
        if n_early and n_recent
        else lit(0.0)
    )
    return (
        counts_df.filter(lit(n_early + n_recent >= 2))
        .groupBy("country")
        .agg(recent_mean.alias("volume"), growth.alias("growth"))
    )


def clusters(counts_df: DataFrame, seed: int = 42) -> DataFrame:
    """Assign the rows of `features` to up to four k-means clusters, labelled by volume rank."""
    feature_cols = ["volume", "growth"]
    features_df = materialize(features(counts_df), "trajectories")
    index = nearest_centre(
        feature_cols, fit_centres(features_df, feature_cols, len(CLUSTERS), seed)
    )
    cluster_ids, labels = zip(*CLUSTERS)
    return features_df.withColumns(
        {
            "cluster": lit(list(cluster_ids))[index],
            "cluster_name": lit(list(labels))[index],
        }
    )
