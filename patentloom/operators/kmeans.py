"""Deterministic k-means whose result depends only on the data and the seed.

MLlib's k-means samples its initial centres per partition, so its clusters change with the input
partitioning, and it may return fewer than k. Neither is acceptable for reports that label their
clusters. Here k-means++ sampling uses hashes of the points, and each iteration is a single
aggregation that returns k rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

Centre = tuple[float, ...]

MAX_STEPS = 1000
# Decimal sums are exact, so the means do not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(38, 18)"
_RANDOM_RANGE = 1 << 52


def fit_centres(
    points: DataFrame, features: Sequence[str], k: int, seed: int
) -> list[Centre]:
    """Return the centres of k non-empty, converged clusters, in descending order.

    Fewer are returned only if there are fewer than k distinct points. `points` is scanned many
    times and should be cheap to read.
    """
    centres: list[Centre] = []
    for _ in range(MAX_STEPS):
        while len(centres) < k and (
            centre := _sample_next_centre(points, features, centres, seed)
        ):
            centres = sorted([*centres, centre], reverse=True)
        means = _cluster_means(points, features, centres) if centres else []
        if means == centres:
            return centres
        centres = means
    raise RuntimeError(f"k-means did not converge in {MAX_STEPS} steps")


def nearest_centre(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the index of the centre nearest to each row, breaking ties by lowest index."""
    distances = _squared_distances(features, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    def squared_distance_to(centre: Centre) -> Column:
        return sum((col(name) - value) ** 2 for name, value in zip(features, centre))

    return array(*map(squared_distance_to, centres)).cast("array<double>")


def _sample_next_centre(
    points: DataFrame, features: Sequence[str], centres: Sequence[Centre], seed: int
) -> Centre | None:
    """Sample a point, weighted by its squared distance from the nearest centre."""
    weight = array_min(_squared_distances(features, centres)) if centres else lit(1.0)
    hashed = pmod(xxhash64(lit(seed), lit(len(centres)), *features), lit(_RANDOM_RANGE))
    sampling_key = -log((hashed + 0.5) / _RANDOM_RANGE) / weight
    row = (
        points.filter(weight > 0)
        .orderBy(sampling_key, *features)
        .select(*features)
        .first()
    )
    return tuple(row) if row else None


def _cluster_means(
    points: DataFrame, features: Sequence[str], centres: Sequence[Centre]
) -> list[Centre]:
    def feature_mean(name: str) -> Column:
        average = F.sum(col(name).cast(_EXACT_DECIMAL_TYPE)).cast("double") / count("*")
        # Identical points must equal their mean exactly, or they would be sampled as a new centre.
        return (
            when(F.min(name) == F.max(name), F.min(name)).otherwise(average).alias(name)
        )

    means = points.groupBy(nearest_centre(features, centres)).agg(
        *map(feature_mean, features)
    )
    return sorted(map(tuple, means.select(*features).collect()), reverse=True)
