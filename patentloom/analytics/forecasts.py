"""Forecasts of yearly patent volume. Years with no patents are omitted, not zero-filled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from patentloom.analytics import volume
from patentloom.functions.aggregates import fit_line, evaluate_line
from patentloom.functions.text import is_filled
from patentloom.store.selection import DEFAULT_SELECTION, Selection
from patentloom.store.summaries import country_cube
from patentloom.store.tables import Store

HORIZON_YEARS = 5
# The bounds are fixed multiples of the forecast, not a confidence interval.
BAND_LOWER, BAND_UPPER = 0.9, 1.1
# Floating-point tolerance: predictions this close to zero are treated as zero.
EPSILON = 1e-6

GROWTH_TARGET_YEAR = 2027
GROWTH_MIN_POINTS = 5
GROWTH_SMOOTHING = 1e-5


def extend(
    history: DataFrame, group_cols: Sequence[str] = (), horizon: int = HORIZON_YEARS
) -> DataFrame:
    """Fit a least-squares line of `count` on `year` per group and extrapolate `horizon` years."""
    if horizon < 1:
        raise ValueError("the horizon is at least one year")
    fitted = history.groupBy(*group_cols).agg(
        fit_line("year", "count").alias("line"),
        F.max("year").alias("last_year"),
        count("*").cast("int").alias("history_years"),
    )
    forecast_years = sequence(col("last_year") + 1, col("last_year") + horizon)
    raw_prediction = evaluate_line(col("line"), col("year"))
    predicted = when(F.abs(raw_prediction) <= EPSILON, 0.0).otherwise(raw_prediction)
    return fitted.withColumn("year", explode(forecast_years)).select(
        *group_cols,
        "year",
        "history_years",
        predicted.alias("predicted_count"),
        (BAND_LOWER * predicted).alias("lower_ci"),
        (BAND_UPPER * predicted).alias("upper_ci"),
    )


def forecast_total_volume(
    store: Store, selection: Selection = DEFAULT_SELECTION, horizon: int = HORIZON_YEARS
) -> DataFrame:
    """Forecast the selection's yearly patent volume with a linear trend."""
    return extend(volume.annual(store, selection), horizon=horizon).drop(
        "history_years"
    )


def forecast_by_country_and_section(
    store: Store, selection: Selection = DEFAULT_SELECTION, horizon: int = HORIZON_YEARS
) -> DataFrame:
    """Forecast volume by country and CPC section, fitting all linear trends in one aggregation."""
    history = country_cube(store, selection).filter(is_filled("cpc_section"))
    return extend(history, ["country", "cpc_section"], horizon)


def forecast_linear_growth(
    store: Store,
    selection: Selection = DEFAULT_SELECTION,
    target_year: int = GROWTH_TARGET_YEAR,
) -> DataFrame:
    """Forecast each section's growth from its latest year to `target_year` with a linear trend."""
    predicted = evaluate_line(fit_line("year", "count"), lit(target_year))
    return _with_growth(
        _aggregate_section_series(store, selection, predicted.alias("predicted_count"))
    )


def forecast_random_forest_growth(
    store: Store,
    selection: Selection = DEFAULT_SELECTION,
    target_year: int = GROWTH_TARGET_YEAR,
    trees: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Forecast each section's growth to `target_year` with a random forest of count on year.

    A random forest cannot extrapolate: beyond the training range it predicts a weighted average of
    the last few years.
    """
    points = sort_array(collect_list(struct("year", "count"))).alias("points")
    predicted = predict_random_forest(col("points"), target_year, trees, seed)
    series = _aggregate_section_series(store, selection, points)
    return _with_growth(series.withColumn("predicted_count", predicted))


def predict_random_forest(points: Column, year: int, trees: int, seed: int) -> Column:
    """Average the predictions of fully grown trees on bootstrap samples of the sorted points.

    With year as the only feature, each tree has one leaf per sampled year and splits at the
    midpoints. It therefore predicts the count of the sampled year nearest to `year` and does not
    need to be built. Sampling is hash-based, so the result is deterministic.
    """

    def predict_tree(tree_id: Column) -> Column:
        def sample_point(_: Column, sample_index: Column) -> Column:
            point = points[
                pmod(xxhash64(lit(seed), tree_id, sample_index), size(points))
            ]
            distance = F.abs(point["year"] - year).alias("distance")
            return struct(distance, point.alias("point"))

        return array_min(transform(points, sample_point))["point"]["count"]

    tree_ids = sequence(lit(1), lit(trees))
    return aggregate(tree_ids, lit(0.0), lambda acc, x: acc + predict_tree(x)) / trees


def _aggregate_section_series(
    store: Store, selection: Selection, agg_expr: Column
) -> DataFrame:
    return (
        volume.per_section(store, selection)
        .groupBy("cpc_section")
        .agg(
            count("*").alias("years"),
            max_by("count", "year").alias("last_count"),
            agg_expr,
        )
        .filter(col("years") >= GROWTH_MIN_POINTS)
    )


def _with_growth(series: DataFrame) -> DataFrame:
    last_count = col("last_count")
    growth_pct = (
        100.0 * (col("predicted_count") - last_count) / (last_count + GROWTH_SMOOTHING)
    )
    return series.select(
        "cpc_section",
        "last_count",
        "predicted_count",
        growth_pct.alias("predicted_3yr_growth_pct"),
    ).orderBy(desc("predicted_3yr_growth_pct"), "cpc_section")
