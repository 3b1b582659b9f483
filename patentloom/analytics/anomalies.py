"""Anomaly detection for monthly patent volume.

Patents are first aggregated to one row per month, so each window partition holds at most twelve
rows per year in the range.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, month, percentile, year

from patentloom.analytics import autoencoder
from patentloom.functions.aggregates import fit_line, evaluate_line
from patentloom.functions.dates import REPORTING_YEARS, YearRange
from patentloom.store.summaries import monthly_summary
from patentloom.store.tables import Store

THRESHOLD_QUANTILE = 0.95
# Floating-point tolerance: a score must exceed the threshold by more than this.
MARGIN = 1e-6

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(autoencoder)


def score_with_baselines(store: Store, years: YearRange = REPORTING_YEARS) -> DataFrame:
    """Score each month against the overall mean, the linear trend and its calendar month's mean."""
    global_window = Window.partitionBy()
    month_index = 12 * year("month") + month("month")
    baselines = {
        "mean": avg("count").over(global_window),
        "trend": evaluate_line(
            fit_line(month_index, "count", over=global_window), month_index
        ),
        "seasonal": avg("count").over(Window.partitionBy(month("month"))),
    }
    predictions = (
        monthly_summary(store, years)
        .withColumns(baselines)
        .unpivot(["month", "count"], list(baselines), "baseline", "expected")
        .select("baseline", "month", "count", "expected")
    )
    return _flag_anomalies(predictions, "baseline")


def score_with_autoencoder(
    store: Store, years: YearRange = REPORTING_YEARS, seed: int = 42
) -> DataFrame:
    """Score each month by the reconstruction error of an autoencoder trained on the series."""
    predictions = (
        monthly_summary(store, years)
        .groupBy()
        .applyInArrow(
            lambda series: autoencoder.with_reconstruction(series, seed),
            "month date, count bigint, expected double",
        )
    )
    return _flag_anomalies(predictions)


def filter_anomalies(scored: DataFrame) -> DataFrame:
    """Filter the output of either scoring function to the months flagged as anomalous."""
    return scored.filter("is_anomaly").drop("is_anomaly")


def _flag_anomalies(predictions: DataFrame, *keys: str) -> DataFrame:
    threshold = percentile("anomaly_score", THRESHOLD_QUANTILE).over(
        Window.partitionBy(*keys)
    )
    return (
        predictions.withColumn("anomaly_score", F.abs(col("count") - col("expected")))
        .withColumn("threshold", threshold)
        .withColumn("is_anomaly", col("anomaly_score") - col("threshold") > MARGIN)
    )
