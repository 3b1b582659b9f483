"""Sketch-based approximate aggregations for interactive queries.

Each task shuffles one small sketch per group instead of the raw ids. Theta sketches are exact up
to their capacity and give the same estimate regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from patentloom.functions.dates import REPORTING_YEARS, YearRange
from patentloom.operators.joins import lookup_join
from patentloom.store.selection import (
    DEFAULT_SELECTION,
    Selection,
    filter_patents,
    patents_by_inventor,
    filter_patents_with_section,
)
from patentloom.store.tables import Store

# 2^14 entries give a standard error of 0.8%, so a 5% deviation is six standard errors.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
DELAY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def country_output(store: Store, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Estimate the distinct patent count by inventor country and filing year."""
    patents = filter_patents(store, selection).select("patent_id", "year")
    return (
        patents_by_inventor(store, patents, selection.countries)
        .groupBy("country", "year")
        .agg(theta_sketch_estimate(_sketch("patent_id")).alias("approx_count"))
    )


def estimate_active_inventors(
    store: Store, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Estimate the distinct inventor count by year and CPC section, with subtotals.

    A null year or section marks the total over that dimension. Totals are unions of the per-group
    sketches, which avoids double counting and scans the links only once.
    """
    patents = filter_patents_with_section(store, Selection(years)).select(
        "patent_id", "year", "cpc_section"
    )
    merged_sketch = theta_union_agg("sketch", SKETCH_BITS)
    return (
        lookup_join(
            store.patent_inventors, patents, "patent_id", spread_by="inventor_id"
        )
        .groupBy("year", "cpc_section")
        .agg(_sketch("inventor_id").alias("sketch"))
        .cube("year", "cpc_section")
        .agg(theta_sketch_estimate(merged_sketch).alias("approx_inventors"))
    )


def estimate_delay_quantiles(
    store: Store, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Estimate quantiles of the days from filing to publication by year and CPC section."""
    patents = filter_patents_with_section(store, Selection(years))
    published = patents.filter(col("publication_date").isNotNull())
    delay_days = datediff("publication_date", "filing_date")
    quantiles = percentile_approx(
        delay_days, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return published.groupBy("year", "cpc_section").agg(
        count("*").alias("patent_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)],
    )


def _sketch(column: str) -> Column:
    # Hash the value first, because theta sketches ignore empty strings.
    return theta_sketch_agg(xxhash64(column), SKETCH_BITS)
