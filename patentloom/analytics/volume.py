"""Patent filing volume over time and by CPC section."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, trunc

from patentloom.functions.aggregates import sum_if
from patentloom.functions.dates import ALL_YEARS, REPORTING_YEARS, YearRange
from patentloom.store.selection import (
    DEFAULT_SELECTION,
    Selection,
    filter_patents,
    filter_by_inventor_country,
)
from patentloom.store.summaries import monthly_summary, get_yearly_counts
from patentloom.store.tables import Store

GREEN_SECTION = "Y"

# Linear trend of annual CO2 emissions, in megatonnes, plotted alongside green patent counts.
EMISSIONS_BASE_YEAR = 2004
EMISSIONS_IN_BASE_YEAR = 28000
EMISSIONS_YEARLY_RISE = 400


def count_totals(store: Store) -> DataFrame:
    """Return a single row with the total patent, inventor and company counts."""
    return store.patents.agg(count("*").alias("total_patents")).withColumns(
        {
            "total_inventors": store.inventors.agg(count("*")).scalar(),
            "total_companies": store.companies.agg(count("*")).scalar(),
        }
    )


def count_by_filing_year(store: Store) -> DataFrame:
    """Count all dated patents by filing year, including those without a CPC section."""
    return (
        filter_patents(store, Selection(ALL_YEARS))
        .groupBy(col("year").alias("filing_year"))
        .agg(count("*").alias("patent_count"))
    )


def annual(store: Store, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Count patents with a CPC section by year, with percent growth over the prior non-empty year.

    When filtering by country, a patent is counted once per matching country.
    """
    # One row per year, so a single window partition is enough.
    previous_count = lag("count").over(Window.orderBy("year"))
    return (
        get_yearly_counts(store, selection)
        .groupBy("year")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "yoy_growth", 100.0 * (col("count") - previous_count) / previous_count
        )
    )


def count_by_month(store: Store, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Count patents by month. A patent matching several selected countries is counted once."""
    if not selection.countries and not selection.sections:
        return monthly_summary(store, selection.years)
    patents_df = filter_by_inventor_country(
        store, filter_patents(store, selection), selection.countries
    )
    return patents_df.groupBy(trunc("filing_date", "month").alias("month")).count()


def per_section(store: Store, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Return the counts from `annual`, broken down by CPC section."""
    counts_df = get_yearly_counts(store, selection)
    return counts_df.groupBy("year", "cpc_section").agg(F.sum("count").alias("count"))


def pivot_by_country(
    store: Store, countries: Sequence[str], years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Pivot yearly counts of patents with a CPC section into `<country>_count` columns."""
    count_cols = [
        sum_if(col("country") == country, "count").alias(f"{country.lower()}_count")
        for country in countries
    ]
    return (
        get_yearly_counts(store, Selection(years, countries))
        .groupBy("year")
        .agg(*count_cols)
    )


def green(store: Store, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Count green-technology patents by year and add a fixed linear CO2 emissions trend."""
    patents_df = filter_patents(store, selection).filter(
        col("cpc_section") == GREEN_SECTION
    )
    year_offset = (col("year") - EMISSIONS_BASE_YEAR).cast("bigint")
    return (
        filter_by_inventor_country(store, patents_df, selection.countries)
        .groupBy("year")
        .agg(count("*").alias("green_count"))
        .withColumn(
            "co2_emissions_mt",
            EMISSIONS_IN_BASE_YEAR + EMISSIONS_YEARLY_RISE * year_offset,
        )
    )
