"""Patent output by inventor country. A patent is counted once for each of its countries.

The country column also holds opaque location ids, so nothing here assumes low cardinality.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, datediff, desc

from patentloom.functions.aggregates import sum_if
from patentloom.functions.text import is_filled
from patentloom.operators.scratch import materialize
from patentloom.store.selection import (
    DEFAULT_SELECTION,
    Selection,
    country_links,
    count_distinct_patents,
    patents_by_inventor,
    filter_patents_with_section,
)
from patentloom.store.summaries import country_cube
from patentloom.store.tables import Store

# The top-level sections of the Cooperative Patent Classification (CPC).
SECTIONS = ("A", "B", "C", "D", "E", "F", "G", "H", "Y")
DAYS_PER_MONTH = 30.4375


def count_linked_patents(store: Store) -> DataFrame:
    """Compute `patent_count` per country from the links, without checking the patents table."""
    return count_distinct_patents(country_links(store), per="country")


def count_inventors_and_patents(store: Store) -> DataFrame:
    """Count inventors and patents per country, including inventors with no linked patents."""
    counts = store.inventors.groupBy("country").agg(count("*").alias("inventor_count"))
    return counts.join(count_linked_patents(store), "country", "left").fillna(
        {"patent_count": 0}
    )


def compute_patent_shares(store: Store) -> DataFrame:
    """Return the patent count and percentage share per non-empty country, in descending order."""
    counts = materialize(
        count_linked_patents(store).filter(col("country") != ""), "countries"
    )
    total = counts.agg(F.sum("patent_count")).scalar()
    return counts.withColumn(
        "share_pct", bround(100.0 * col("patent_count") / total, 2)
    ).orderBy(desc("patent_count"), "country")


def per_year(store: Store, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Count patents by country and filing year, including those with no CPC section."""
    return _sum_counts(country_cube(store, selection), "country", "year")


def with_totals(counts: DataFrame) -> DataFrame:
    """Add `country_total`, each country's sum across years, to the output of `per_year`."""
    return counts.withColumn(
        "country_total", F.sum("count").over(Window.partitionBy("country"))
    )


def count_by_country(
    store: Store, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count patents by country across all selected years."""
    return _sum_counts(country_cube(store, selection), "country")


def count_by_section(
    store: Store, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count patents by country and CPC section."""
    cube = country_cube(store, selection).filter(is_filled("cpc_section"))
    return _sum_counts(cube, "country", "cpc_section")


def heatmap(
    store: Store, selection: Selection = DEFAULT_SELECTION, limit: int = 15
) -> DataFrame:
    """Return patent counts for the top countries, pivoted to one column per CPC section."""
    section_counts = [
        sum_if(col("cpc_section") == section, "count").alias(
            f"section_{section.lower()}"
        )
        for section in SECTIONS
    ]
    return (
        country_cube(store, selection)
        .filter(is_filled("cpc_section"))
        .groupBy("country")
        .agg(*section_counts, F.sum("count").alias("total"))
        .orderBy(desc("total"), "country")
        .limit(limit)
    )


def compute_grant_delay(
    store: Store, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compute the mean months from filing to publication by country and CPC section.

    Each inventor on a patent counts as one observation.
    """
    patents = (
        filter_patents_with_section(store, selection)
        .filter(col("publication_date").isNotNull())
        .select(
            "patent_id",
            "cpc_section",
            datediff("publication_date", "filing_date").alias("days"),
        )
    )
    return (
        patents_by_inventor(store, patents, selection.countries)
        .groupBy("country", "cpc_section")
        .agg(
            count("*").alias("observations"),
            (avg("days") / DAYS_PER_MONTH).alias("grant_delay_months"),
        )
    )


def _sum_counts(cube: DataFrame, *group_cols: str) -> DataFrame:
    return cube.groupBy(*group_cols).agg(F.sum("count").alias("count"))
