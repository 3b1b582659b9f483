"""Dashboard count panels for a selection, computed in at most one scan of the inventor links."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from patentloom.analytics.companies import count_links_by_type
from patentloom.analytics.volume import GREEN_SECTION
from patentloom.functions.text import is_filled
from patentloom.operators.scratch import materialize
from patentloom.store.selection import (
    Selection,
    patents_by_country,
    filter_patents,
    isin_or_all,
)
from patentloom.store.summaries import country_cube, get_yearly_counts
from patentloom.store.tables import Store


def build_panels(store: Store, selection: Selection) -> DataFrame:
    """Return one row per `panel` and group; `year`, `country` and `category` are null if unused.

    'volume' and 'technology' count a patent once per selected country, or once overall if there is
    no country filter. 'heatmap' and 'countries' count it once for each of its countries, and
    'countries' ignores the section filter. 'green' and 'assignee_type' use distinct patents.
    """
    in_sections = isin_or_all("cpc_section", selection.sections)
    cube, patents = _get_cube_and_patents(store, replace(selection, sections=()))
    classified = cube.filter(in_sections & is_filled("cpc_section"))
    yearly_counts = (
        classified if selection.countries else get_yearly_counts(store, selection)
    )
    selected = patents.filter(in_sections)

    section = col("cpc_section").alias("category")
    total = F.sum("count").alias("count")
    panels = {
        "volume": yearly_counts.groupBy("year").agg(total),
        "technology": yearly_counts.groupBy("year", section).agg(total),
        "heatmap": classified.groupBy("country", section).agg(total),
        "countries": cube.groupBy("country").agg(total),
        "green": selected.filter(col("cpc_section") == GREEN_SECTION)
        .groupBy("year")
        .count(),
        "assignee_type": count_links_by_type(store, selected).withColumnRenamed(
            "type", "category"
        ),
    }
    return reduce(
        DataFrame.unionByName, [_as_panel(name, df) for name, df in panels.items()]
    )


def _get_cube_and_patents(
    store: Store, selection: Selection
) -> tuple[DataFrame, DataFrame]:
    """Return a cube whose `count` rolls up by year, section or country, and distinct patents."""
    patents = filter_patents(store, selection).select(
        "patent_id", "year", "cpc_section"
    )
    if not selection.countries:
        return materialize(country_cube(store, selection), "cube"), patents
    matched = materialize(
        patents_by_country(store, patents, selection.countries), "hits"
    )
    return matched.withColumn("count", lit(1)), matched.drop("country").distinct()


def _as_panel(name: str, df: DataFrame) -> DataFrame:
    def column_or_null(column: str, data_type: str) -> Column:
        value = col(column) if column in df.columns else lit(None)
        return value.cast(data_type).alias(column)

    return df.select(
        lit(name).alias("panel"),
        column_or_null("year", "int"),
        column_or_null("country", "string"),
        column_or_null("category", "string"),
        "count",
    )
