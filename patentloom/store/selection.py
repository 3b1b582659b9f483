"""Year, country and section filters, and the joins shared by all analyses.

These joins drop orphaned links, whose patent, inventor or company is missing from the store.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, lit, year

from patentloom.functions.dates import REPORTING_YEARS, YearRange
from patentloom.functions.text import is_filled
from patentloom.operators.joins import lookup_join, cache_hot_keys
from patentloom.operators.sizes import is_broadcastable
from patentloom.store.tables import Store


@dataclass(frozen=True)
class Selection:
    """Filters on filing year, inventor country and technology section. Empty lists match all."""

    years: YearRange = REPORTING_YEARS
    countries: Sequence[str] = ()
    sections: Sequence[str] = ()

    def __post_init__(self) -> None:
        if isinstance(self.countries, str) or isinstance(self.sections, str):
            raise TypeError(
                "countries and sections are lists of codes, not single texts"
            )


DEFAULT_SELECTION = Selection()
# Default dashboard view: the top three filing countries in physics, electricity and green patents.
FEATURED_SELECTION = Selection(
    YearRange(2010, 2020), ("US", "CN", "JP"), ("G", "H", "Y")
)


def isin_or_all(column: str, values: Sequence[str]) -> Column:
    """Return an `isin` predicate, or one that matches every row if `values` is empty."""
    return col(column).isin(*values) if values else lit(True)


def filter_patents(store: Store, selection: Selection) -> DataFrame:
    """Return patents in the selected years and sections, with their filing `year`."""
    return (
        store.patents.filter(selection.years.holds_date(col("filing_date")))
        .filter(isin_or_all("cpc_section", selection.sections))
        .withColumn("year", year("filing_date"))
    )


def filter_patents_with_section(store: Store, selection: Selection) -> DataFrame:
    """Return the rows of `filter_patents` that have a section."""
    return filter_patents(store, selection).filter(is_filled("cpc_section"))


def country_links(store: Store, countries: Sequence[str] = ()) -> DataFrame:
    """Return patent-inventor links with the inventor's `country`."""
    inventor_countries = store.inventors.filter(
        isin_or_all("country", countries)
    ).select("inventor_id", "country")
    return lookup_join(
        store.patent_inventors, inventor_countries, "inventor_id", spread_by="patent_id"
    )


def patents_by_inventor(
    store: Store, patents: DataFrame, countries: Sequence[str] = ()
) -> DataFrame:
    """Return one row per patent and inventor, with `inventor_id` and `country`."""
    if not (is_broadcastable(store.inventors) or is_broadcastable(patents)):
        cache_hot_keys(store.patent_inventors, ["inventor_id", "patent_id"])
    return lookup_join(
        country_links(store, countries),
        patents,
        "patent_id",
        spread_by="inventor_id",
        keys_like=store.patent_inventors,
    )


def patents_by_country(
    store: Store, patents: DataFrame, countries: Sequence[str] = ()
) -> DataFrame:
    """Return one row per patent and inventor `country`.

    Pass only the patent columns that are needed: they all take part in the deduplication, which
    reuses the partitioning of the join.
    """
    return patents_by_inventor(store, patents, countries).drop("inventor_id").distinct()


def filter_by_inventor_country(
    store: Store, patents: DataFrame, countries: Sequence[str]
) -> DataFrame:
    """Return patents with an inventor in one of `countries`, or all patents if it is empty."""
    if not countries:
        return patents
    matching_ids = country_links(store, countries).select("patent_id").distinct()
    return patents.join(matching_ids, "patent_id", "left_semi")


def get_company_links(store: Store, patents: DataFrame) -> DataFrame:
    """Return the company links of the given patents, with each patent's `year`."""
    patent_years = patents.select("patent_id", "year")
    return lookup_join(
        store.patent_companies, patent_years, "patent_id", spread_by="company_id"
    )


def count_by_company_year(links: DataFrame) -> DataFrame:
    """Count the links from `get_company_links` per year and company.

    Names are joined after this aggregation, when even a large owner has only a few rows.
    """
    return links.groupBy("year", "company_id").count()


def count_distinct_patents(links: DataFrame, per: str) -> DataFrame:
    """Count distinct patents as `patent_count`, grouped by the `per` column."""
    return links.groupBy(per).agg(count_distinct("patent_id").alias("patent_count"))
