"""Pre-aggregated patent counts that let analyses and dashboards avoid scanning the large tables."""

from collections.abc import Callable, Collection
from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trunc

from patentloom.functions.dates import ALL_YEARS, YearRange
from patentloom.functions.names import owner_type
from patentloom.functions.text import is_filled
from patentloom.operators.actions import run_concurrently
from patentloom.schemas import (
    COMPANY_SUMMARY,
    COUNTRY_CUBE,
    MONTHLY_SUMMARY,
    YEARLY_SUMMARY,
    Table,
)
from patentloom.sources.warehouse import Transaction
from patentloom.store.selection import (
    Selection,
    count_by_company_year,
    patents_by_country,
    filter_patents,
    isin_or_all,
    get_company_links,
    filter_patents_with_section,
)
from patentloom.store.tables import Store

# Country value of the yearly summary's total rows, which include patents without inventors.
ALL_COUNTRIES = "ALL"

_UNFILTERED_SELECTION = Selection(ALL_YEARS)


def country_cube(
    store: Store, selection: Selection = _UNFILTERED_SELECTION
) -> DataFrame:
    """Count selected patents per year, section and inventor country, using the stored cube if any.

    Patents without a section are included. Each patent has one year and one section, so any count
    by country can be rolled up from these rows.
    """
    if COUNTRY_CUBE in store.summaries:
        return store.read(COUNTRY_CUBE).filter(_matches_selection(selection))
    patents = filter_patents(store, selection).select(
        "patent_id", "year", "cpc_section"
    )
    return (
        patents_by_country(store, patents, selection.countries)
        .groupBy(*COUNTRY_CUBE.key)
        .count()
    )


def yearly_summary(store: Store) -> DataFrame:
    """Count patents with a section per year, section and country, plus cross-country 'ALL' totals.

    A patent counts in each of its countries, so 'ALL' is not the sum of the other rows.
    """
    return _get_country_counts(store, _UNFILTERED_SELECTION).unionByName(
        _get_overall_counts(store, _UNFILTERED_SELECTION)
    )


def get_yearly_counts(store: Store, selection: Selection) -> DataFrame:
    """Return yearly counts for the selected countries ('ALL' if none), preferring stored summaries."""
    if selection.countries:
        return _get_country_counts(store, selection)
    if YEARLY_SUMMARY in store.summaries:
        overall_selection = replace(selection, countries=[ALL_COUNTRIES])
        return store.read(YEARLY_SUMMARY).filter(_matches_selection(overall_selection))
    return _get_overall_counts(store, selection)


def company_summary(store: Store) -> DataFrame:
    """Count patents per year and owner, and add the owner's type."""
    owner_types = store.companies.select(
        "company_id", owner_type(col("company_name")).alias("type")
    )
    counts = count_by_company_year(
        get_company_links(
            store, filter_patents(store, _UNFILTERED_SELECTION)
        ).distinct()
    )
    return counts.join(owner_types, "company_id").select(*COMPANY_SUMMARY.columns)


def monthly_summary(store: Store, years: YearRange = ALL_YEARS) -> DataFrame:
    """Count patents, with or without a section, per filing month, using the stored summary if any."""
    if MONTHLY_SUMMARY in store.summaries:
        return store.read(MONTHLY_SUMMARY).filter(years.holds_date(col("month")))
    month = trunc("filing_date", "month").alias("month")
    return filter_patents(store, Selection(years)).groupBy(month).count()


BUILDERS: dict[Table, Callable[[Store], DataFrame]] = {
    COUNTRY_CUBE: country_cube,
    YEARLY_SUMMARY: yearly_summary,
    COMPANY_SUMMARY: company_summary,
    MONTHLY_SUMMARY: monthly_summary,
}


def rebuild_summaries(
    txn: Transaction, summaries: Collection[Table]
) -> dict[Table, int]:
    """Recompute summaries from the transaction's current state and return their row counts."""
    read = cache(txn.read)

    def rebuild_sequentially(tables: tuple[Table, ...]) -> dict[Table, int]:
        row_counts: dict[Table, int] = {}
        for table in tables:
            if table in summaries:
                summary_df = BUILDERS[table](Store(read, summaries=list(row_counts)))
                row_counts[table] = txn.replace(table, summary_df).row_count
        return row_counts

    # The yearly summary depends on the cube. The other two are independent and run concurrently.
    table_groups = [
        (COUNTRY_CUBE, YEARLY_SUMMARY),
        (COMPANY_SUMMARY,),
        (MONTHLY_SUMMARY,),
    ]
    results = run_concurrently(txn.spark, table_groups, rebuild_sequentially).values()
    return {
        table: count for row_counts in results for table, count in row_counts.items()
    }


def _matches_selection(selection: Selection) -> Column:
    return (
        selection.years.holds_year(col("year"))
        & isin_or_all("cpc_section", selection.sections)
        & isin_or_all("country", selection.countries)
    )


def _get_country_counts(store: Store, selection: Selection) -> DataFrame:
    cube = country_cube(store, selection)
    return cube.filter(is_filled("cpc_section") & (col("country") != ALL_COUNTRIES))


def _get_overall_counts(store: Store, selection: Selection) -> DataFrame:
    patents = filter_patents_with_section(store, selection).withColumn(
        "country", lit(ALL_COUNTRIES)
    )
    return patents.groupBy(*YEARLY_SUMMARY.key).count()
