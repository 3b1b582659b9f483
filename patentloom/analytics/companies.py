"""Patent ownership analytics: company rankings, market share and assignee types."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, lower, try_divide

from patentloom.functions.aggregates import sum_if
from patentloom.functions.dates import REPORTING_YEARS, YearRange
from patentloom.functions.names import is_government, is_university
from patentloom.store.selection import (
    DEFAULT_SELECTION,
    Selection,
    count_by_company_year,
    count_distinct_patents,
    filter_patents,
    filter_by_inventor_country,
    get_company_links,
)
from patentloom.store.tables import Store


def count_patents(store: Store) -> DataFrame:
    """Return every company with its count of distinct linked patents, or 0 if it has none."""
    counts = count_distinct_patents(store.patent_companies, per="company_id")
    return store.companies.join(counts, "company_id", "left").fillna(
        {"patent_count": 0}
    )


def get_top_companies(store: Store, limit: int = 10) -> DataFrame:
    """Return the top companies by patent count, breaking ties by ascending id."""
    return count_patents(store).orderBy(desc("patent_count"), "company_id").limit(limit)


def market_share(
    store: Store,
    years: YearRange = REPORTING_YEARS,
    split_year: int = 2014,
    limit: int = 50,
) -> DataFrame:
    """Return the top owners with their market share and percentage change between two periods.

    Owners are grouped by case-insensitive name, and shares are relative to the total of the top
    `limit` owners. `count_2000s` covers the years before `split_year` and `count_2010s` the rest.
    """
    in_later_period = col("year") >= split_year
    period_counts = (
        count_by_company_year(
            get_company_links(store, filter_patents(store, Selection(years)))
        )
        .join(store.companies, "company_id")
        .groupBy(lower("company_name").alias("owner"))
        .agg(
            F.min("company_name").alias("company_name"),
            sum_if(~in_later_period, "count").alias("count_2000s"),
            sum_if(in_later_period, "count").alias("count_2010s"),
            F.sum("count").alias("total_count"),
        )
    )
    top_owners = period_counts.orderBy(desc("total_count"), "owner").limit(limit)
    top_owners_total = F.sum("total_count").over(Window.partitionBy())
    change_pct = try_divide(
        100.0 * (col("count_2010s") - col("count_2000s")), "count_2000s"
    )
    return top_owners.drop("owner").withColumns(
        {
            "market_share": 100.0 * col("total_count") / top_owners_total,
            "decade_change_pct": coalesce(change_pct, lit(0.0)),
        }
    )


def type_trend(store: Store, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Count patent-company links per year for universities, government bodies and corporations."""
    patents = filter_by_inventor_country(
        store, filter_patents(store, selection), selection.countries
    )
    return count_links_by_type(store, patents)


def count_links_by_type(store: Store, patents: DataFrame) -> DataFrame:
    """Count the given patents' company links by year and assignee type.

    Returns three rows per year, including zero counts. Unlike in the company summary, a name such
    as 'National Institute' is counted under two types.
    """
    type_flags = store.companies.select(
        "company_id",
        is_university(col("company_name")).alias("is_university"),
        is_government(col("company_name")).alias("is_government"),
    )
    conditions = {
        "Corporate": ~col("is_university") & ~col("is_government"),
        "University": col("is_university"),
        "Government": col("is_government"),
    }
    return (
        count_by_company_year(get_company_links(store, patents))
        .join(type_flags, "company_id")
        .groupBy("year")
        .agg(
            *[
                sum_if(condition, "count").alias(name)
                for name, condition in conditions.items()
            ]
        )
        .unpivot("year", list(conditions), "type", "count")
    )
