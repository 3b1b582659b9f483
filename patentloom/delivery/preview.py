"""Metrics computed directly from a delivery to validate it before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, when

from patentloom.delivery.clean import cleaned
from patentloom.delivery.extract import filter_lines_by_year
from patentloom.functions.dates import REPORTING_YEARS, YearRange, iso_date
from patentloom.functions.text import is_filled, null_if_empty
from patentloom.operators.dedupe import has_key
from patentloom.operators.joins import lookup_join
from patentloom.operators.scratch import materialize_if_needed
from patentloom.schemas import (
    INVENTORS,
    PATENT_INVENTORS,
    RAW_CPC,
    RAW_PATENTS,
    TableReader,
)
from patentloom.sources.delimited import line_sort_key
from patentloom.store.selection import patents_by_country
from patentloom.store.tables import Store


def get_patent_years(
    delivery: TableReader, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return each valid patent ID with the year of its first row in the year range."""
    patents_df = filter_lines_by_year(delivery, RAW_PATENTS, years)
    return (
        patents_df.filter(is_filled("patent_id"))
        .groupBy("patent_id")
        .agg(
            min_by(F.year(iso_date("patent_date")), line_sort_key(patents_df)).alias(
                "year"
            )
        )
    )


def audit_dates(delivery: TableReader, years: YearRange = REPORTING_YEARS) -> DataFrame:
    """Count rows and distinct patents by date validation outcome, with a sample date for each."""
    year = col("year")
    outcome = (
        when(~is_filled("patent_date"), "no date")
        .when(year.isNull(), "unreadable date")
        .when(year < years.first, "too early")
        .when(year > years.last, "too late")
        .otherwise("kept")
    )
    return (
        delivery(RAW_PATENTS)
        .withColumn("year", F.year(iso_date("patent_date")))
        .groupBy(outcome.alias("outcome"))
        .agg(
            count("*").alias("line_count"),
            count_distinct(null_if_empty("patent_id")).alias("patent_count"),
            F.min("patent_date").alias("example"),
        )
    )


def country_trends(
    delivery: TableReader, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Count patents by inventor country and year, matching a store loaded from this delivery."""
    links_df = materialize_if_needed(
        cleaned(delivery, PATENT_INVENTORS, years), "links"
    )
    store = Store.of(
        {PATENT_INVENTORS: links_df, INVENTORS: cleaned(delivery, INVENTORS, years)}
    )
    return (
        patents_by_country(store, get_patent_years(delivery, years))
        .groupBy("country", "year")
        .count()
    )


def count_by_subclass(
    delivery: TableReader, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Count patents by year and CPC subclass. A patent is counted once under each of its codes."""
    cpc_cols = ["cpc_section", "cpc_class", "cpc_subclass"]
    cpc_df = delivery(RAW_CPC).filter(has_key(cpc_cols))
    return (
        lookup_join(
            cpc_df, get_patent_years(delivery, years), "patent_id", spread_by="line_no"
        )
        .groupBy("year", *cpc_cols)
        .agg(count_distinct("patent_id").alias("patent_count"))
    )
