"""Read-only summary, audit and lookup queries for the store at a given location."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patentloom.delivery.clean import cleaned
from patentloom.delivery.source import open_delivery
from patentloom.functions.dates import ALL_YEARS, REPORTING_YEARS, YearRange
from patentloom.store import audit, records, summaries
from patentloom.store.tables import Store, open_store


def patent_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per year, section and country, with 'ALL' rows counting each patent once."""
    return summaries.yearly_summary(open_store(spark, data_dir))


def company_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per year and owner, classified as university, government or corporate."""
    return summaries.company_summary(open_store(spark, data_dir))


def monthly_volume_summary(
    spark: SparkSession, data_dir: str, years: YearRange = ALL_YEARS
) -> DataFrame:
    """Count patents per filing month."""
    return summaries.monthly_summary(open_store(spark, data_dir), years)


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids that are referenced by links or abstracts but missing from the store."""
    return audit.find_broken_references(open_store(spark, data_dir))


def delivery_conflicts(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = REPORTING_YEARS,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Return delivered values a load would skip because their key exists with a different value."""
    delivery = open_delivery(spark, delivery_dir or data_dir)
    delivered = Store(partial(cleaned, delivery, years=years))
    return audit.find_conflicts(open_store(spark, data_dir), delivered)


def latest_filing_details(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the latest filings, with one row per combination of inventor and owner."""
    return records.get_latest_details(open_store(spark, data_dir), limit)


def patent_search(
    spark: SparkSession, data_dir: str, text: str = "battery"
) -> DataFrame:
    """Return patents whose title or abstract contains `text`."""
    return records.search(open_store(spark, data_dir), text)
