"""Predefined queries over a delivery: a directory of TSV extracts or `raw_*` tables."""

from pyspark.sql import DataFrame, SparkSession

from patentloom import schemas
from patentloom.delivery import preview
from patentloom.delivery.clean import cleaned
from patentloom.delivery.source import open_delivery
from patentloom.functions.dates import REPORTING_YEARS, YearRange


def clean_patents(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return typed patent records from the delivery, using each one's first row and CPC section."""
    return cleaned(open_delivery(spark, data_dir), schemas.PATENTS, years)


def clean_inventors(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return the delivery's inventors with full names and normalised countries."""
    return cleaned(open_delivery(spark, data_dir), schemas.INVENTORS, years)


def clean_companies(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return the delivery's assignees with legal forms removed from their names."""
    return cleaned(open_delivery(spark, data_dir), schemas.COMPANIES, years)


def clean_patent_inventors(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return the delivery's distinct patent-inventor pairs."""
    return cleaned(open_delivery(spark, data_dir), schemas.PATENT_INVENTORS, years)


def clean_patent_companies(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return the delivery's distinct patent-company pairs."""
    return cleaned(open_delivery(spark, data_dir), schemas.PATENT_COMPANIES, years)


def clean_abstracts(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return one full abstract for each patent in the delivery that has an abstract row."""
    return cleaned(open_delivery(spark, data_dir), schemas.ABSTRACTS, years)


def delivery_country_trends(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Count the delivery's patents by country and year as a pre-load check."""
    return preview.country_trends(open_delivery(spark, data_dir), years)


def delivery_cpc_breakdown(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Count the delivery's patents by year and CPC subclass, a finer grain than the store keeps."""
    return preview.count_by_subclass(open_delivery(spark, data_dir), years)


def delivery_date_audit(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Report how many patent rows extraction would drop and why, to detect date format changes."""
    return preview.audit_dates(open_delivery(spark, data_dir), years)
