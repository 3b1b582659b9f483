"""Predefined queries over a folder of bulk XML files or its `grant_files` table."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.grants.citations import compute_impact_scores
from patentloom.grants.parse import build_fact_sheets, profile_structure
from patentloom.grants.source import open_records
from patentloom.store.tables import open_store


def xml_key_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fact sheet for each grant: label, title, filing date, inventors and assignees."""
    return build_fact_sheets(open_records(spark, data_dir))


def xml_structure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the XML element paths used by the grants, with counts for detecting schema drift."""
    return profile_structure(open_records(spark, data_dir))


def citation_score(
    spark: SparkSession, data_dir: str, grants_dir: str | None = None
) -> DataFrame:
    """Return each stored patent's five-year citation count and the resulting impact score."""
    records = open_records(spark, grants_dir or data_dir)
    return compute_impact_scores(open_store(spark, data_dir).patents, records)
