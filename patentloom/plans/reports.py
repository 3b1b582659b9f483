"""Final stage: export report files for consumers that do not use Spark."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

from patentloom.analytics import (
    companies,
    countries,
    forecasts,
    inventors,
    trajectories,
)
from patentloom.operators.actions import run_concurrently, create_local_df
from patentloom.schemas import INVENTORS, PATENT_INVENTORS, Table
from patentloom.sources import delimited, files
from patentloom.store.records import build_wide_records
from patentloom.store.tables import Store

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "status string, top_inventors_count bigint, top_companies_count bigint, "
    "forecast_years_predicted bigint, clusters_generated bigint, message string"
)


class ReportRun(NamedTuple):
    """The one-row `summary` of a run, and the number of `records` in each written report."""

    summary: DataFrame
    records: dict[str, int]


def write_reports(spark: SparkSession, store: Store, output_dir: str) -> ReportRun:
    """Overwrite the five standard reports, then write the run summary only if all succeeded."""
    country_years_df = trajectories.country_years(store)
    cluster_observation = Observation()

    def build_clusters() -> DataFrame:
        cluster_ids = collect_set("cluster").alias("clusters")
        return trajectories.clusters(country_years_df).observe(
            cluster_observation, cluster_ids
        )

    reports = {
        "top_inventors": (delimited.write_csv, lambda: inventors.build_profiles(store)),
        "top_companies": (delimited.write_csv, lambda: companies.market_share(store)),
        "country_trends": (
            delimited.write_csv,
            lambda: countries.with_totals(country_years_df),
        ),
        "patent_forecasts": (
            delimited.write_json,
            lambda: forecasts.forecast_total_volume(store),
        ),
        "technology_clusters": (delimited.write_csv, build_clusters),
    }

    def write_report(name: str) -> int:
        writer, build_report = reports[name]
        return writer(build_report(), output_dir, name)

    record_counts = run_concurrently(spark, reports, write_report)
    summary_row = (
        "success",
        record_counts["top_inventors"],
        record_counts["top_companies"],
        record_counts["patent_forecasts"],
        len(cluster_observation.get["clusters"]),
        f"{len(reports)} reports were written.",
    )
    summary_df = create_local_df(spark, [summary_row], _SUMMARY_SCHEMA)
    record_counts["report_summary"] = delimited.write_json(
        summary_df, output_dir, "report_summary"
    )
    logger.info("reports in %s: %s", output_dir, record_counts)
    return ReportRun(summary_df, record_counts)


def write_country_shares(
    spark: SparkSession, cleaned_dir: str, output_dir: str
) -> DataFrame:
    """Write and return `country_shares`, using only the cleaned inventor and link files."""

    def read_table(table: Table, path: str) -> DataFrame:
        return delimited.conform_to_schema(delimited.read_csv(spark, path), table)

    required_tables = (INVENTORS, PATENT_INVENTORS)
    tables = delimited.read_available_tables(
        spark, cleaned_dir, required_tables, "csv", read_table
    )
    missing_tables = [table.name for table in required_tables if table not in tables]
    if missing_tables:
        raise FileNotFoundError(f"{cleaned_dir} lacks {' and '.join(missing_tables)}")
    shares_df = countries.compute_patent_shares(Store.of(tables))
    delimited.write_csv(shares_df, output_dir, "country_shares")
    return shares_df


def write_wide_records(spark: SparkSession, store: Store, output_dir: str) -> DataFrame:
    """Overwrite and return the Parquet table `patent_records`, one denormalised row per patent."""
    records_df = build_wide_records(store)
    path = files.checked_output_path(spark, output_dir, "patent_records", "parquet")
    records_df.write.parquet(path, mode="overwrite")
    return spark.read.schema(records_df.schema).parquet(path)
