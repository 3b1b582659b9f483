"""Streaming CLI commands. Without `every`, each processes the available files and exits."""

from pyspark.sql import DataFrame, SparkSession

from patentloom import schemas
from patentloom.delivery.source import BULK_NAMES
from patentloom.functions.dates import REPORTING_YEARS, YearRange
from patentloom.sources import files
from patentloom.sources.warehouse import Warehouse
from patentloom.store.tables import open_store
from patentloom.streaming import counts, delivery, ingest, scoring
from patentloom.streaming.arrivals import (
    read_extract_stream,
    read_parquet_stream,
    read_xml_stream,
)
from patentloom.text.classifier import load_or_train


def watch_delivery(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    years: YearRange = REPORTING_YEARS,
    every: str | None = None,
) -> DataFrame:
    """Load all five tab-separated extracts into the store as their files arrive.

    Files are read from the g_patent, g_inventor, g_assignee, g_abstract and g_cpc subdirectories.
    """
    warehouse = Warehouse(spark, store_dir)
    extract_streams = [
        read_extract_stream(
            spark, files.join(input_dir, name), extract, tab_separated=True
        )
        for extract, name in BULK_NAMES.items()
    ]
    delivery.load_delivery(extract_streams, warehouse, years, every).awaitTermination()
    return warehouse.read(delivery.DELIVERY_LOG)


def watch_patents(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    years: YearRange = REPORTING_YEARS,
    tab_separated: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Append new patents to the store as patent files arrive."""
    warehouse = Warehouse(spark, store_dir)
    patent_stream = read_extract_stream(
        spark, input_dir, schemas.RAW_PATENTS, tab_separated=tab_separated
    )
    ingest.ingest_patents(patent_stream, warehouse, years, every).awaitTermination()
    return warehouse.read(ingest.INGEST_LOG)


def watch_links(
    spark: SparkSession,
    patents_dir: str,
    inventors_dir: str,
    store_dir: str,
    years: YearRange = REPORTING_YEARS,
    tab_separated: bool = False,
    every: str | None = None,
) -> None:
    """Append inventor links to the store as patent and inventor files arrive."""
    input_dirs = {
        schemas.RAW_PATENTS: patents_dir,
        schemas.RAW_INVENTORS: inventors_dir,
    }
    extract_streams = [
        read_extract_stream(spark, input_dir, extract, tab_separated=tab_separated)
        for extract, input_dir in input_dirs.items()
    ]
    ingest.link_inventors(
        *extract_streams, Warehouse(spark, store_dir), years, every
    ).awaitTermination()


def watch_grants(
    spark: SparkSession, input_dir: str, store_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert the latest issue of each grant as bulk XML files arrive."""
    warehouse = Warehouse(spark, store_dir)
    ingest.upsert_grants(
        read_xml_stream(spark, input_dir), warehouse, every
    ).awaitTermination()
    return warehouse.read(schemas.GRANTS)


def watch_monthly_volume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    years: YearRange = REPORTING_YEARS,
    tab_separated: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Update monthly patent counts as patent files arrive."""
    warehouse = Warehouse(spark, output_dir)
    patent_stream = read_extract_stream(
        spark, input_dir, schemas.RAW_PATENTS, tab_separated=tab_separated
    )
    counts.count_per_month(patent_stream, warehouse, years, every).awaitTermination()
    return warehouse.read(counts.MONTHLY_VOLUME)


def watch_country_output(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    output_dir: str,
    years: YearRange = REPORTING_YEARS,
    every: str | None = None,
) -> DataFrame:
    """Update patent counts by country and year as Parquet files of inventor links arrive."""
    warehouse = Warehouse(spark, output_dir)
    store = open_store(spark, data_dir)
    link_stream = read_parquet_stream(spark, input_dir, schemas.PATENT_INVENTORS)
    counts.count_per_country(
        link_stream, store, warehouse, years, every
    ).awaitTermination()
    return warehouse.read(counts.COUNTRY_OUTPUT)


def watch_abstracts(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    model_dir: str,
    output_dir: str,
    tab_separated: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Predict a CPC section for each abstract as abstract files arrive."""
    model = load_or_train(spark, open_store(spark, data_dir), model_dir)
    abstract_stream = read_extract_stream(
        spark, input_dir, schemas.RAW_ABSTRACTS, tab_separated=tab_separated
    )
    scoring.score_abstracts(
        abstract_stream, model, output_dir, every
    ).awaitTermination()
    return scoring.read_predictions(spark, output_dir)
