"""Batch job commands. Each parameter becomes a CLI option of the same name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patentloom.analytics import indicators
from patentloom.delivery.source import read_delivery
from patentloom.functions.dates import REPORTING_YEARS, YearRange
from patentloom.grants.source import open_records
from patentloom.operators.actions import create_local_df
from patentloom.plans import (
    build,
    clean,
    extract,
    grants,
    load,
    reports,
    summaries,
    transfer,
)
from patentloom.plans.counts import counts_table
from patentloom.sources.database import Database
from patentloom.sources.delimited import conform_to_schema, read_csv
from patentloom.sources.warehouse import Warehouse
from patentloom.store.bucketed import publish_bucketed
from patentloom.store.selection import DEFAULT_SELECTION, Selection
from patentloom.store.tables import open_store, create_writable_copy
from patentloom.text.classifier import load_or_train
from patentloom.text.model import predict


def build_all(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    output_dir: str,
    years: YearRange = REPORTING_YEARS,
) -> DataFrame:
    """Run all five pipeline stages to load TSV extracts into the store and write reports."""
    return build.build(spark, input_dir, store_dir, output_dir, years)


def extract_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    years: YearRange = REPORTING_YEARS,
) -> DataFrame:
    """Stage 1: filter TSV extracts to the patents in a year range."""
    extraction = extract.extract(read_delivery(spark, input_dir), output_dir, years)
    return counts_table(spark, extraction.lines)


def clean_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Stage 2: transform extracted files into six cleaned CSV tables."""
    extracted_tables = extract.read_extracted(spark, input_dir)
    return counts_table(spark, clean.clean(spark, extracted_tables, output_dir))


def load_files(spark: SparkSession, input_dir: str, store_dir: str) -> DataFrame:
    """Stage 3: load cleaned CSV tables into the store and update its summary tables."""
    source_tables = load.read_cleaned(spark, input_dir)
    return counts_table(spark, load.load(Warehouse(spark, store_dir), source_tables))


def publish_reports(spark: SparkSession, store_dir: str, output_dir: str) -> DataFrame:
    """Stages 4 and 5: rebuild the store's summary tables and write the standard reports."""
    summaries.refresh(Warehouse(spark, store_dir))
    return reports.write_reports(
        spark, open_store(spark, store_dir), output_dir
    ).summary


def country_shares(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Report each country's share of patents from cleaned CSV tables, without using a store."""
    return reports.write_country_shares(spark, input_dir, output_dir)


def adopt_store(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Create a store from existing Parquet tables without copying the data."""
    create_writable_copy(spark, data_dir, store_dir)


def compact_store(spark: SparkSession, store_dir: str) -> None:
    """Compact the small files left in a store by repeated loads."""
    with Warehouse(spark, store_dir).change() as transaction:
        transaction.compact()


def bucket_store(
    spark: SparkSession, data_dir: str, database: str, buckets: int
) -> None:
    """Copy a store into bucketed catalog tables, accessible as catalog:<database>."""
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        raise RuntimeError(
            "the copy would be forgotten at once; configure a lasting metastore"
        )
    publish_bucketed(spark, open_store(spark, data_dir).read, database, buckets)


def store_to_database(spark: SparkSession, store_dir: str) -> DataFrame:
    """Export the store to the database configured in the environment and verify the copy."""
    database = Database.from_environment(spark)
    return counts_table(
        spark, transfer.transfer(open_store(spark, store_dir), database)
    )


def store_from_database(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load the six tables into the store from the database configured in the environment."""
    source_tables = transfer.fetch(Database.from_environment(spark))
    return counts_table(spark, load.load(Warehouse(spark, store_dir), source_tables))


def load_grants(
    spark: SparkSession, input_dir: str, store_dir: str, output_dir: str
) -> DataFrame:
    """Load a directory of bulk XML files, keeping the latest version of each grant."""
    warehouse = Warehouse(spark, store_dir)
    return grants.load_grants(open_records(spark, input_dir), warehouse, output_dir)


def compare_with_gdp(
    spark: SparkSession,
    data_dir: str,
    figures: str,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Correlate patent counts by country with GDP from a CSV (country, gdp_trillions)."""
    gdp_df = conform_to_schema(read_csv(spark, figures), indicators.GDP)
    return indicators.correlate_patents_with_gdp(
        open_store(spark, data_dir), gdp_df, selection
    )


def compare_with_research(
    spark: SparkSession,
    data_dir: str,
    figures: str,
    lag_years: int = 2,
    selection: Selection = indicators.RESEARCH_LEADERS,
) -> DataFrame:
    """Join yearly patent counts to R&D spending from a CSV (country, year, rd_spending_pct)."""
    spending_df = conform_to_schema(
        read_csv(spark, figures), indicators.RESEARCH_SPENDING
    )
    store = open_store(spark, data_dir)
    return indicators.join_research_spending(store, spending_df, lag_years, selection)


def classify_texts(
    spark: SparkSession, data_dir: str, model_dir: str, texts: Sequence[str]
) -> DataFrame:
    """Predict the CPC section of abstracts passed on the command line."""
    model = load_or_train(spark, open_store(spark, data_dir), model_dir)
    return predict(
        model, create_local_df(spark, zip(texts), "abstract string"), "abstract"
    )
