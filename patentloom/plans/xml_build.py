"""End-to-end XML pipeline: extract grants, normalise them, load the store and write reports."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, format_string, lit

from patentloom.grants import parties
from patentloom.operators.actions import run_concurrently
from patentloom.operators.scratch import materialize
from patentloom.plans.grants import write_tables
from patentloom.plans.load import load, read_cleaned
from patentloom.plans.stages import stage
from patentloom.sources import files
from patentloom.sources.delimited import write_csv, write_json
from patentloom.sources.warehouse import Warehouse
from patentloom.store.tables import Store

TOP_COMPANIES = 10


def build_from_grants(
    records_df: DataFrame, store_dir: str, output_dir: str
) -> DataFrame:
    """Load each grant's latest version into the store and return the union of the four reports.

    The job is idempotent: every stage either overwrites its output or inserts only new keys.

    Args:
        store_dir: the warehouse directory, created if missing.
        output_dir: destination for `records` (JSON), `tables` (CSV) and `reports` (both formats).
    """
    spark = records_df.sparkSession
    warehouse = Warehouse(spark, store_dir)
    tables_dir = files.join(output_dir, "tables")
    with stage(spark, "extract"):
        grants_df = parties.get_latest_grants(records_df)
        write_json(grants_df, output_dir, "records")
    with stage(spark, "normalise"):
        extracted_df = spark.read.json(
            files.join(output_dir, "records"), grants_df.schema
        )
        tables = write_tables(materialize(extracted_df, "grants"), tables_dir)
    with stage(spark, "load"):
        load(warehouse, read_cleaned(spark, tables_dir, tables, unique_keys=True))
    with stage(spark, "report"):
        store = Store.from_warehouse(warehouse)
        reports = {
            name: build_report(store).toDF("label", "count")
            for name, build_report in REPORTS.items()
        }
        for file_format, writer in (("csv", write_csv), ("json", write_json)):
            report_dir = files.join(output_dir, "reports", file_format)
            run_concurrently(
                spark, reports, lambda name: writer(reports[name], report_dir, name)
            )
    report_dfs = [
        df.select(lit(name).alias("report"), "*") for name, df in reports.items()
    ]
    return reduce(DataFrame.union, report_dfs)


def _total_patents(store: Store) -> DataFrame:
    return store.patents.select(lit("ALL"), count("*"))


def _patents_per_year(store: Store) -> DataFrame:
    year = format_string("%04d", F.year("filing_date")).alias("year")
    return (
        store.patents.filter("filing_date IS NOT NULL")
        .groupBy(year)
        .count()
        .orderBy("year")
    )


def _inventors_per_country(store: Store) -> DataFrame:
    return store.inventors.groupBy("country").count().orderBy(desc("count"), "country")


def _top_companies(store: Store) -> DataFrame:
    """Return the top companies by patent count.

    Company IDs are hashes of the name here, so links can be aggregated before joining the names.
    """
    return (
        store.patent_companies.groupBy("company_id")
        .count()
        .join(store.companies, "company_id")
        .groupBy("company_name")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "company_name")
        .limit(TOP_COMPANIES)
    )


REPORTS = {
    "total_patents": _total_patents,
    "patents_per_year": _patents_per_year,
    "inventors_per_country": _inventors_per_country,
    "top_companies": _top_companies,
}
