"""The end-to-end batch pipeline: extract, clean, load, summarise and report."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.delivery.source import read_delivery
from patentloom.functions.dates import REPORTING_YEARS, YearRange
from patentloom.operators.actions import create_local_df
from patentloom.plans.clean import clean
from patentloom.plans.extract import extract, read_extracted
from patentloom.plans.load import load, read_cleaned
from patentloom.plans.reports import write_reports
from patentloom.plans.stages import stage
from patentloom.plans.summaries import refresh
from patentloom.schemas import EXTRACTS
from patentloom.sources import files
from patentloom.sources.warehouse import Warehouse
from patentloom.store.tables import Store


def build(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    output_dir: str,
    years: YearRange = REPORTING_YEARS,
) -> DataFrame:
    """Run all stages on a delivery and return the row count of each output.

    The job is idempotent: every stage either overwrites its output or inserts only new keys. After
    an interruption at any point, it can be rerun with the same result.

    Args:
        input_dir: the folder containing the tab-separated extracts.
        store_dir: the warehouse folder; it and its tables are created if missing.
        output_dir: the parent of the output folders `extracted`, `cleaned` and `reports`.
    """
    warehouse = Warehouse(spark, store_dir)
    extracted_dir, cleaned_dir, reports_dir = (
        files.join(output_dir, name) for name in ("extracted", "cleaned", "reports")
    )
    with stage(spark, "extract"):
        extract_counts = extract(
            read_delivery(spark, input_dir), extracted_dir, years
        ).lines
    with stage(spark, "clean"):
        clean_counts = clean(spark, read_extracted(spark, extracted_dir), cleaned_dir)
    with stage(spark, "load"):
        incoming = read_cleaned(spark, cleaned_dir, unique_keys=True, line_breaks=False)
        load_counts = load(warehouse, incoming, refresh_follows=True)
    with stage(spark, "summary"):
        summary_counts = refresh(warehouse)
    with stage(spark, "report"):
        report_counts = write_reports(
            spark, Store.from_warehouse(warehouse), reports_dir
        ).records

    line_counts = dict.fromkeys(EXTRACTS, 0) | {
        table: counts.kept for table, counts in extract_counts.items()
    }
    output_counts = [
        *[("extract", table.name, count) for table, count in line_counts.items()],
        *[
            ("clean", table.name, counts.final_rows)
            for table, counts in clean_counts.items()
        ],
        *[
            ("load", table.name, counts.rows_after)
            for table, counts in load_counts.items()
        ],
        *[("summary", table.name, count) for table, count in summary_counts.items()],
        *[("report", name, count) for name, count in report_counts.items()],
    ]
    return create_local_df(
        spark, output_counts, "stage string, output_name string, row_count bigint"
    )
