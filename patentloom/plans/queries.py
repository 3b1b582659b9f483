"""Predefined jobs that run on the store, delivery or grant files in `data_dir`.

Store changes are written to `store_dir`, which is initialised as a copy of `data_dir` unless it
already contains a store. Output files are written to `output_dir`. If either is omitted, the job
does a trial run in a scratch directory. Jobs that need both a store and a delivery read the
delivery from `delivery_dir`, if given.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from patentloom.delivery.clean import (
    UNKNOWN_COMPANY_ID,
    UNKNOWN_INVENTOR_ID,
    cleaned,
    get_corrected_patents,
)
from patentloom.delivery.markers import NULL_MARKERS
from patentloom.delivery.source import open_delivery, read_available_extracts
from patentloom.functions.dates import REPORTING_YEARS, YearRange
from patentloom.grants.source import read_first_records, open_records
from patentloom.operators.actions import create_local_df
from patentloom.operators.scratch import scratch_folder
from patentloom.plans import (
    clean,
    delete,
    extract,
    grants,
    load,
    reports,
    summaries,
    xml_build,
)
from patentloom.schemas import COMPANIES, INVENTORS, PATENT_INVENTORS, PATENTS
from patentloom.sources import files
from patentloom.store.listing import listed
from patentloom.store.tables import Store, open_store, create_writable_copy


def null_marker_collapse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Write the delivery with markers such as 'N/A' set to null, and return per-column counts."""
    delivery = read_available_extracts(spark, data_dir)
    return extract.write_with_normalised_nulls(
        spark, delivery, _resolve_output_dir(spark, output_dir), markers
    )


def append_new_patents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Append new patents from the delivery and return all patents with an `is_new` flag."""
    incoming_df = cleaned(open_delivery(spark, delivery_dir or data_dir), PATENTS)
    warehouse = create_writable_copy(spark, data_dir, store_dir)
    existing_df = warehouse.read(PATENTS).withColumn("is_new", lit(False))
    return existing_df.union(
        load.append(warehouse, PATENTS, incoming_df).withColumn("is_new", lit(True))
    )


def append_new_inventor_links(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Append new inventor links from the delivery and return only the inserted rows."""
    incoming_df = cleaned(
        open_delivery(spark, delivery_dir or data_dir), PATENT_INVENTORS
    )
    return load.append(
        create_writable_copy(spark, data_dir, store_dir), PATENT_INVENTORS, incoming_df
    )


def upsert_patent_corrections(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Upsert the last delivered row per patent and return all patents with the action taken."""
    incoming_df = get_corrected_patents(open_delivery(spark, delivery_dir or data_dir))
    return load.upsert_corrections(
        create_writable_copy(spark, data_dir, store_dir), PATENTS, incoming_df
    )


def summary_after_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Load the delivery's patents and inventors, and return the yearly summary before and after."""
    delivery = open_delivery(spark, delivery_dir or data_dir)
    incoming_dfs = {
        table: cleaned(delivery, table)
        for table in (PATENTS, INVENTORS, PATENT_INVENTORS)
    }
    return load.load_and_compare(
        create_writable_copy(spark, data_dir, store_dir), incoming_dfs
    )


def store_cascade_delete(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    years: YearRange = REPORTING_YEARS,
    patent_ids: Sequence[str] = (),
    inventor_ids: Sequence[str] = (UNKNOWN_INVENTOR_ID,),
    company_ids: Sequence[str] = (UNKNOWN_COMPANY_ID,),
) -> DataFrame:
    """Delete patents outside `years` and rows with the given IDs, cascading to referencing rows.

    The inventor and company IDs default to the placeholders for missing inventors and assignees.
    Returns the deleted rows.
    """
    ids_by_table = {
        PATENTS: patent_ids,
        INVENTORS: inventor_ids,
        COMPANIES: company_ids,
    }
    id_dfs = {
        table: create_local_df(
            spark, zip(ids_by_table[table]), f"{table.key[0]} string"
        )
        for table in ids_by_table
    }
    return listed(
        delete.cascade_delete(
            create_writable_copy(spark, data_dir, store_dir), id_dfs, years
        )
    )


def refresh_summaries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the three summary tables, and return their control totals per year."""
    warehouse = create_writable_copy(spark, data_dir, store_dir)
    summaries.refresh(warehouse)
    return summaries.control_totals(Store.from_warehouse(warehouse))


def export_reports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the summaries, write the standard reports, and return the run summary."""
    warehouse = create_writable_copy(spark, data_dir, store_dir)
    summaries.refresh(warehouse)
    store = Store.from_warehouse(warehouse)
    return reports.write_reports(
        spark, store, _resolve_output_dir(spark, output_dir)
    ).summary


def patent_flat_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one denormalised record per patent, for consumers that cannot join tables."""
    store = open_store(spark, data_dir)
    return reports.write_wide_records(
        spark, store, _resolve_output_dir(spark, output_dir)
    )


def xml_sample_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, limit: int = 100
) -> DataFrame:
    """Write the first `limit` grants to one sample XML file for development, and return them."""
    return grants.write_sample(
        read_first_records(spark, data_dir, limit),
        _resolve_output_dir(spark, output_dir),
    )


def xml_flat_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every parseable grant as a flat bibliographic CSV row, and return the rows."""
    return grants.write_flat_records(
        open_records(spark, data_dir), _resolve_output_dir(spark, output_dir)
    )


def xml_normalize_parties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the grants as patent, party and link tables, and return the links."""
    return grants.write_normalised(
        open_records(spark, data_dir), _resolve_output_dir(spark, output_dir)
    )


def xml_full_build(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Normalise grant files, load them into a dedicated store, and generate reports."""
    store_dir = store_dir or scratch_folder(spark, "store")
    records_df = open_records(spark, data_dir)
    return xml_build.build_from_grants(
        records_df, store_dir, _resolve_output_dir(spark, output_dir)
    )


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_folder(spark, "output")
