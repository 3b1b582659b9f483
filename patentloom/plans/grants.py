"""Jobs that write grant records to files and tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from patentloom.grants import parties
from patentloom.grants.parse import flat_records
from patentloom.grants.records import deduplicate_records
from patentloom.grants.table import number_after_stored_files, merge_grants
from patentloom.operators.actions import run_concurrently, create_local_df
from patentloom.operators.scratch import materialize
from patentloom.schemas import GRANTS, Table
from patentloom.sources import files
from patentloom.sources.delimited import write_csv
from patentloom.sources.warehouse import Warehouse

_SAMPLE_HEADER = '<?xml version="1.0" encoding="UTF-8"?>\n<root>'
_SAMPLE_FOOTER = "</root>"


def write_sample(records: DataFrame, output_dir: str) -> DataFrame:
    """Write a few numbered records in order to one XML document, `grant_sample`; return them."""
    spark = records.sparkSession
    path = files.checked_output_path(spark, output_dir, "grant_sample", "txt")
    sample = materialize(records, "sample")
    header_footer = create_local_df(
        spark, [(0, _SAMPLE_HEADER), (2, _SAMPLE_FOOTER)], "part int, record_xml string"
    )
    document = (
        sample.withColumn("part", lit(1))
        .unionByName(header_footer, allowMissingColumns=True)
        .coalesce(1)
        .sortWithinPartitions("part", "file_no", "record_no")
        .select("record_xml")
    )
    document.write.mode("overwrite").text(path)
    return sample


def write_flat_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Flatten and deduplicate records once, write them as CSV `grant_records`, and return them."""
    flat_df = materialize(deduplicate_records(flat_records(records)), "flat-records")
    write_csv(flat_df, output_dir, "grant_records")
    return flat_df


def load_grants(records: DataFrame, warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write flattened records as CSV, merge them into the grants table, and return that table."""
    flat_df = write_flat_records(
        number_after_stored_files(warehouse.snapshot(), records), output_dir
    )
    with warehouse.change() as txn:
        merge_grants(txn, flat_df)
    return warehouse.read(GRANTS).drop("file_no", "record_no")


def write_normalised(records: DataFrame, output_dir: str) -> DataFrame:
    """Write patents, parties and links as CSV tables ready for loading, and return all links."""
    grants = materialize(parties.get_latest_grants(records), "grants")
    write_tables(grants, output_dir)
    return parties.build_party_links(grants)


def write_tables(grants: DataFrame, output_dir: str) -> list[Table]:
    """Write `parties.get_latest_grants` output as CSV store tables; return the tables written."""
    spark = grants.sparkSession
    tables = parties.build_normalised_tables(grants)
    run_concurrently(
        spark, tables, lambda table: write_csv(tables[table], output_dir, table.name)
    )
    return list(tables)
