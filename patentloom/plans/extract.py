"""Stage 1: filter the tab-separated extracts to a year range and write them as CSV."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from patentloom.delivery.extract import (
    get_field_columns,
    flag_dependents,
    flag_patents,
    kept,
    valid_ids,
)
from patentloom.delivery.markers import NULL_MARKERS, normalise_nulls, profile_field
from patentloom.functions.dates import REPORTING_YEARS, YearRange, iso_date
from patentloom.operators.actions import run_concurrently, create_local_df
from patentloom.operators.scratch import materialize
from patentloom.schemas import EXTRACTS, RAW_PATENTS, Table
from patentloom.sources import delimited

logger = logging.getLogger(__name__)


class LineCounts(NamedTuple):
    read: int
    kept: int


class Extraction(NamedTuple):
    """The number of distinct patents in the year range, and the line counts per written extract."""

    valid_patents: int
    lines: dict[Table, LineCounts]


def extract(
    delivery: Mapping[Table, DataFrame],
    output_dir: str,
    years: YearRange = REPORTING_YEARS,
) -> Extraction:
    """Filter each extract to the patents in the year range and write its lines in unquoted form.

    A missing extract is written empty, so no stale lines remain from a previous delivery.
    """
    if RAW_PATENTS not in delivery:
        raise FileNotFoundError(f"the delivery has no {RAW_PATENTS.name} extract")
    spark = delivery[RAW_PATENTS].sparkSession
    id_metrics = Observation()
    ids = valid_ids(delivery[RAW_PATENTS], years).observe(
        id_metrics, count("*").alias("patents")
    )
    patent_ids = materialize(ids, "valid-ids")

    def flag_lines(table: Table) -> DataFrame:
        lines = delivery[table]
        if table == RAW_PATENTS:
            return flag_patents(lines, years)
        if "patent_id" in lines.columns:
            return flag_dependents(lines, patent_ids)
        logger.warning("%s has no patent_id and passes unfiltered", table.name)
        return lines.withColumns(
            {"patent_id": lit(None).cast("string"), "kept": lit(True)}
        )

    def write_table(table: Table) -> LineCounts:
        observation = Observation()
        lines = kept(flag_lines(table).observe(observation, count("*").alias("read")))
        num_written = delimited.write_csv(
            delimited.conform_to_schema(lines, table), output_dir, table.name
        )
        logger.info(
            "%s: read %d lines, kept %d",
            table.name,
            observation.get["read"],
            num_written,
        )
        return LineCounts(observation.get["read"], num_written)

    for table in EXTRACTS:
        if table not in delivery:
            logger.warning("%s was not delivered and is left empty", table.name)
            delimited.write_csv(
                create_local_df(spark, [], table.schema), output_dir, table.name
            )
    result = Extraction(
        id_metrics.get["patents"], run_concurrently(spark, delivery, write_table)
    )
    logger.info(
        "%d valid patents in %d-%d", result.valid_patents, years.first, years.last
    )
    return result


def read_extracted(spark: SparkSession, extracted_dir: str) -> dict[Table, DataFrame]:
    """Read the output of `extract` for each extract present in the folder."""

    def read_table(table: Table, path: str) -> DataFrame:
        lines = delimited.read_csv(spark, path, line_breaks=False)
        return delimited.conform_to_schema(delimited.with_line_numbers(lines), table)

    return delimited.read_available_tables(
        spark, extracted_dir, EXTRACTS, "csv", read_table
    )


def build_line_index(extracted: Mapping[Table, DataFrame]) -> DataFrame:
    """Build an index of all extracted lines with their patent id and, for patents, the date."""

    def build_entries(table: Table) -> DataFrame:
        date = (
            iso_date("patent_date") if table == RAW_PATENTS else lit(None).cast("date")
        )
        source = lit(table.name).alias("source_table")
        return extracted[table].select(
            source, "line_no", "patent_id", date.alias("patent_date")
        )

    return reduce(DataFrame.unionByName, map(build_entries, extracted))


def write_with_normalised_nulls(
    spark: SparkSession,
    delivery: Mapping[Table, DataFrame],
    output_dir: str,
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Write the extracts with empty fields and null markers as nulls; return column profiles."""

    def write_table(table: Table) -> list[tuple]:
        lines = delivery[table]
        observation = Observation()
        profiles = [
            profile_field(field, null_markers).alias(field)
            for field in get_field_columns(lines)
        ]
        normalised_df = normalise_nulls(
            lines.observe(observation, *profiles), null_markers
        )
        delimited.write_csv(normalised_df, output_dir, table.name)
        return [
            (table.name, field, *profile) for field, profile in observation.get.items()
        ]

    return create_local_df(
        spark,
        [
            row
            for rows in run_concurrently(spark, delivery, write_table).values()
            for row in rows
        ],
        "table_name string, column_name string, row_count bigint, null_count bigint, "
        "empty_count bigint, marker_count bigint, kept_count bigint",
    )
