"""Parse grant XML records into structured DataFrames."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from patentloom.functions.text import strip
from patentloom.grants import fields
from patentloom.grants.records import deduplicate_records, assign_record_numbers
from patentloom.operators.batches import small_batches
from patentloom.operators.dedupe import last_per_key
from patentloom.operators.frequencies import item_counts
from patentloom.operators.sizes import repartition_if_small

NOT_AVAILABLE = "N/A"

# Pickle the `fields` module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(fields)


def parse(records: DataFrame, *names: str) -> DataFrame:
    """Return `file_no`, `record_no` and the given `fields.FIELDS` for each well-formed record."""
    parsed_field = StructField(
        "parsed", from_arrow_type(fields.build_struct_type(names))
    )
    parse_results = repartition_if_small(records).mapInArrow(
        partial(fields.parse_batches, names=names),
        StructType([*records.drop("record_xml").schema, parsed_field]),
    )
    # Numbering records read from a folder materializes them, which triggers the parsing here.
    with small_batches(records.sparkSession):
        numbered = assign_record_numbers(parse_results)
    return numbered.where("parsed IS NOT NULL").select(
        "file_no", "record_no", "parsed.*"
    )


def parse_bibliographies(records: DataFrame, *names: str) -> DataFrame:
    """Like `parse`, but keep only the records that have bibliographic data."""
    parsed = parse(records, "has_bibliography", *names)
    return parsed.where("has_bibliography").drop("has_bibliography")


def flat_records(records: DataFrame) -> DataFrame:
    """Flatten each record to one row, without deduplicating.

    Arrays are joined into strings, and missing text defaults to an empty string.
    """
    array_fields = ("applicants", "inventors", "classifications")
    parsed = parse_bibliographies(
        records, "doc_number", "title", "country", "date_publ", *array_fields
    )
    return parsed.withColumns({name: array_join(name, "; ") for name in array_fields})


def issue_order() -> Column:
    """Return the sort key that orders a document number's issues from earliest to latest."""
    return struct("file_no", "record_no")


def get_latest_issues(parsed: DataFrame) -> DataFrame:
    """Return the latest record per `doc_number`. A reissue fully replaces earlier issues."""
    return last_per_key(parsed, ["doc_number"], issue_order())


def build_fact_sheets(records: DataFrame) -> DataFrame:
    """Build a human-readable summary of each record, with 'N/A' for missing values."""

    def fill_missing(text: Column, name: str) -> Column:
        return coalesce(text, lit(NOT_AVAILABLE)).alias(name)

    def join_names(names: Column) -> Column:
        return when(size(names) > 0, array_join(names, ", "))

    country, number, kind, date = (col("label_parts")[i] for i in range(4))
    label = concat(country, number, lit(" ("), kind, lit(") - "), date)
    parsed = parse(
        records,
        "label_parts",
        "any_title",
        "application_date",
        "inventor_names",
        "assignee_names",
    )
    return deduplicate_records(parsed).select(
        "file_no",
        "record_no",
        fill_missing(label, "patent_label"),
        fill_missing(col("any_title"), "title"),
        fill_missing(col("application_date"), "filing_date"),
        fill_missing(join_names(transform("inventor_names", strip)), "inventors"),
        fill_missing(join_names(col("assignee_names")), "assignees"),
    )


def profile_structure(records: DataFrame) -> DataFrame:
    """Count the occurrences of each XML element path and the records that contain it."""
    paths = deduplicate_records(parse(records, "element_paths"))
    return item_counts(paths, "element_paths").toDF(
        "path", "element_count", "record_count"
    )
