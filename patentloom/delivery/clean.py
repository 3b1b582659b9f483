"""Transform a delivery's raw rows into the six store tables.

Each builder takes unquoted rows and deduplicates them by key, recording the source row count in
`lines`. Null and empty keys are retained so that row counts can be reconciled when the table is
written. Values are cleaned after deduplication to avoid processing rows that are discarded.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, min_by

from patentloom import schemas
from patentloom.delivery.extract import filter_lines_by_year
from patentloom.functions import names
from patentloom.functions.dates import REPORTING_YEARS, YearRange, iso_date
from patentloom.functions.text import null_if_empty, default_if_empty, strip
from patentloom.operators.dedupe import first_per_key, has_key, last_per_key
from patentloom.schemas import Table, TableReader
from patentloom.sources.delimited import line_sort_key, line_order_columns

# Placeholders for missing values.
UNKNOWN_TITLE = "Unknown Title"
UNKNOWN_INVENTOR = "Unknown Inventor"
UNKNOWN_INVENTOR_ID = "unknown_inv"
UNKNOWN_COMPANY_ID = "unknown_comp"

# Source extract for each store table.
SOURCES = {
    schemas.PATENTS: schemas.RAW_PATENTS,
    schemas.INVENTORS: schemas.RAW_INVENTORS,
    schemas.COMPANIES: schemas.RAW_ASSIGNEES,
    schemas.PATENT_INVENTORS: schemas.RAW_INVENTORS,
    schemas.PATENT_COMPANIES: schemas.RAW_ASSIGNEES,
    schemas.ABSTRACTS: schemas.RAW_ABSTRACTS,
}


def extract_patent_attributes(
    lines: DataFrame, dedupe: Callable[..., DataFrame] = first_per_key
) -> DataFrame:
    """Deduplicate patents and return all attributes except the CPC section, keeping `line_no`."""
    deduped_df = dedupe(
        lines.select(
            "patent_id", *line_order_columns(lines), "patent_date", "patent_title"
        ),
        ["patent_id"],
        line_sort_key(lines),
        count_as="lines",
    )
    null_string = lit(None).cast("string")
    return deduped_df.select(
        "patent_id",
        coalesce(strip("patent_title"), lit(UNKNOWN_TITLE)).alias("title"),
        null_string.alias("description"),
        iso_date("patent_date").alias("filing_date"),
        iso_date("patent_date").alias("publication_date"),
        null_string.alias("main_classification"),
        null_string.alias("locarno_classification"),
        "line_no",
        "lines",
    )


def get_first_sections(cpc_df: DataFrame) -> DataFrame:
    """Return each patent's section from its first CPC row with a non-null `cpc_section`."""
    first_section = min_by("cpc_section", line_sort_key(cpc_df))
    return (
        cpc_df.filter(col("cpc_section").isNotNull())
        .groupBy("patent_id")
        .agg(null_if_empty(first_section).alias("cpc_section"))
    )


def patents(
    lines: DataFrame,
    cpc_df: DataFrame,
    dedupe: Callable[..., DataFrame] = first_per_key,
) -> DataFrame:
    """Deduplicate patents using `dedupe` and join each to its first CPC section."""
    return extract_patent_attributes(lines, dedupe).join(
        get_first_sections(cpc_df), "patent_id", "left"
    )


def inventors(lines: DataFrame) -> DataFrame:
    """Return the name, normalised country and sort key (`origin`) of each inventor's first row."""
    keyed_df = lines.withColumn("inventor_id", inventor_id()).drop("patent_id")
    name = names.format_person_name(
        "disambig_inventor_name_first", "disambig_inventor_name_last"
    )
    return _keep_first_lines(keyed_df, "inventor_id").select(
        "inventor_id",
        default_if_empty(name, UNKNOWN_INVENTOR).alias("full_name"),
        names.standard_country("location_id").alias("country"),
        "lines",
        line_sort_key(lines).alias("origin"),
    )


def companies(lines: DataFrame) -> DataFrame:
    """Keep each assignee's first row, preferring the organisation name to the individual's name."""
    keyed_df = lines.withColumn("company_id", company_id()).drop(
        "patent_id", "assignee_id"
    )
    name = coalesce(
        null_if_empty("disambig_assignee_organization"),
        names.format_person_name(
            "disambig_assignee_individual_name_first",
            "disambig_assignee_individual_name_last",
        ),
    )
    return _keep_first_lines(keyed_df, "company_id").select(
        "company_id",
        names.company_name(name).alias("company_name"),
        "lines",
        line_sort_key(lines).alias("origin"),
    )


def patent_inventors(lines: DataFrame) -> DataFrame:
    grouped = lines.groupBy("patent_id", inventor_id().alias("inventor_id"))
    return grouped.agg(count("*").alias("lines"))


def patent_companies(lines: DataFrame) -> DataFrame:
    grouped = lines.groupBy("patent_id", company_id().alias("company_id"))
    return grouped.agg(count("*").alias("lines"))


def abstracts(lines: DataFrame) -> DataFrame:
    """Return the full abstract from each patent's first row, or null if it is missing or blank."""
    return _keep_first_lines(lines, "patent_id").select(
        "patent_id",
        null_if_empty(strip("patent_abstract")).alias("abstract_text"),
        "lines",
    )


_BUILDERS = {
    schemas.INVENTORS: inventors,
    schemas.COMPANIES: companies,
    schemas.PATENT_INVENTORS: patent_inventors,
    schemas.PATENT_COMPANIES: patent_companies,
    schemas.ABSTRACTS: abstracts,
}


def build_tally(read_extract: TableReader, table: Table) -> DataFrame:
    """Build a deduplicated table with source row counts from extracts already filtered by year."""
    lines = read_extract(SOURCES[table])
    if table == schemas.PATENTS:
        return patents(lines, read_extract(schemas.RAW_CPC))
    return _BUILDERS[table](lines)


def filter_valid_keys(deduped_df: DataFrame, table: Table) -> DataFrame:
    """Drop rows with a null or empty key and select the table's columns."""
    return deduped_df.filter(has_key(table.key)).select(*table.columns)


def cleaned(
    delivery: TableReader, table: Table, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Extract and clean one table from a delivery in a single plan, without intermediate files."""

    def read_extract(extract: Table) -> DataFrame:
        # CPC rows need no year filter: the join to the filtered patents drops the rest.
        if extract == schemas.RAW_CPC:
            return delivery(extract)
        return filter_lines_by_year(delivery, extract, years)

    return filter_valid_keys(build_tally(read_extract, table), table)


def get_corrected_patents(
    delivery: TableReader, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return a delivery's cleaned patents, keeping the last row per key to apply corrections."""
    lines = filter_lines_by_year(delivery, schemas.RAW_PATENTS, years)
    return filter_valid_keys(
        patents(lines, delivery(schemas.RAW_CPC), last_per_key), schemas.PATENTS
    )


def inventor_id() -> Column:
    return coalesce("inventor_id", lit(UNKNOWN_INVENTOR_ID))


def company_id() -> Column:
    return coalesce("assignee_id", lit(UNKNOWN_COMPANY_ID))


def _keep_first_lines(lines: DataFrame, key: str) -> DataFrame:
    return first_per_key(lines, [key], line_sort_key(lines), count_as="lines")
