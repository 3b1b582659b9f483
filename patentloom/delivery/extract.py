"""Filter a delivery to the patents in a year range and their related rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from patentloom.functions.dates import REPORTING_YEARS, YearRange, iso_date
from patentloom.functions.text import is_filled, unquote
from patentloom.operators.joins import lookup_join
from patentloom.schemas import RAW_PATENTS, Table, TableReader
from patentloom.sources.delimited import line_order_columns


def get_field_columns(df: DataFrame) -> list[str]:
    """Return the source file's column names, excluding line-order metadata."""
    return [column for column in df.columns if column not in line_order_columns(df)]


def unquote_fields(df: DataFrame) -> DataFrame:
    """Unquote every field. Downstream steps expect this to be applied exactly once, on read."""
    return df.withColumns({field: unquote(field) for field in get_field_columns(df)})


def flag_patents(df: DataFrame, years: YearRange = REPORTING_YEARS) -> DataFrame:
    """Add a `kept` flag that is true for patent rows with a valid date in the year range."""
    return df.withColumn("kept", years.holds_date(iso_date("patent_date")))


def flag_dependents(df: DataFrame, patent_ids_df: DataFrame) -> DataFrame:
    """Add a `kept` flag that is true for rows matching the given patent IDs."""
    flags_df = patent_ids_df.withColumn("kept", lit(True))
    return lookup_join(df, flags_df, "patent_id", "left", spread_by="line_no").select(
        *df.columns, "kept"
    )


def kept(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter("kept").drop("kept")


def valid_ids(patents_df: DataFrame, years: YearRange = REPORTING_YEARS) -> DataFrame:
    """Return the distinct non-empty patent IDs with a row dated in the year range."""
    in_range_df = kept(flag_patents(patents_df, years))
    return in_range_df.select("patent_id").filter(is_filled("patent_id")).distinct()


def filter_lines_by_year(
    delivery: TableReader, extract: Table, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Filter an extract to rows for patents in the year range, preserving duplicates."""
    patents_df = delivery(RAW_PATENTS)
    if extract == RAW_PATENTS:
        return kept(flag_patents(patents_df, years))
    df = delivery(extract).filter(is_filled("patent_id"))
    ids_df = valid_ids(patents_df, years)
    return lookup_join(df, ids_df, "patent_id", "left_semi", spread_by="line_no")
