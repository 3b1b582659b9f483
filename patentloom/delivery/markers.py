"""Handle null markers: strings such as 'N/A' that represent a missing value.

Cleaning preserves them because 'NA' is also Namibia's country code and 'None' can be a name.
Converting them to null is a separate step that counts the values it replaces.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, struct, when

from patentloom.delivery.extract import get_field_columns

# Null representations commonly written by spreadsheets and export tools.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "nan",
    "NaN",
    "<NA>",
    "#N/A",
)


def normalise_nulls(df: DataFrame, markers: Sequence[str] = NULL_MARKERS) -> DataFrame:
    """Replace empty strings and null markers with null."""
    return df.withColumns(
        {
            field: when(_has_value(field, markers), col(field))
            for field in get_field_columns(df)
        }
    )


def profile_field(field: str, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Build an aggregate struct of a field's total, null, empty, marker and populated counts."""
    value = col(field)
    return struct(
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        count_if(value == "").alias("empty_count"),
        count_if((value != "") & ~_has_value(field, markers)).alias("marker_count"),
        count_if(_has_value(field, markers)).alias("kept_count"),
    )


def _has_value(field: str, markers: Sequence[str]) -> Column:
    return ~col(field).isin("", *markers)
