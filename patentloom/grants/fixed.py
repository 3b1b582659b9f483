"""Extract bibliographic fields at fixed paths using Spark's built-in XML parser."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    flatten,
    from_xml,
    get,
    inline_outer,
    when,
)

BIBLIOGRAPHY = "us-bibliographic-data-grant"
PUBLICATION = "publication-reference/document-id"


def with_bibliography(records: DataFrame, *paths: str) -> DataFrame:
    """Add a `bibliography` column with the elements at `paths`, or null for malformed records.

    Any element may repeat, so each is parsed as an array. This includes the bibliography itself,
    which is truncated to its first occurrence. A leading underscore in a path segment denotes an
    attribute.
    """
    schema_tree: dict = {}
    for path in paths:
        node = schema_tree
        for tag in path.split("/"):
            node = node.setdefault(tag, {})
    # The corrupt record column must come last in the schema.
    schema = f"`{BIBLIOGRAPHY}` {_build_ddl_type(schema_tree)}, _corrupt_record string"
    parsed = from_xml("record_xml", schema, {"ignoreSurroundingSpaces": "false"})
    first_bibliography = when(
        col("_corrupt_record").isNull(), F.slice(BIBLIOGRAPHY, 1, 1)
    )
    # Use a generator so the optimizer does not re-parse the record for each reference to it.
    return records.select("*", inline_outer(array(parsed))).select(
        *records.columns, first_bibliography.alias("bibliography")
    )


def find_elements(elements: Column, path: str) -> Column:
    """Return all elements at `path` relative to `elements`, in document order."""
    for tag in path.split("/"):
        elements = flatten(array_compact(elements[tag]))
    return elements


def get_publication_field(tag: str) -> Column:
    """Return the text of the `tag` child of the first publication `document-id`."""
    return get(get(find_elements(col("bibliography"), PUBLICATION), 0)[tag], 0)


def _build_ddl_type(children: dict) -> str:
    fields = [
        f"`{tag}`: {'string' if tag.startswith('_') else _build_ddl_type(subtree)}"
        for tag, subtree in children.items()
    ]
    return f"array<struct<{', '.join(fields)}>>" if fields else "array<string>"
