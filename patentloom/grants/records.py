"""Split bulk files into individual grant records, each with its position and its `record_xml`.

A bulk file concatenates XML documents, each with its own declaration, so XML parsers reject it.
Records never span a declaration, so a truncated document cannot corrupt the next one.

Record numbering and deduplication shuffle rows, so they are separate steps. Jobs run them after
parsing, when each record has been reduced to a few fields.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    concat,
    dense_rank,
    expr,
    flatten,
    instr,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

from patentloom.operators.scratch import materialize, materialize_if_needed

DECLARATION = '<?xml version="1.0"'
_OPENING = "<us-patent-grant"
_CLOSING = "</us-patent-grant"
# Matches the last sequence of digits in a file name, which is the date for weekly bulk files.
_FILE_NUMBER = r"(\d+)\D*$"


def split_files(grant_files: DataFrame) -> DataFrame:
    """Split files stored as table rows into records keyed by `file_no` and `record_no`."""
    documents = split("content", re.escape(DECLARATION))
    pattern = lit(f"(?s){_OPENING}.*?{_CLOSING}>")
    records = flatten(
        transform(documents, lambda doc: regexp_extract_all(doc, pattern, 0))
    )
    return grant_files.select(
        "file_no", posexplode(records).alias("place", "record_xml")
    ).select("file_no", (col("place") + 1).alias("record_no"), "record_xml")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate raw or parsed records caused by fetching a file more than once."""
    return records.dropDuplicates(["file_no", "record_no"])


def read_folder(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read a folder or list of files as text chunks to pass to `assign_record_numbers`.

    Using the closing tag as the line separator makes files of any size splittable, even those with
    a single root element. Tasks read in parallel, and each holds one record in memory at a time.
    """
    last_document = substring_index("value", DECLARATION, -1)
    start = instr(last_document, _OPENING)
    chunk_metadata = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        (start > 0).alias("has_record"),
        col("value").startswith(">").alias("completes_tag"),
        lit(0).cast("long").alias("earlier_files"),
    )
    record = when(start > 0, concat(substr(last_document, start), lit(f"{_CLOSING}>")))
    chunks = spark.read.text(paths, lineSep=_CLOSING)
    return chunks.select(chunk_metadata.alias("piece"), record.alias("record_xml"))


def offset_file_numbers(records: DataFrame, offset: int) -> DataFrame:
    """Add `offset` to the file numbers generated when file names lack unique numbers."""
    if "piece" not in records.columns:
        return records
    return records.withColumn(
        "piece", col("piece").withField("earlier_files", lit(offset))
    )


def extract_file_number(path: Column | str) -> Column:
    """Extract the number used to order files from a file name, or null if there is none."""
    return regexp_extract(substring_index(path, "/", -1), _FILE_NUMBER, 1).try_cast(
        "bigint"
    )


def assign_record_numbers(records: DataFrame) -> DataFrame:
    """Keep a folder's complete records, raw or parsed, and add `file_no` and a 1-based `record_no`.

    `file_no` is the last number in the file name. If any file lacks a unique number, all files are
    numbered sequentially instead: unnumbered files first, by name, then the rest by number.
    """
    if "piece" not in records.columns:
        return records
    # Row IDs are consecutive within a split but not stable across scans, so materialize them.
    chunks = materialize(records, "records").select(
        "piece.*", *records.drop("piece").columns
    )
    gaps_before = size(F.filter("gaps", lambda gap: gap < col("row")))
    return (
        chunks.join(
            materialize_if_needed(_compute_split_offsets(chunks), "splits"),
            ["file", "split"],
        )
        .filter(~array_contains("gaps", col("row")))
        .select(
            "file_no",
            (col("row") + col("shift") - gaps_before).cast("int").alias("record_no"),
            *records.drop("piece").columns,
        )
    )


def _compute_split_offsets(chunks: DataFrame) -> DataFrame:
    """Compute `file_no`, `gaps` and `shift` for each input split.

    `gaps` lists the row IDs to skip, and `shift` is the offset from row ID to record number. A
    chunk is a record only if the next chunk completes its closing tag, so the last chunk of a file
    is always skipped.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    next_split_completes_tag = lead("starts_with_completion", default=False).over(
        file_window
    )
    gaps = array_union(
        expr(
            "filter(array_union(without_record, not_completed), row -> row >= first_row)"
        ),
        when(next_split_completes_tag, array()).otherwise(array("last_row")),
    )
    record_count = col("last_row") - col("first_row") + 1 - size("gaps")

    decoded_path = url_decode(replace("file", lit("+"), lit("%2B")))
    number_window = Window.partitionBy("number")
    is_duplicate_number = F.min("file").over(number_window) != F.max("file").over(
        number_window
    )
    fallback_file_no = col("earlier_files") + dense_rank().over(
        Window.orderBy("number", "name")
    )
    needs_fallback = F.max("lacks_number").over(Window.partitionBy())
    return (
        chunks.groupBy("file", "split", "earlier_files")
        .agg(
            F.min("row").alias("first_row"),
            F.max("row").alias("last_row"),
            min_by("completes_tag", "row").alias("starts_with_completion"),
            expr("collect_list(row) FILTER (WHERE NOT has_record) AS without_record"),
            expr(
                "collect_list(row - 1) FILTER (WHERE NOT completes_tag) AS not_completed"
            ),
        )
        .withColumns(
            {
                "gaps": gaps,
                "name": decoded_path,
                "number": extract_file_number(decoded_path),
            }
        )
        .withColumn("lacks_number", col("number").isNull() | is_duplicate_number)
        .select(
            "file",
            "split",
            "gaps",
            (
                F.sum(record_count).over(file_window)
                - record_count
                - col("first_row")
                + 1
            ).alias("shift"),
            when(needs_fallback, fallback_file_no)
            .otherwise(col("number"))
            .alias("file_no"),
        )
    )
