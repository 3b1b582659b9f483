"""Stage 2: clean the extracted lines into six CSV tables, accounting for every dropped line."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from patentloom.delivery.clean import SOURCES, filter_valid_keys, build_tally
from patentloom.operators.actions import run_concurrently, create_local_df
from patentloom.operators.dedupe import has_key
from patentloom.schemas import Table
from patentloom.sources.delimited import write_csv

logger = logging.getLogger(__name__)


class CleanCounts(NamedTuple):
    """Row counts from cleaning one table. `input_rows` is the sum of the other counts."""

    input_rows: int
    empty_key_rows: int
    duplicate_rows: int
    final_rows: int


def clean(
    spark: SparkSession, extracted: Mapping[Table, DataFrame], output_dir: str
) -> dict[Table, CleanCounts]:
    """Write the six cleaned tables, collecting row counts during the write.

    Tables whose extract is missing are written empty, so no stale rows remain from a previous run.
    """

    def get_extract(extract: Table) -> DataFrame:
        return (
            extracted[extract]
            if extract in extracted
            else create_local_df(spark, [], extract.schema)
        )

    def write_table(table: Table) -> CleanCounts:
        observation = Observation()
        counted_df = build_tally(get_extract, table).observe(
            observation,
            F.sum("lines").alias("all"),
            F.sum(when(has_key(table.key), col("lines"))).alias("keyed"),
        )
        final_rows = write_csv(
            filter_valid_keys(counted_df, table), output_dir, table.name
        )
        input_rows, keyed_rows = (
            observation.get[name] or 0 for name in ("all", "keyed")
        )
        counts = CleanCounts(
            input_rows, input_rows - keyed_rows, keyed_rows - final_rows, final_rows
        )
        logger.info("%s: %s", table.name, counts)
        return counts

    return run_concurrently(spark, SOURCES, write_table)
