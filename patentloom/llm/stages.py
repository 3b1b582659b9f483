"""Run the stages of a corpus pipeline, checkpointing each stage's output to Parquet."""

import fnmatch
import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators.scratch import scratch_folder, scratch_scope
from patentloom.sources import files

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Records a stage table's lineage. Written last, so it also serves as the completion marker.
LINEAGE_FILE = "_ORIGIN"


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    output_dir: str | None = None,
    input_version: str = "",
) -> DataFrame:
    """Run each stage on the previous stage's output table, and return the final table.

    A stage's own scratch tables are removed as soon as its result is written.

    Args:
        output_dir: directory for the stage tables, by default a scratch folder. A stage is skipped
            if its latest table is complete and was built from the same input. Stages are identified
            by name, so changing a stage's parameters requires a new name or directory.
        input_version: must change whenever the input does. A new version reruns all stages and
            writes new tables.
    """
    spark = docs.sparkSession
    base_dir = output_dir or scratch_folder(spark, "stages")
    input_id = input_version
    for stage_number, (name, stage) in enumerate(stages, start=1):
        stage_dir = files.join(base_dir, f"{stage_number}-{name}")
        attempts = fnmatch.filter(
            files.list_names(spark, stage_dir), "attempt-" + "[0-9]" * 4
        )
        if (
            attempts
            and _read_lineage(spark, files.join(stage_dir, attempts[-1])).get("input")
            == input_id
        ):
            path = files.join(stage_dir, attempts[-1])
        else:
            last_attempt = int(attempts[-1].removeprefix("attempt-")) if attempts else 0
            path = files.join(stage_dir, f"attempt-{last_attempt + 1:04d}")
            with scratch_scope(spark):
                stage(spark, docs, data_dir).write.parquet(path)
            lineage = {"input": input_id, "table": uuid.uuid4().hex}
            files.write_text_atomic(
                spark, files.join(path, LINEAGE_FILE), json.dumps(lineage)
            )
        logger.info("%s is in %s", name, path)
        docs = spark.read.parquet(path)
        input_id = _read_lineage(spark, path)["table"]
    return docs


def _read_lineage(spark: SparkSession, table_path: str) -> dict[str, str]:
    """Return the recorded `table` and `input` ids, or an empty dict if the table is incomplete."""
    path = files.join(table_path, LINEAGE_FILE)
    return json.loads(files.read_text(spark, path)) if files.exists(spark, path) else {}
