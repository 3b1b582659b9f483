"""Versioned JSON manifests that list the current contents of a directory.

Writers write to a new path and then publish the next version, so readers never see partial output.
Publishing fails if a concurrent writer has already published that version. This conflict check is
race-free only where rename does not overwrite, as on HDFS; elsewhere, run one writer at a time.
"""

import json
from typing import NamedTuple

from pyspark.sql import SparkSession

from patentloom.sources import files


class Version(NamedTuple):
    number: int
    paths: dict[str, list[str]]


def get_latest_version(spark: SparkSession, root: str) -> Version:
    """Return the latest published version, or an empty version 0 if none exists."""
    file_names = files.list_names(spark, files.join(root, "_versions"))
    version_numbers = [
        int(name.removesuffix(".json")) for name in file_names if name.endswith(".json")
    ]
    if not version_numbers:
        return Version(0, {})
    return Version(
        max(version_numbers),
        json.loads(files.read_text(spark, _file(root, max(version_numbers)))),
    )


def publish(
    spark: SparkSession, root: str, number: int, paths: dict[str, list[str]]
) -> None:
    files.write_text_atomic(
        spark, _file(root, number), json.dumps(paths, indent=1, sort_keys=True)
    )


def _file(root: str, number: int) -> str:
    return files.join(root, "_versions", f"{number:010d}.json")
