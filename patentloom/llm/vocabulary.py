"""Read tokenizer files once and broadcast them, so executors need no local copy."""

import hashlib
import os
from dataclasses import dataclass, field
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from patentloom.llm.workers import prepare_workers
from patentloom.sources import files


@dataclass(frozen=True)
class VocabularyFile:
    """A broadcast tokenizer file, compared by name and digest so each worker loads it only once."""

    name: str
    digest: str
    content: Broadcast = field(compare=False)


def broadcast_vocabulary(spark: SparkSession, path: str) -> VocabularyFile:
    """Broadcast a file from the driver's local disk or any filesystem that Spark can read."""
    prepare_workers(spark)
    content = (
        Path(path).read_bytes()
        if os.path.isfile(path)
        else files.read_bytes(spark, path)
    )
    digest = hashlib.sha256(content).hexdigest()
    return VocabularyFile(
        Path(path).name, digest, spark.sparkContext.broadcast(content)
    )


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return files.join(folder, name)
