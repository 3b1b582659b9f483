"""Context manager that reports a pipeline stage's status and cleans up its scratch tables."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from patentloom.operators.scratch import scratch_scope

logger = logging.getLogger(__name__)


class StageError(RuntimeError):
    """Raised when a stage fails, preventing downstream stages from running."""


@contextmanager
def stage(spark: SparkSession, name: str) -> Iterator[None]:
    logger.info("stage '%s' begins", name)
    try:
        with scratch_scope(spark):
            yield
    except Exception as error:
        raise StageError(f"stage '{name}' failed: {error}") from error
    logger.info("stage '%s' succeeded", name)
