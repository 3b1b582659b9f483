import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from patentloom.session import build_session
from tests import odd_tables
from tests.support import configured

SESSION_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))
    }
    session = build_session(SESSION_SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so small tables use the same plans as large ones."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def files_read(spark, monkeypatch) -> list[str]:
    """Record the input files of every write, collect and count during the test."""
    input_files, df_class = [], type(spark.range(0))

    def track_input_files(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            input_files.extend(df.inputFiles())
            return action(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(track_input_files(df_class.write.fget))
    )
    for name in ("collect", "count"):
        monkeypatch.setattr(df_class, name, track_input_files(getattr(df_class, name)))
    return input_files


@pytest.fixture
def batch_megabytes(spark) -> Callable[[], int]:
    """Return a function that measures the largest Arrow batch in 1 MiB rows.

    The function unsets any configured batch byte limit after measuring.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def measure_batch_size() -> int:
        texts_df = spark.range(20, numPartitions=1).selectExpr(
            f"repeat('x', {1 << 20}) AS text"
        )
        batch_sizes = texts_df.mapInArrow(
            lambda batches: (
                pa.record_batch({"rows": [len(batch)]}) for batch in batches
            ),
            "rows bigint",
        ).collect()
        spark.conf.unset(conf_key)
        return max(size for (size,) in batch_sizes)

    spark.conf.unset(conf_key)
    return measure_batch_size


@pytest.fixture
def largest_batch(spark, tmp_path_factory, monkeypatch) -> Callable[[], int]:
    """Return a function that reports the test's largest `mapInArrow` input batch in bytes."""
    log_path = tmp_path_factory.mktemp("batches") / "sizes"
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def log_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        with log_path.open("a") as log_file:
            log_file.write(f"{batch.nbytes}\n")
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(log_batch_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return lambda: max(map(int, log_path.read_text().split()))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)
