"""DataFrame input size estimates from plan statistics, without running a Spark job."""

from pyspark.sql import DataFrame, SparkSession

_BYTE_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of `df`. A source of unknown size counts as very large.

    These are the statistics that `explain("cost")` prints for the scans.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(int(str(size)) for size in sizes)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size is within the session's broadcast threshold."""
    return input_bytes(df) <= _broadcast_threshold(df.sparkSession)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input before expensive per-row work. Large inputs have enough splits."""
    if is_broadcastable(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .rstrip("b")
    )
    number = setting.rstrip("kmgt")
    return int(number) * _BYTE_UNITS[setting.removeprefix(number)]
