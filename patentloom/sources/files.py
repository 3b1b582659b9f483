"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any path that Spark can access.
"""

import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join(directory: str, *names: str) -> str:
    return "/".join([directory.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def checked_output_path(
    spark: SparkSession, directory: str, name: str, extension: str
) -> str:
    """Return the output path after checking that it contains only previous output in this format.

    This prevents a mistyped path from overwriting other data, such as the store.
    """
    path = join(directory, name)
    for entry in list_names(spark, path):
        is_part_file = entry.startswith("part-") and f".{extension}" in entry
        if (
            not is_part_file
            and entry not in ("_SUCCESS", "_temporary")
            and not entry.startswith(".")
        ):
            raise FileExistsError(
                f"{path} is not an earlier {extension} output: it holds {entry}"
            )
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode("utf-8")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small control file into memory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a plain or gzipped text file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    java = spark._jvm.java
    stream = file_system.open(hadoop_path)
    try:
        source = (
            java.util.zip.GZIPInputStream(stream) if path.endswith(".gz") else stream
        )
        return (
            java.io.BufferedReader(
                java.io.InputStreamReader(source, "UTF-8")
            ).readLine()
            or ""
        )
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    write_bytes_atomic(spark, path, text.encode("utf-8"))


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small control file by writing a temporary file and renaming it."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")


class TemporaryFolder:
    """A temporary directory created under `parent`.

    Unless removed earlier, it is deleted on application exit or, if `nested`, along with the
    enclosing temporary directory.
    """

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, nested: bool = False
    ) -> None:
        self.path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        if not nested:
            self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
