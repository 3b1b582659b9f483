"""Read and fingerprint the tables in a corpus directory.

The tables are documents (doc_id, text, lang), pages (page_id, url, html), labels (doc_id, quality)
and benchmark (item_id, text). Each may have additional columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from patentloom.sources import files


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(_table_path(data_dir, name))


def fingerprint_corpus(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Hash the tables' file paths, sizes and modification times without reading their contents."""
    paths = [_table_path(data_dir, name) for name in names]
    listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    fingerprint = bit_xor(xxhash64("path", "length", "modificationTime"))
    return listing.agg(F.hex(fingerprint)).first()[0] or ""


def _table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")
