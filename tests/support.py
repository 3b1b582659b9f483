"""Test data builders and assertion helpers."""

import io
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from patentloom.operators.actions import create_local_df
from patentloom.schemas import Table
from patentloom.store.tables import Store


def patent(
    patent_id: str, filed: str | None = "2010-01-01", section: str | None = "G"
) -> tuple:
    filing_date = date.fromisoformat(filed) if filed else None
    return (
        patent_id,
        f"Title {patent_id}",
        None,
        filing_date,
        filing_date,
        None,
        None,
        section,
    )


def make_grant_xml(titles: dict[str, str]) -> str:
    """Build bulk XML with one synthetic grant for each document number and title."""
    return "".join(
        '<?xml version="1.0"?>\n<us-patent-grant><us-bibliographic-data-grant>'
        f"<publication-reference><document-id><doc-number>{number}</doc-number></document-id>"
        f"</publication-reference><invention-title>{title}</invention-title>"
        "</us-bibliographic-data-grant></us-patent-grant>\n"
        for number, title in titles.items()
    )


def make_store(spark: SparkSession, **tables: Iterable[tuple]) -> Store:
    """Build a store from the given rows. Unspecified tables are empty."""
    return Store(
        lambda table: create_local_df(spark, tables.get(table.name, []), table.schema)
    )


def write_parquet(path: Path, table: Table, records: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    row_dicts = [dict(zip(table.columns, record, strict=True)) for record in records]
    pq.write_table(pa.Table.from_pylist(row_dicts, to_arrow_schema(table.schema)), path)


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    """Sort records with nulls last, ignoring floats so rounding errors cannot affect the order."""
    return sorted(
        map(tuple, records),
        key=lambda record: [(v is None, v) for v in record if not isinstance(v, float)],
    )


def rows(df: DataFrame) -> list[tuple]:
    return sort_records(df.collect())


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    assert rows(actual_df) == [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in record
        )
        for record in sort_records(expected)
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the directory's Parquet tables and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert actual_df.columns == columns
    assert_rows_equal(actual_df, expected)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_file_scans(name: str, files_read: Iterable[str]) -> int:
    """Return the highest scan count among files whose path contains `name`."""
    return max(Counter(path for path in files_read if name in path).values(), default=0)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
