"""Test the streaming jobs with chunked input, restarts between chunks and replayed micro-batches.

The final output must match the result of the batch job on the full input.
"""

import os
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from patentloom import schemas
from patentloom.analytics import countries
from patentloom.delivery.clean import cleaned, extract_patent_attributes
from patentloom.delivery.extract import flag_patents, kept, unquote_fields
from patentloom.delivery.source import open_delivery
from patentloom.grants.parse import flat_records, get_latest_issues
from patentloom.grants.records import split_files
from patentloom.plans.load import load
from patentloom.plans.summaries import refresh
from patentloom.sources import versions
from patentloom.sources.parquet import read_table
from patentloom.sources.warehouse import Warehouse
from patentloom.store.merge import insert_new
from patentloom.store.summaries import BUILDERS, monthly_summary
from patentloom.store.tables import Store, open_store, create_writable_copy
from patentloom.streaming import counts, delivery, ingest, scoring, sink
from patentloom.streaming.arrivals import (
    read_extract_stream,
    read_parquet_stream,
    read_xml_stream,
)
from patentloom.text.classifier import load_or_train
from patentloom.text.model import predict
from tests.support import make_grant_xml, rows

NUM_PARTS = 3


@pytest.fixture
def arrive(odd_dir, tmp_path) -> Callable:
    """Provide a function that writes one chunk of a table to its landing directory and returns that path."""

    def write_part(table: schemas.Table, part: int) -> str:
        source_table = pq.read_table(f"{odd_dir}/{table.name}.parquet")
        if "line_no" in table.columns:
            source_table = source_table.sort_by("line_no")
        part_size = len(source_table) // NUM_PARTS + 1
        landing_dir = tmp_path / table.name
        landing_dir.mkdir(exist_ok=True)
        pq.write_table(
            source_table.slice(part * part_size, part_size),
            landing_dir / f"{part}.parquet",
        )
        os.utime(landing_dir / f"{part}.parquet", (part + 1, part + 1))
        return str(landing_dir)

    return write_part


@pytest.fixture
def run_with_stops(monkeypatch) -> Callable:
    """Run a stream to completion, first injecting a failure before (part 1) or after (part 2) publishing."""
    original_publish = versions.publish

    def run_stream(part: int, start_query: Callable) -> None:
        def publish_with_failure(*args) -> None:
            if part == 2:
                original_publish(*args)
            raise OSError("the machine is gone")

        if part:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(versions, "publish", publish_with_failure)
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run_stream


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "store"))


def test_patents_are_ingested_exactly_once(spark, odd_dir, arrive, run_with_stops):
    warehouse = create_writable_copy(spark, odd_dir)
    refresh(warehouse)
    for part in range(NUM_PARTS):
        stream = read_extract_stream(
            spark, arrive(schemas.RAW_PATENTS, part), schemas.RAW_PATENTS
        )
        run_with_stops(part, lambda: ingest.ingest_patents(stream, warehouse))

    existing_df = open_store(spark, odd_dir).patents
    read_extract = open_delivery(spark, odd_dir)
    new_df = cleaned(read_extract, schemas.PATENTS).join(
        existing_df, "patent_id", "left_anti"
    )
    expected = rows(new_df.select("patent_id", "title", "filing_date"))
    assert rows(ingest.read_ingested_patents(warehouse).drop("line_no")) == expected
    assert warehouse.read(schemas.PATENTS).count() == existing_df.count() + len(
        expected
    )
    expected_summary_df = monthly_summary(Store(warehouse.read))
    assert rows(warehouse.read(schemas.MONTHLY_SUMMARY)) == rows(expected_summary_df)

    batch_ids, read_counts, insert_counts, _ = zip(
        *rows(warehouse.read(ingest.INGEST_LOG))
    )
    assert batch_ids == (0, 1, 2)
    assert (sum(read_counts), sum(insert_counts)) == (
        read_extract(schemas.RAW_PATENTS).count(),
        len(expected),
    )


def test_monthly_counts_are_current_after_each_batch(
    spark, warehouse, arrive, run_with_stops, monkeypatch
):
    monkeypatch.setattr(sink, "BATCHES_PER_COMPACTION", 2)
    for part in range(NUM_PARTS):
        landing_dir = arrive(schemas.RAW_PATENTS, part)
        stream = read_extract_stream(spark, landing_dir, schemas.RAW_PATENTS)
        run_with_stops(part, lambda: counts.count_per_month(stream, warehouse))

        cumulative_df = unquote_fields(spark.read.parquet(landing_dir))
        patents_df = extract_patent_attributes(
            kept(flag_patents(cumulative_df))
        ).filter("patent_id != ''")
        store = Store.of({schemas.PATENTS: patents_df})
        assert rows(warehouse.read(counts.MONTHLY_VOLUME)) == rows(
            monthly_summary(store)
        )
    assert len(warehouse.snapshot().paths[counts.MONTHLY_LEDGER.name]) < NUM_PARTS


def test_links_stay_pending_until_patent_arrives(
    spark, odd_dir, warehouse, arrive, run_with_stops, no_broadcasts
):
    for part in range(NUM_PARTS):
        part_by_table = {
            schemas.RAW_PATENTS: part,
            schemas.RAW_INVENTORS: NUM_PARTS - 1 - part,
        }
        streams = [
            read_extract_stream(spark, arrive(table, part_by_table[table]), table)
            for table in part_by_table
        ]
        run_with_stops(part, lambda: ingest.link_inventors(*streams, warehouse))

    expected_df = cleaned(open_delivery(spark, odd_dir), schemas.PATENT_INVENTORS)
    assert rows(warehouse.read(schemas.PATENT_INVENTORS)) == rows(expected_df)
    pending_df = warehouse.read(ingest.PENDING_LINKS)
    assert not pending_df.isEmpty() and pending_df.intersect(expected_df).isEmpty()


def test_patent_is_counted_once_per_country(
    spark, odd_dir, warehouse, arrive, run_with_stops
):
    store = open_store(spark, odd_dir)
    table = schemas.PATENT_INVENTORS
    for part in range(NUM_PARTS):
        links_df = read_parquet_stream(spark, arrive(table, part), table)
        run_with_stops(
            part, lambda: counts.count_per_country(links_df, store, warehouse)
        )
    assert rows(warehouse.read(counts.COUNTRY_OUTPUT)) == rows(
        countries.per_year(store)
    )


def test_grant_upsert_handles_out_of_order_files(
    spark, odd_dir, warehouse, arrive, run_with_stops
):
    table = schemas.GRANT_FILES
    for part in range(NUM_PARTS):
        records_df = split_files(read_parquet_stream(spark, arrive(table, part), table))
        run_with_stops(part, lambda: ingest.upsert_grants(records_df, warehouse))

    expected_df = get_latest_issues(
        flat_records(split_files(read_table(spark, odd_dir, table)))
    )
    assert rows(warehouse.read(schemas.GRANTS)) == rows(
        expected_df.select(*schemas.GRANTS.columns)
    )


def test_late_xml_file_does_not_overwrite_newer_record(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "xml"
    landing_dir.mkdir()
    for file_no, titles in ((2, {"7": "Corrected"}), (1, {"7": "Wrong", "8": "Other"})):
        (landing_dir / f"week{file_no}.xml").write_text(make_grant_xml(titles))
        ingest.upsert_grants(
            read_xml_stream(spark, str(landing_dir)), warehouse
        ).awaitTermination()
    grants_df = warehouse.read(schemas.GRANTS).select(
        "doc_number", "title", "file_no", "record_no"
    )
    assert rows(grants_df) == [("7", "Corrected", 2, 1), ("8", "Other", 1, 2)]


def test_merge_is_retried_after_write_conflict(spark, warehouse, arrive):
    table, attempts = schemas.COMPANIES, []

    def merge_batch(transaction, batch_df, batch_id):
        attempts.append(batch_id)
        if len(attempts) == 1:
            with warehouse.change() as concurrent_transaction:
                concurrent_transaction.append(table, batch_df.limit(1))
        insert_new(transaction, table, batch_df)

    landing_dir = arrive(table, 0)
    companies_df = read_parquet_stream(spark, landing_dir, table)
    sink.start_merge_stream(
        warehouse, companies_df, "companies", merge_batch, every=None
    ).awaitTermination()
    assert attempts == [0, 0]
    assert rows(warehouse.read(table)) == rows(spark.read.parquet(landing_dir))


def test_streaming_predictions_match_batch_scoring(spark, odd_dir, arrive, tmp_path):
    table = schemas.RAW_ABSTRACTS
    output_dir = str(tmp_path / "out")
    model = load_or_train(spark, open_store(spark, odd_dir), str(tmp_path / "model"))
    for parts in ([0, 1], [], [2]):
        for part in parts:
            landing_dir = arrive(table, part)
        stream = read_extract_stream(spark, landing_dir, table, files_per_batch=1)
        scoring.score_abstracts(stream, model, output_dir).awaitTermination()

    expected_df = predict(
        model, open_delivery(spark, odd_dir)(table), "patent_abstract"
    )
    predictions_df = scoring.read_predictions(spark, output_dir)
    assert rows(predictions_df) == rows(expected_df.drop("patent_abstract"))


def write_tsv_file(output_dir, filename: str, header: list[str], *records) -> str:
    output_dir.mkdir(exist_ok=True)
    lines = [[f'"{column}"' for column in header], *records]
    (output_dir / filename).write_text(
        "".join("\t".join(f or "" for f in line) + "\n" for line in lines)
    )
    return str(output_dir)


def test_tsv_columns_are_resolved_by_header_name(spark, warehouse, tmp_path):
    def run_ingest(input_dir: str) -> None:
        stream = read_extract_stream(
            spark, input_dir, schemas.RAW_PATENTS, tab_separated=True
        )
        ingest.ingest_patents(stream, warehouse).awaitTermination()

    columns = schemas.RAW_PATENTS.columns[1:]
    landing_dir = tmp_path / "in"
    write_tsv_file(
        landing_dir, "a [1].tsv", columns, ['"7"', "", '"2010-05-04"', '"First"']
    )
    reordered_rows = ["x", '"Second"', '"2011-01-01"', "", '"7"'], [
        "x",
        "Other",
        "2012-01-01",
        "",
        "8",
    ]
    run_ingest(
        write_tsv_file(
            landing_dir, "b.tsv", ["extra", *reversed(columns)], *reordered_rows
        )
    )
    titles_df = warehouse.read(schemas.PATENTS).select("patent_id", "title")
    assert rows(titles_df) == [("7", "First"), ("8", "Other")]

    paths_before = warehouse.snapshot().paths
    with pytest.raises(StreamingQueryException, match="patent_title"):
        run_ingest(
            write_tsv_file(landing_dir, "c.tsv", columns[:-1], ["9", "", "2010-05-04"])
        )
    assert warehouse.snapshot().paths == paths_before


def test_streaming_load_of_all_extracts_matches_batch_load(
    spark, odd_dir, tmp_path, run_with_stops
):
    stream_warehouse = create_writable_copy(spark, odd_dir)
    batch_warehouse = create_writable_copy(spark, odd_dir)
    # Inventors and assignees arrive before their patents; classification codes and abstracts arrive after.
    split_fractions = {
        schemas.RAW_PATENTS: (0, 0.4, 0.8, 1),
        schemas.RAW_INVENTORS: (0, 1, 1, 1),
    }
    split_fractions[schemas.RAW_ASSIGNEES] = (0, 0.9, 1, 1)
    for part in range(NUM_PARTS):
        streams = []
        for table in schemas.EXTRACTS:
            all_rows = (
                pq.read_table(f"{odd_dir}/{table.name}.parquet")
                .sort_by("line_no")
                .to_pylist()
            )
            start, stop = split_fractions.get(table, (0, 0, 0.3, 1))[part : part + 2]
            header, new_rows = (
                table.columns[1:],
                all_rows[int(start * len(all_rows)) : int(stop * len(all_rows))],
            )
            records = [[row[column] for column in header] for row in new_rows]
            landing_dir = write_tsv_file(
                tmp_path / table.name, f"{part}.tsv", header, *records
            )
            streams.append(
                read_extract_stream(spark, landing_dir, table, tab_separated=True)
            )
        run_with_stops(part, lambda: delivery.load_delivery(streams, stream_warehouse))

    read_extract = open_delivery(spark, odd_dir)
    batch_counts = load(
        batch_warehouse,
        {table: cleaned(read_extract, table) for table in schemas.STORE_TABLES},
    )
    totals_df = (
        stream_warehouse.read(delivery.DELIVERY_LOG)
        .groupBy("table_name")
        .sum("inserted", "revised")
    )
    stream_totals = {table_name: sums for table_name, *sums in totals_df.collect()}
    for table in schemas.STORE_TABLES:
        assert rows(stream_warehouse.read(table)) == rows(batch_warehouse.read(table))
        assert stream_totals[table.name][0] == batch_counts[table].inserted
    assert stream_totals["patents"][1] > 0 and stream_totals["inventors"][1] > 0
    for summary, build_summary in BUILDERS.items():
        assert rows(stream_warehouse.read(summary)) == rows(
            build_summary(Store(batch_warehouse.read))
        )
