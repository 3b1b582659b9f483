"""Tests for the batch job and its stages, using a synthetic delivery small enough to verify by hand."""

import json
import shutil
from datetime import date

import pytest

from patentloom import schemas
from patentloom.analytics import countries, volume
from patentloom.analytics import queries as analytics
from patentloom.analytics.sql import COMPANY_MARKET_SHARE, INVENTOR_RANKING
from patentloom.delivery.clean import cleaned
from patentloom.delivery.source import BULK_NAMES, open_delivery, read_delivery
from patentloom.functions.dates import YearRange
from patentloom.operators import joins
from patentloom.operators.actions import create_local_df
from patentloom.plans import build, clean, extract, load, queries, reports, summaries
from patentloom.plans.stages import StageError
from patentloom.sources import delimited
from patentloom.sources.warehouse import Warehouse
from patentloom.store import increments
from patentloom.store.listing import find_inserted_rows
from patentloom.store.merge import upsert
from patentloom.store.summaries import BUILDERS
from patentloom.store.tables import Store, open_store, create_writable_copy
from tests.support import (
    assert_rows_equal,
    make_store,
    count_file_scans,
    patent,
    rows,
    run_sql,
    write_parquet,
)

DELIVERY = {
    schemas.RAW_PATENTS: [
        ("1", "utility", "2010-05-04", " Rotor "),
        ("2", "utility", "2016-01-05", "Wafer"),
        ("1", "utility", "2011-05-04", "Rotor, corrected"),
        ("3", "utility", "2003-12-31", "Too early"),
        ("", "utility", "2012-01-01", "No id"),
    ],
    schemas.RAW_INVENTORS: [
        ("1", "ann", "Ann", "Lee", "usa"),
        ("2", "ann", "Anne", "Lee", "DE"),
        ("2", "bo", "", "", "cn"),
        ("3", "cy", "Cy", "Roe", "JP"),
    ],
    schemas.RAW_ASSIGNEES: [
        ("1", "c1", "Acme Ltd", "", ""),
        ("2", "", "Nobody", "", ""),
    ],
    schemas.RAW_ABSTRACTS: [("1", "A rotor."), ("9", "No such patent.")],
    schemas.RAW_CPC: [
        ("1", "G", "G01", "G01B"),
        ("1", "H", "H04", "H04L"),
        ("2", "Y", "Y", "Y"),
    ],
}


def write_delivery(input_dir, extracts=DELIVERY) -> str:
    input_dir.mkdir()
    for table in extracts:
        lines = [table.columns[1:], *DELIVERY[table]]
        text = "".join(
            "\t".join(f'"{field}"' for field in line) + "\n" for line in lines
        )
        (input_dir / f"{BULK_NAMES[table]}.tsv").write_text(text)
    return str(input_dir)


def collect_tables(warehouse: Warehouse) -> dict:
    tables = (*schemas.STORE_TABLES, *schemas.DERIVED_TABLES)
    return {table: rows(warehouse.read(table)) for table in tables}


def fail(*_, **__):
    raise OSError("the disk is full")


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("built")
    counts = build.build(
        spark,
        write_delivery(base_dir / "in"),
        str(base_dir / "store"),
        str(base_dir / "out"),
    )
    return rows(counts), collect_tables(Warehouse(spark, str(base_dir / "store")))


@pytest.fixture
def untidy(spark, tmp_path) -> Warehouse:
    """Create a synthetic store with null and empty keys, duplicate rows and orphaned links."""
    links = [
        ("1", "a"),
        ("1", "a"),
        ("2", "a"),
        ("2", "b"),
        ("3", "b"),
        (None, "a"),
        ("1", None),
    ]
    tables = {
        schemas.PATENTS: [
            *map(patent, ["1", "2", "2", "", None]),
            patent("4", None, None),
        ],
        schemas.INVENTORS: [
            ("a", "Ann", "US"),
            *[("b", "Bo", "CN")] * 2,
            (None, "Cy", "JP"),
        ],
        schemas.COMPANIES: [("a", "Acme"), ("b", None), (None, "Cog")],
        schemas.PATENT_INVENTORS: links,
        schemas.PATENT_COMPANIES: links,
    }
    for table, records in tables.items():
        write_parquet(tmp_path / "given" / f"{table.name}.parquet", table, records)
    return create_writable_copy(spark, str(tmp_path / "given"))


def test_initial_build_creates_and_populates_store(built):
    counts, store = built
    assert len(counts) == 26
    assert {("extract", "raw_patents", 4), ("clean", "patents", 2)} < set(counts)
    assert {("load", "patent_inventors", 3), ("report", "patent_forecasts", 5)} < set(
        counts
    )
    day = date(2010, 5, 4)
    assert store[schemas.PATENTS][0] == ("1", "Rotor", None, day, day, None, None, "G")
    assert store[schemas.INVENTORS] == [
        ("ann", "Ann Lee", "US"),
        ("bo", "Unknown Inventor", "CN"),
    ]
    assert store[schemas.COMPANY_SUMMARY] == [(2010, "c1", 1, "Corporate")]


@pytest.mark.parametrize(
    ("step", "stage"),
    [("clean", "clean"), ("refresh", "summary"), ("write_reports", "report")],
)
def test_failed_build_can_be_rerun(spark, tmp_path, monkeypatch, built, step, stage):
    paths = (
        write_delivery(tmp_path / "in"),
        str(tmp_path / "store"),
        str(tmp_path / "out"),
    )
    with monkeypatch.context() as patch, pytest.raises(StageError, match=stage):
        patch.setattr(build, step, fail)
        build.build(spark, *paths)
    assert not (tmp_path / "out" / "reports").exists()

    counts = build.build(spark, *paths)
    assert (rows(counts), collect_tables(Warehouse(spark, paths[1]))) == built


def test_extract_handles_missing_files_and_key_columns(spark, tmp_path, caplog):
    input_dir = write_delivery(
        tmp_path / "in", [schemas.RAW_PATENTS, schemas.RAW_INVENTORS]
    )
    (tmp_path / "in" / "raw_abstracts.tsv").write_text('"patent_abstract"\n"a"\n"b"\n')
    delivery = read_delivery(spark, input_dir)
    assert "raw_cpc is missing" in caplog.text
    assert cleaned(open_delivery(spark, input_dir), schemas.ABSTRACTS).isEmpty()

    extraction = extract.extract(delivery, str(tmp_path / "out"), YearRange(2003, 2010))
    assert extraction.valid_patents == 2
    assert extraction.lines == {
        schemas.RAW_PATENTS: (5, 2),
        schemas.RAW_INVENTORS: (4, 2),
        schemas.RAW_ABSTRACTS: (2, 2),
    }
    extracted = extract.read_extracted(spark, str(tmp_path / "out"))
    counts = clean.clean(spark, extracted, str(tmp_path / "cleaned"))
    assert counts[schemas.ABSTRACTS] == (2, 2, 0, 0)
    assert counts[schemas.COMPANIES] == (0, 0, 0, 0)


def test_read_delivery_requires_patents_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_patents"):
        read_delivery(spark, write_delivery(tmp_path / "in", [schemas.RAW_CPC]))


def test_edge_case_rows_round_trip_through_staging_files(
    spark, odd_dir, tmp_path, no_broadcasts
):
    delivery = open_delivery(spark, odd_dir)
    extracted_dir = str(tmp_path / "extracted")
    cleaned_dir = str(tmp_path / "cleaned")
    extraction = extract.extract(
        {table: delivery(table) for table in schemas.EXTRACTS}, extracted_dir
    )
    counts = clean.clean(
        spark, extract.read_extracted(spark, extracted_dir), cleaned_dir
    )
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    load.load(warehouse, load.read_cleaned(spark, cleaned_dir))

    for table, (input_count, *outcome_counts) in counts.items():
        assert (
            input_count
            == sum(outcome_counts)
            == extraction.lines[clean.SOURCES[table]].kept
        )
        assert rows(warehouse.read(table)) == rows(cleaned(delivery, table))


def test_load_keeps_first_row_per_key_and_nulls_invalid_dates(spark, tmp_path):
    header = ",".join(schemas.PATENTS.columns)
    lines = [
        header,
        "1,First,,2010-13-01,2012-01-01,,,G",
        "1,Second,,,,,,H",
        ",No id,,,,,,",
    ]
    (tmp_path / "patents.csv").write_text("\n".join(lines))
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    counts = load.load(warehouse, load.read_cleaned(spark, str(tmp_path)))
    assert counts == {schemas.PATENTS: (0, 1, 2, 1)}
    assert rows(warehouse.read(schemas.PATENTS)) == [
        ("1", "First", None, None, date(2012, 1, 1), None, None, "G")
    ]


def test_load_is_atomic_across_tables(spark, odd_dir):
    warehouse = create_writable_copy(spark, odd_dir)
    delivery = open_delivery(spark, odd_dir)
    incoming = {
        table: cleaned(delivery, table)
        for table in (schemas.PATENTS, schemas.INVENTORS)
    }
    incoming[schemas.INVENTORS] = incoming[schemas.INVENTORS].filter(
        "raise_error('lost') IS NULL"
    )
    before = warehouse.snapshot().paths
    with pytest.raises(Exception, match="lost"):
        load.load(warehouse, incoming)
    assert warehouse.snapshot().paths == before


@pytest.mark.parametrize("recount_share", [0, 2], ids=["recounted", "incremental"])
def test_summaries_match_full_refresh_after_load_and_upsert(
    spark, odd_dir, monkeypatch, no_broadcasts, recount_share
):
    monkeypatch.setattr(increments, "RECOUNT_SHARE", recount_share)
    warehouse = create_writable_copy(spark, odd_dir)
    delivery = open_delivery(spark, odd_dir)
    incoming = {table: cleaned(delivery, table) for table in schemas.STORE_TABLES}
    summaries.refresh(warehouse)

    def read_summaries() -> list:
        return [rows(warehouse.read(table)) for table in BUILDERS]

    def recompute_summaries() -> list:
        return [rows(builder(Store(warehouse.read))) for builder in BUILDERS.values()]

    initial = read_summaries()
    load.load(warehouse, incoming)
    load.load(warehouse, incoming)
    after_loads = read_summaries()
    assert initial != after_loads == recompute_summaries()
    queries.upsert_patent_corrections(spark, odd_dir, warehouse.root)
    assert after_loads != read_summaries() == recompute_summaries()


def test_failed_refresh_preserves_existing_summaries(spark, odd_dir, monkeypatch):
    warehouse = create_writable_copy(spark, odd_dir)
    summaries.refresh(warehouse)
    before = warehouse.snapshot().paths
    monkeypatch.setitem(BUILDERS, schemas.MONTHLY_SUMMARY, fail)
    with pytest.raises(OSError):
        summaries.refresh(warehouse)
    assert warehouse.snapshot().paths == before


def test_exported_reports_match_query_results(spark, odd_dir, tmp_path):
    summary = queries.export_reports(spark, odd_dir, output_dir=str(tmp_path)).first()
    for name, query in {
        "top_inventors": analytics.inventor_ranking,
        "top_companies": analytics.company_market_share,
        "country_trends": analytics.country_output,
        "technology_clusters": analytics.country_clusters,
    }.items():
        expected_df = query(spark, odd_dir)
        table = schemas.Table(name, (), expected_df.schema)
        written_df = delimited.conform_to_schema(
            delimited.read_csv(spark, str(tmp_path / name)), table
        )
        assert_rows_equal(written_df, expected_df.collect())

    forecast_df = analytics.forecast_volume(spark, odd_dir)
    written_df = spark.read.json(str(tmp_path / "patent_forecasts"), forecast_df.schema)
    assert_rows_equal(written_df, forecast_df.collect())
    assert (
        json.loads(next(tmp_path.glob("report_summary/*.json")).read_text())
        == summary.asDict()
    )
    ranking_counts = [
        len(run_sql(odd_dir, sql)[1])
        for sql in (INVENTOR_RANKING, COMPANY_MARKET_SHARE)
    ]
    assert summary[:5] == ("success", *ranking_counts, 5, 4)


def test_empty_store_exports_all_reports(spark, empty_dir, tmp_path):
    summary = queries.export_reports(spark, empty_dir, output_dir=str(tmp_path)).first()
    assert summary[:5] == ("success", 0, 0, 0, 0)
    assert len({file.parent for file in tmp_path.glob("*/part-*")}) == 6


def test_summary_is_not_written_after_report_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "write_csv", fail)
    with pytest.raises(OSError):
        reports.write_reports(spark, open_store(spark, odd_dir), str(tmp_path))
    assert not (tmp_path / "report_summary").exists()


def test_country_shares_round_half_to_even(spark, tmp_path):
    (tmp_path / "inventors.csv").write_text(
        "inventor_id,full_name,country\na,A,NA\nb,B,US\nc,C,\n"
    )
    with pytest.raises(FileNotFoundError, match="patent_inventors"):
        reports.write_country_shares(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()

    links = [
        "patent_id,inventor_id",
        "0,a",
        "0,c",
        *[f"{patent_id},b" for patent_id in range(799)],
    ]
    (tmp_path / "patent_inventors.csv").write_text("\n".join(links))
    reports.write_country_shares(spark, str(tmp_path), str(tmp_path / "out"))
    (report,) = tmp_path.glob("out/country_shares/*.csv")
    assert (
        report.read_text()
        == "country,patent_count,share_pct\nUS,799,99.88\nNA,1,0.12\n"
    )


def test_null_marker_collapse_writes_configured_markers_as_null(
    spark, odd_dir, tmp_path
):
    profile_df = queries.null_marker_collapse(
        spark, odd_dir, str(tmp_path), markers=["us"]
    )
    counts = profile_df.filter("column_name = 'location_id'").first()
    written_df = extract.read_extracted(spark, str(tmp_path))[schemas.RAW_INVENTORS]
    location_ids = [
        row.location_id for row in written_df.collect() if row.location_id is not None
    ]
    assert counts.marker_count > 0 and len(location_ids) == counts.kept_count
    assert "NA" in location_ids and not {"us", ""} & set(location_ids)


def test_build_failing_at_summary_stage_never_serves_stale_summaries(
    spark, odd_dir, tmp_path, monkeypatch
):
    def assert_up_to_date() -> None:
        served = Store.from_warehouse(warehouse)
        recomputed = Store(warehouse.read)
        for analysis in (volume.annual, countries.per_year):
            assert_rows_equal(analysis(served), analysis(recomputed).collect())

    warehouse = create_writable_copy(spark, odd_dir)
    summaries.refresh(warehouse)
    monkeypatch.setattr(build, "refresh", fail)
    with pytest.raises(StageError):
        build.build(
            spark,
            write_delivery(tmp_path / "in"),
            warehouse.root,
            str(tmp_path / "out"),
        )
    assert_up_to_date()

    monkeypatch.setattr(increments, "RECOUNT_SHARE", 2)
    load.append(
        warehouse, schemas.PATENTS, make_store(spark, patents=[patent("new")]).patents
    )
    assert_up_to_date()
    assert all(map(warehouse.snapshot().has, schemas.DERIVED_TABLES))


def test_patents_only_delivery_clears_previous_extracts(spark, tmp_path):
    extracted_dir = str(tmp_path / "out" / "extracted")
    extract.extract(
        read_delivery(spark, write_delivery(tmp_path / "all")), extracted_dir
    )
    input_dir = write_delivery(tmp_path / "few", [schemas.RAW_PATENTS])
    counts = rows(
        build.build(spark, input_dir, str(tmp_path / "store"), str(tmp_path / "out"))
    )
    assert len(counts) == 26
    assert {("extract", "raw_inventors", 0), ("clean", "inventors", 0)} < set(counts)
    assert extract.read_extracted(spark, extracted_dir)[schemas.RAW_CPC].isEmpty()


@pytest.mark.parametrize("recount_share", [0, 99], ids=["recounted", "incremental"])
def test_cascade_delete_is_atomic_and_updates_summaries(
    spark, odd_dir, monkeypatch, recount_share
):
    monkeypatch.setattr(increments, "RECOUNT_SHARE", recount_share)
    warehouse = create_writable_copy(spark, odd_dir)
    summaries.refresh(warehouse)
    before = collect_tables(warehouse)
    delete_kwargs = {"inventor_ids": [before[schemas.INVENTORS][0][0], "absent"]}
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(BUILDERS, schemas.MONTHLY_SUMMARY, fail)
        queries.store_cascade_delete(spark, odd_dir, warehouse.root, **delete_kwargs)
    assert collect_tables(warehouse) == before

    deleted = rows(
        queries.store_cascade_delete(spark, odd_dir, warehouse.root, **delete_kwargs)
    )
    after = collect_tables(warehouse)
    for table in schemas.STORE_TABLES:
        removed_rows = set(before[table]) - set(after[table])
        assert set(after[table]) <= set(before[table])
        assert len(removed_rows) == sum(name == table.name for name, *_ in deleted)
    assert ("inventors", None, delete_kwargs["inventor_ids"][0]) in deleted
    assert all(
        after[t] == rows(builder(Store(warehouse.read)))
        for t, builder in BUILDERS.items()
    )
    assert queries.store_cascade_delete(
        spark, odd_dir, warehouse.root, **delete_kwargs
    ).isEmpty()


def test_prefilter_has_few_false_positives_for_large_key_set(spark, no_broadcasts):
    incoming_df = spark.range(0, 1_200_000, 6).selectExpr("int(id) AS id")
    filtered_df = joins.prefilter_by_keys(spark.range(1_200_000), incoming_df, ["id"])
    matched_count, total_count = filtered_df.selectExpr(
        "count_if(id % 6 = 0)", "count(*)"
    ).first()
    assert matched_count == 200_000 and total_count < 210_000


def test_bloom_filter_does_not_change_loaded_rows_or_summaries(
    spark, odd_dir, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(increments, "RECOUNT_SHARE", 2)
    monkeypatch.setattr(
        joins, "input_bytes", lambda table: joins.MIN_BLOOM_FILTER_INPUT_BYTES
    )
    warehouse = create_writable_copy(spark, odd_dir)
    delivery = open_delivery(spark, odd_dir)
    tables = (schemas.INVENTORS, schemas.PATENT_INVENTORS)
    incoming = {table: cleaned(delivery, table) for table in tables}
    summaries.refresh(warehouse)
    before = warehouse.snapshot()
    load.load(warehouse, incoming)
    for table in tables:
        new_df = incoming[table].join(before.read(table), list(table.key), "left_anti")
        assert (
            rows(warehouse.snapshot().written_since(before, table))
            == rows(new_df)
            != []
        )
    for summary, builder in BUILDERS.items():
        assert rows(warehouse.read(summary)) == rows(builder(Store(warehouse.read)))


def test_find_inserted_rows_excludes_rewritten_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    table = schemas.COMPANIES
    for companies in (
        [("a", "Acme"), ("b", "Bolt")],
        [("b", "Bolt Two"), ("c", "Cog")],
    ):
        before = warehouse.snapshot()
        with warehouse.change() as change:
            upsert(
                change,
                table,
                create_local_df(spark, companies, table.schema).coalesce(1),
            )
    inserted_df = find_inserted_rows(before, warehouse.snapshot())
    assert rows(inserted_df.select("party_id", "text_value")) == [("c", "Cog")]


def test_find_inserted_rows_skips_unchanged_files(spark, untidy):
    before = untidy.snapshot()
    table = schemas.INVENTORS
    with untidy.change() as change:
        inventors = [("a", "Anne", "DE"), ("d", "Di", None)]
        upsert(change, table, create_local_df(spark, inventors, table.schema))
    load.append(
        untidy, schemas.PATENTS, make_store(spark, patents=map(patent, "23")).patents
    )

    inserted_df = find_inserted_rows(before, untidy.snapshot())
    # Null keys never match, so a null-key row counts as inserted once its file is rewritten.
    assert rows(inserted_df.select("patent_id", "party_id")) == [
        ("3", None),
        (None, "d"),
        (None, None),
    ]
    assert count_file_scans("given/patents.parquet", inserted_df.inputFiles()) == 0


def test_summary_update_scans_link_and_party_tables_once(
    spark, untidy, monkeypatch, no_broadcasts, files_read
):
    summaries.refresh(untidy)
    monkeypatch.setattr(increments, "RECOUNT_SHARE", 2)
    monkeypatch.setattr(
        joins, "input_bytes", lambda table: joins.MIN_BLOOM_FILTER_INPUT_BYTES
    )
    corrections_df = make_store(
        spark, patents=[patent("1", "2015-01-01", "H"), patent("3")]
    ).patents
    files_read.clear()
    with untidy.change() as change:
        written_df = upsert(change, schemas.PATENTS, corrections_df).rows
        increments.update_summaries(change, {schemas.PATENTS: written_df})
    table_names = ("inventors", "companies", "patent_inventors", "patent_companies")
    scan_counts = [
        count_file_scans(f"given/{name}.parquet", files_read) for name in table_names
    ]

    for summary, builder in BUILDERS.items():
        assert rows(untidy.read(summary)) == rows(builder(Store(untidy.read)))
    assert scan_counts == [1, 1, 1, 1]


def test_refresh_scans_links_once_for_sampling_and_once_for_join(
    untidy, no_broadcasts, files_read
):
    summaries.refresh(untidy)
    assert rows(untidy.read(schemas.COUNTRY_CUBE)) == [
        (2010, "G", "CN", 1),
        (2010, "G", "US", 2),
    ]
    assert count_file_scans("given/patent_inventors.parquet", files_read) == 2


@pytest.mark.parametrize(("last_year", "valid"), [(2024, 2), (2005, 0)])
def test_extract_counts_valid_patents_without_extra_scan(
    spark, tmp_path, files_read, last_year, valid
):
    delivery = read_delivery(
        spark, write_delivery(tmp_path / "in", [schemas.RAW_PATENTS])
    )
    extraction = extract.extract(
        delivery, str(tmp_path / "out"), YearRange(2004, last_year)
    )
    assert extraction.valid_patents == valid
    assert count_file_scans("valid-ids", files_read) == 0
