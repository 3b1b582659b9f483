"""Test the XML jobs against a reference DOM parser that reads the same files record by record."""

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patentloom.grants import fields, queries
from patentloom.grants.citations import compute_impact_scores
from patentloom.grants.parse import flat_records
from patentloom.grants.records import assign_record_numbers, read_folder
from patentloom.grants.source import read_first_records
from patentloom.grants.sql import GRANT_RECORDS
from patentloom.operators.actions import create_local_df
from patentloom.plans import grants as jobs
from patentloom.plans import queries as job_queries
from patentloom.sources.delimited import read_csv
from patentloom.sources.warehouse import Warehouse
from tests.odd_tables import BIBLIOGRAPHY_TEMPLATE, CITATION_TEMPLATE
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    make_grant_xml,
    make_store,
    patent,
    get_query_plan,
    rows,
    run_sql,
)


def find_nodes(nodes: list, path: str) -> list:
    for tag in path.split("/"):
        nodes = [
            child
            for node in nodes
            for child in node.childNodes
            if child.nodeName == tag
        ]
    return nodes


def get_first_text(nodes: list, default: str = "") -> str:
    return getattr(nodes[0].firstChild, "data", "") if nodes else default


def get_texts(nodes: list) -> list[str]:
    return [text for node in nodes if (text := get_first_text([node]))]


class Grant:
    def __init__(self, file_no: int, record_no: int, xml: str) -> None:
        self.place = (file_no, record_no)
        self.root = minidom.parseString(xml).documentElement
        self.anywhere = self.root.getElementsByTagName
        self.data = find_nodes([self.root], "us-bibliographic-data-grant")[:1]
        self.readable = bool(self.data and self.data[0].getElementsByTagName("*"))
        publication = find_nodes(self.data, "publication-reference/document-id")[:1]
        self.number, self.country, self.day = (
            get_first_text(find_nodes(publication, tag))
            for tag in ("doc-number", "country", "date")
        )
        self.assignees = get_texts(find_nodes(self.anywhere("assignee"), "name"))
        self.inventors = [
            " ".join(
                get_first_text(find_nodes([name], tag))
                for tag in ("first-name", "last-name")
            ).strip()
            for name in find_nodes(self.anywhere("inventor"), "name")
        ]

    def flat(self) -> tuple:
        def find_party_nodes(role: str) -> list:
            groups = [
                n
                for n in find_nodes(self.data, "us-parties")
                if n.getAttribute("role") == role
            ]
            return find_nodes(groups, "us-party/name/name")

        classifications = find_nodes(
            self.data, "classification-national/main-classification"
        )
        node_lists = (
            find_party_nodes("applicant"),
            find_party_nodes("inventor"),
            classifications,
        )
        joined_texts = ["; ".join(get_texts(nodes)) for nodes in node_lists]
        title = get_first_text(find_nodes(self.data, "invention-title"))
        return (self.number, title, self.country, self.day, *joined_texts)


def read_expected_grants(data_dir: str) -> list[Grant]:
    grants = []
    for record in sorted(run_sql(data_dir, GRANT_RECORDS)[1]):
        try:
            grants.append(Grant(*record))
        except ExpatError:
            continue
    return grants


def read_expected_latest_grants(data_dir: str) -> dict[str, Grant]:
    return {
        grant.number: grant
        for grant in read_expected_grants(data_dir)
        if grant.readable
    }


def export_grant_files(data_dir: str, output_dir: Path) -> str:
    output_dir.mkdir()
    for row in pq.read_table(f"{data_dir}/grant_files.parquet").to_pylist():
        (output_dir / f"week {row['file_no']}.xml").write_bytes(
            (row["content"] or "").encode()
        )
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_record_numbers_follow_file_order_across_partitions(spark, data_dir, tmp_path):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        records_df = assign_record_numbers(
            read_folder(spark, export_grant_files(data_dir, tmp_path / "xml"))
        )
        parsed_df = flat_records(read_folder(spark, str(tmp_path / "xml")))
    expected = [
        (*grant.place, *grant.flat())
        for grant in read_expected_grants(data_dir)
        if grant.readable
    ]
    assert_rows_equal(parsed_df, expected)
    assert_matches_sql(records_df, data_dir, GRANT_RECORDS)


@pytest.mark.parametrize(
    "names", [["grants.xml"], ["z a.xml", "b07.xml", "c7.xml", "a10.xml"]]
)
def test_files_without_unique_numbers_are_numbered_sequentially(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).write_text(make_grant_xml({"1": name}))
    result_df = flat_records(read_folder(spark, str(tmp_path))).select(
        "file_no", "title"
    )
    assert rows(result_df) == list(enumerate(names, start=1))


def test_reloading_unnumbered_file_updates_existing_grants(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    for title in ("Wrong", "Corrected"):
        (tmp_path / "grants.xml").write_text(make_grant_xml({"7": title}))
        records_df = read_folder(spark, str(tmp_path / "grants.xml"))
        assert (
            jobs.load_grants(records_df, warehouse, str(tmp_path / "out")).first().title
            == title
        )


@pytest.mark.parametrize(
    "ending",
    ["</root>", "", "<us-patent-grant>cut", "<us-patent-grant></us-patent-grant"],
)
def test_single_root_file_is_split_across_partitions(spark, tmp_path, ending):
    records = [f"<us-patent-grant>{number}</us-patent-grant>" for number in range(2000)]
    content = (
        "<root>"
        + "".join(records[:9])
        + "stray</us-patent-grant>"
        + "\n".join(records[9:])
    )
    (tmp_path / "all.xml").write_text(content + ending)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        records_df = read_folder(spark, str(tmp_path))
        assert max(records_df.rdd.glom().map(len).collect()) < 200
        assert_rows_equal(
            assign_record_numbers(records_df),
            [(1, n, xml) for n, xml in enumerate(records, start=1)],
        )


def test_sample_reads_only_required_files(spark, tmp_path):
    for number in range(40):
        (tmp_path / f"{number}.xml").write_text(
            make_grant_xml({str(number): ""} if number % 2 else {})
        )
    # This file is deliberately corrupt, so the test fails if it is read.
    (tmp_path / "99.xml.gz").write_text("not compressed")
    sample_df = read_first_records(spark, str(tmp_path), 3)
    assert rows(sample_df.select("file_no")) == [(1,), (3,), (5,)]


def test_flat_records(spark, data_dir, tmp_path):
    expected = [
        (*grant.place, *grant.flat())
        for grant in read_expected_grants(data_dir)
        if grant.readable
    ]
    assert_rows_equal(
        job_queries.xml_flat_records(spark, data_dir, str(tmp_path)), expected
    )
    output_df = read_csv(spark, str(tmp_path / "grant_records"))
    assert_rows_equal(output_df, [tuple(map(str, record)) for record in expected])


def test_key_info(spark, data_dir):
    def build_expected_row(grant: Grant) -> tuple:
        first_id = grant.anywhere("document-id")[:1]
        id_parts = [
            get_first_text(find_nodes(first_id, tag))
            for tag in ("country", "doc-number", "kind", "date")
        ]
        return (
            *grant.place,
            "{}{} ({}) - {}".format(*id_parts) if first_id else "N/A",
            get_first_text(grant.anywhere("invention-title"), "N/A"),
            get_first_text(
                find_nodes(
                    grant.anywhere("application-reference")[:1], "document-id/date"
                ),
                "N/A",
            ),
            *[
                ", ".join(names or ["N/A"])
                for names in (grant.inventors, grant.assignees)
            ],
        )

    assert_rows_equal(
        queries.xml_key_info(spark, data_dir),
        map(build_expected_row, read_expected_grants(data_dir)),
    )


def test_structure_profile(spark, data_dir):
    def get_element_path(node) -> str:
        parent = node.parentNode
        return (
            node.tagName
            if parent is node.ownerDocument
            else f"{get_element_path(parent)}/{node.tagName}"
        )

    element_counts = Counter()
    record_counts = Counter()
    for grant in read_expected_grants(data_dir):
        paths = [get_element_path(node) for node in (grant.root, *grant.anywhere("*"))]
        element_counts.update(paths)
        record_counts.update(set(paths))
    expected = [
        (path, element_counts[path], record_counts[path]) for path in element_counts
    ]
    assert_rows_equal(queries.xml_structure_profile(spark, data_dir), expected)


def test_normalize_parties(spark, data_dir, tmp_path):
    expected = {
        (doc_number, role, " ".join(name.split()))
        for doc_number, grant in read_expected_latest_grants(data_dir).items()
        for role, names in (("inventor", grant.inventors), ("company", grant.assignees))
        for name in names
        if doc_number and name.strip()
    }
    links_df = job_queries.xml_normalize_parties(spark, data_dir, str(tmp_path))
    assert_rows_equal(links_df.drop("party_id"), expected)
    assert links_df.select("party_id").distinct().count() == len(
        {link[1:] for link in expected}
    )

    def read_output(name: str):
        return read_csv(spark, str(tmp_path / name))

    for role, table in (("inventor", "inventors"), ("company", "companies")):
        joined_df = read_output(f"patent_{table}").join(
            read_output(table), f"{role}_id"
        )
        count = joined_df.join(read_output("patents"), "patent_id").count()
        assert count == sum(link[1] == role for link in expected)


def test_citation_scores(spark, data_dir, no_broadcasts):
    def parse_issue_date(grant: Grant):
        try:
            return datetime.strptime(grant.day, "%Y%m%d").date()
        except ValueError:
            return None

    citation_path = "us-references-cited/us-citation/patcit/document-id/doc-number"
    patents = run_sql(
        data_dir, "SELECT patent_id, filing_date, cpc_section FROM patents"
    )[1]
    filing_dates = {
        patent_id: filing_date for patent_id, filing_date, _ in patents if filing_date
    }
    citations = {
        (cited_id, grant.number)
        for grant in read_expected_grants(data_dir)
        if grant.number and parse_issue_date(grant)
        for cited_id in get_texts(find_nodes(grant.data, citation_path))
        if cited_id in filing_dates
        and 0 <= (parse_issue_date(grant) - filing_dates[cited_id]).days <= 1826
    }
    counts = Counter(cited_id for cited_id, _ in citations)
    expected = [
        (*p, counts[p[0]], counts[p[0]] + 4 * (p[2] in ("G", "H"))) for p in patents
    ]
    scores_df = queries.citation_score(spark, data_dir)
    assert "Arrow" not in get_query_plan(scores_df) and "Python" not in get_query_plan(
        scores_df
    )
    assert_rows_equal(scores_df, expected)


@pytest.mark.parametrize(("days", "citations"), [(-1, 0), (0, 1), (1826, 1), (1827, 0)])
def test_citation_window_bounds_are_inclusive(spark, days, citations):
    issue_date = (date(2010, 1, 1) + timedelta(days)).strftime("%Y%m%d")
    content = BIBLIOGRAPHY_TEMPLATE.format(
        number="9", day=issue_date, parts=CITATION_TEMPLATE.format("1") * 2
    )
    record = (1, 1, f"<us-patent-grant>{content}</us-patent-grant>")
    records_df = create_local_df(
        spark, [record], "file_no bigint, record_no int, record_xml string"
    )
    patents_df = make_store(spark, patents=[patent("1", "2010-01-01", "G")]).patents
    assert compute_impact_scores(patents_df, records_df).first()[-2:] == (
        citations,
        citations + 4,
    )


def test_load_keeps_latest_issue_and_is_idempotent(spark, data_dir, tmp_path):
    records_df = read_folder(spark, export_grant_files(data_dir, tmp_path / "xml"))
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    for _ in range(2):
        loaded_df = jobs.load_grants(records_df, warehouse, str(tmp_path / "out"))
        assert_rows_equal(
            loaded_df,
            [grant.flat() for grant in read_expected_latest_grants(data_dir).values()],
        )


def test_sample_is_written_as_single_ordered_document(spark, tmp_path):
    (tmp_path / "xml").mkdir()
    (tmp_path / "xml" / "10.xml").write_text(make_grant_xml({"c": "", "d": ""}))
    (tmp_path / "xml" / "9.xml").write_text(make_grant_xml({"b": "", "a": ""}))
    sample_df = jobs.write_sample(
        read_first_records(spark, str(tmp_path / "xml"), 3), str(tmp_path)
    )
    assert rows(sample_df.drop("record_xml")) == [(9, 1), (9, 2), (10, 1)]

    (part_file,) = tmp_path.glob("grant_sample/part-*")
    assert get_texts(
        minidom.parse(str(part_file)).getElementsByTagName("doc-number")
    ) == ["b", "a", "c"]


def test_full_build_produces_same_reports_on_rerun(spark, data_dir, tmp_path):
    def extract_filing_years(grant: Grant) -> list[str]:
        raw_date = get_first_text(
            find_nodes(grant.anywhere("application-reference")[:1], "document-id/date")
        )
        try:
            return (
                [str(datetime.strptime(raw_date, "%Y%m%d").year)]
                if len(raw_date) == 8
                else []
            )
        except ValueError:
            return []

    def normalize_names(names: list[str]) -> set[str]:
        return {" ".join(name.split()) for name in names} - {""}

    grants = [
        grant
        for doc_number, grant in read_expected_latest_grants(data_dir).items()
        if doc_number
    ]
    year_counts = Counter(
        year for grant in grants for year in extract_filing_years(grant)
    )
    inventors = {name for grant in grants for name in normalize_names(grant.inventors)}
    assignee_counts = Counter(
        sorted(name for grant in grants for name in normalize_names(grant.assignees))
    )
    expected = [
        ("total_patents", "ALL", len(grants)),
        *[("patents_per_year", *entry) for entry in year_counts.items()],
        *[("inventors_per_country", "Unknown", len(inventors))] * bool(inventors),
        *[("top_companies", *entry) for entry in assignee_counts.most_common(10)],
    ]
    target_dirs = (str(tmp_path / "store"), str(tmp_path / "out"))
    for source_dir in (data_dir, export_grant_files(data_dir, tmp_path / "xml")):
        assert_rows_equal(
            job_queries.xml_full_build(spark, source_dir, *target_dirs), expected
        )
    assert len({file.parent for file in tmp_path.glob("out/reports/*/*/part-*")}) == 8


def test_parser_limits_batch_size(spark, odd_dir, batch_megabytes):
    batch = pa.record_batch(
        {"place": range(1001), "record_xml": ["<a><b/></a>"] * 1001}
    )
    parsed_batches = list(fields.parse_batches(iter([batch]), ["element_paths"]))
    assert max(map(len, parsed_batches)) <= 250
    assert pa.Table.from_batches(parsed_batches).to_pylist() == [
        {"place": index, "parsed": {"element_paths": ["a", "a/b"]}}
        for index in range(1001)
    ]
    queries.xml_structure_profile(spark, odd_dir)
    assert batch_megabytes() <= 9


def test_large_file_is_fully_loaded_in_small_batches(spark, tmp_path, batch_megabytes):
    titles = {str(number): "First" for number in range(600)}
    xml_dir = tmp_path / "xml"
    xml_dir.mkdir()
    (xml_dir / "week1.xml").write_text(
        make_grant_xml(titles) + make_grant_xml({"3": "Reissued"})
    )
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    loaded_df = jobs.load_grants(
        read_folder(spark, str(xml_dir)), warehouse, str(tmp_path / "out")
    )
    assert dict(loaded_df.select("doc_number", "title").collect()) == titles | {
        "3": "Reissued"
    }
    assert batch_megabytes() <= 9


def test_load_uses_small_arrow_batches_despite_session_config(
    spark, tmp_path, no_broadcasts, largest_batch
):
    titles = {str(number): "Rotor " * 400 for number in range(2500)}
    xml_dir = tmp_path / "xml"
    xml_dir.mkdir()
    (xml_dir / "week1.xml").write_text(make_grant_xml(titles))
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with configured(spark, {config_key: "64m"}):
        loaded_df = jobs.load_grants(
            read_folder(spark, str(xml_dir)), warehouse, str(tmp_path / "out")
        )
        assert spark.conf.get(config_key) == "64m"
    spark.conf.unset(config_key)
    assert dict(loaded_df.select("doc_number", "title").collect()) == titles
    assert largest_batch() < 2 << 20
