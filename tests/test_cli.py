import re

import pytest

from patentloom.analytics.queries import country_output
from patentloom.cli import main
from patentloom.functions.dates import YearRange
from patentloom.schemas import RAW_INVENTORS, RAW_PATENTS
from patentloom.store.selection import Selection
from tests.support import make_grant_xml, rows, write_parquet


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @ to tmp_path and returns stdout with spaces removed."""

    def run_command(command: str) -> str:
        assert main([arg.replace("@", str(tmp_path)) for arg in command.split()]) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_help_lists_jobs_streams_and_queries(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["--help"])
    output = capsys.readouterr().out
    assert exc_info.value.code == 0
    assert all(
        name in output for name in ("build-all", "watch-patents", "collab-pagerank")
    )


def test_query_applies_filters_and_saves_result(spark, sample_dir, tmp_path, run):
    run(
        f"country-output --data-dir {sample_dir} --years 2010 2012 --countries US JP --save-to @/r"
    )
    expected_df = country_output(
        spark, sample_dir, Selection(YearRange(2010, 2012), ["US", "JP"])
    )
    assert rows(spark.read.parquet(str(tmp_path / "r"))) == rows(expected_df)


def test_pipeline_stages_run_individually(tmp_path, run):
    header = "patent_id\tpatent_type\tpatent_date\tpatent_title\n"
    (tmp_path / "raw_patents.tsv").write_text(
        f"{header}7\tutility\t2010-05-04\tBattery\n"
    )
    assert "|raw_patents|1|1|" in run(
        "extract-files --input-dir @ --output-dir @/extracted"
    )
    assert "|patents|1|0|0|1|" in run(
        "clean-files --input-dir @/extracted --output-dir @/cleaned"
    )
    assert "|patents|0|1|0|1|" in run(
        "load-files --input-dir @/cleaned --store-dir @/store"
    )
    assert "|success|" in run(
        "publish-reports --store-dir @/store --output-dir @/reports"
    )
    assert "|monthly_volume_summary|2010|1|1|" in run(
        "refresh-summaries --data-dir @/store"
    )
    assert "|7|Battery|" in run("patent-search --data-dir @/store --text TTER")

    (tmp_path / "raw_patents.tsv").write_text(f"{header}7\tutility\t2010-05-04\tCell\n")
    assert "|title|Battery|Cell|" in run(
        "delivery-conflicts --data-dir @/store --delivery-dir @"
    )
    run(
        "upsert-patent-corrections --data-dir @/store --store-dir @/store --delivery-dir @"
    )
    assert "|7|Cell|" in run("patent-search --data-dir @/store --text cell")


def test_stream_reads_tsv_files(tmp_path, run):
    header = "line_no\tpatent_id\tpatent_type\tpatent_date\tpatent_title\n"
    (tmp_path / "in").mkdir()
    for batch_no in (1, 2):
        line = f'{batch_no}\t"{batch_no}"\t"utility"\t"2010-05-04"\n'
        (tmp_path / "in" / f"{batch_no}.tsv").write_text(header + line)
        output = run(
            "watch-monthly-volume --input-dir @/in --output-dir @/out --tab-separated"
        )
        assert f"|2010-05-01|{batch_no}|" in output


def test_load_grants_from_directory(tmp_path, run):
    for week, titles in enumerate([{"7": "Wrong", "8": "Other"}, {"7": "Corrected"}]):
        (tmp_path / f"{week}").mkdir()
        (tmp_path / f"{week}" / f"week{week}.xml").write_text(make_grant_xml(titles))
        output = run(
            f"load-grants --input-dir @/{week} --store-dir @/store --output-dir @/out"
        )
    assert "|7|Corrected|" in output and "|8|Other|" in output


def test_xml_commands_describe_sample_and_normalize_grants(tmp_path, run):
    (tmp_path / "xml").mkdir()
    (tmp_path / "xml" / "10.xml").write_text(
        make_grant_xml({"3": "Third", "4": "Fourth"})
    )
    (tmp_path / "xml" / "9.xml").write_text(
        make_grant_xml({"1": "First", "2": "Second"})
    )
    assert "|10|2|4()-|Fourth|N/A|" in run("xml-key-info --data-dir @/xml")

    run("xml-sample-first --data-dir @/xml --output-dir @/out --limit 3")
    sample = next(tmp_path.glob("out/grant_sample/part-*")).read_text()
    assert re.findall("<invention-title>(.*?)<", sample) == ["First", "Second", "Third"]

    run("xml-normalize-parties --data-dir @/xml --output-dir @/out")
    assert "|patents|0|4|0|4|" in run(
        "load-files --input-dir @/out --store-dir @/store"
    )
    assert "|4|NULL|NULL|0|0|" in run(
        "citation-score --data-dir @/store --grants-dir @/xml"
    )


def test_economic_indicators_are_read_from_csv(sample_dir, tmp_path, run):
    indicators_csv = "country,year,gdp_trillions,rd_spending_pct\nUS,2010,25.4,3.5\nCN,2009,17.9,2.5\n"
    (tmp_path / "figures.csv").write_text(indicators_csv)
    options = f"--data-dir {sample_dir} --figures @/figures.csv --countries US CN --years 2010 2010"
    assert "|25.4|" in run(f"compare-with-gdp {options}")
    assert "|NULL|2.5|" in run(f"compare-with-research {options} --lag-years 1")


def test_streams_append_to_adopted_store(spark, sample_dir, tmp_path, run):
    write_parquet(
        tmp_path / "p" / "1.parquet", RAW_PATENTS, [(1, "new", "", "2010-05-04", "Zzz")]
    )
    write_parquet(
        tmp_path / "i" / "1.parquet", RAW_INVENTORS, [(1, "new", "nobody", "", "", "")]
    )
    run(f"adopt-store --data-dir {sample_dir} --store-dir @/store")
    assert "|0|1|1|0|" in run("watch-patents --input-dir @/p --store-dir @/store")
    run("watch-links --patents-dir @/p --inventors-dir @/i --store-dir @/store")
    run("compact-store --store-dir @/store")
    assert "|new|Zzz|" in run("patent-search --data-dir @/store --text zzz")
    assert "|inventor_id|nobody|1|" in run(
        "store-integrity-audit --data-dir @/store --show 9999"
    )


def test_bucketing_requires_persistent_metastore(spark, odd_dir, caplog):
    assert (
        main(
            ["bucket-store", "--data-dir", odd_dir, "--database", "x", "--buckets", "2"]
        )
        == 1
    )
    assert "metastore" in caplog.text


@pytest.mark.parametrize(
    "line",
    [
        "build-all --input-dir @/absent --store-dir @/store --output-dir @/out",
        "clean-files --input-dir @/absent --output-dir @/out",
        "publish-reports --store-dir @/absent --output-dir @/out",
        "top-inventors --data-dir @/absent",
    ],
)
def test_missing_input_returns_nonzero_exit_code(spark, tmp_path, caplog, line):
    assert main(line.replace("@", str(tmp_path)).split()) == 1
    assert "absent" in caplog.records[-1].message
    assert not (tmp_path / "out").exists()
