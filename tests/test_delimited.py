import csv
import gzip
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from patentloom.operators.actions import create_local_df
from patentloom.schemas import DATE, LONG, RAW_ABSTRACTS, TEXT, define_table
from patentloom.sources import delimited
from tests.support import configured, get_query_plan, rows

NOTES = define_table("notes", ["place"], place=LONG, text=TEXT)


def test_read_tsv_keeps_malformed_rows(spark, tmp_path):
    # These malformed lines are synthetic test data.
    lines = [
        '"line_no"\t "patent_abstract" \t"patent_id"\t"unused"',
        '1\t"unmatched\t"7"\t"x"\t"surplus"\t"more"',
        '2\t""',
        "3\t\tNA",
        '4\t back\\\t"a,b" ',
        "5",
    ]
    (tmp_path / "lines.tsv").write_text("\r\n".join(lines))
    assert rows(
        delimited.conform_to_schema(
            delimited.read_tsv(spark, str(tmp_path)), RAW_ABSTRACTS
        )
    ) == [
        (1, '"7"', '"unmatched'),
        (2, None, '""'),
        (3, "NA", None),
        (4, '"a,b" ', " back\\"),
        (5, None, None),
    ]


def test_missing_column_error_names_table_and_column(spark, tmp_path):
    (tmp_path / "lines.tsv").write_text("line_no\tpatent_id\n1\t7\n")
    with pytest.raises(
        delimited.MissingColumnsError, match=r"raw_abstracts.*'patent_abstract'"
    ):
        delimited.conform_to_schema(
            delimited.read_tsv(spark, str(tmp_path)), RAW_ABSTRACTS
        )


def test_read_tsv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("place\ttext\n1\ta\n")
    (tmp_path / "b.tsv").write_text("text\tplace\nb\t2\n")
    with pytest.raises(Py4JJavaError, match="header"):
        delimited.read_tsv(spark, str(tmp_path)).collect()


def test_line_numbers_preserve_order_across_files_and_splits(spark, tmp_path):
    def make_tsv(positions: range) -> str:
        return "place\n" + "".join(f"{position}\n" for position in positions)

    (tmp_path / "a 100%.tsv").write_text(make_tsv(range(20)))
    (tmp_path / "b.tsv").write_text(make_tsv(range(20, 9000)))
    (tmp_path / "c.tsv.gz").write_bytes(
        gzip.compress(make_tsv(range(9000, 9500)).encode())
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.files.openCostInBytes": "1",
    }
    with configured(spark, split_conf):
        lines_df = delimited.with_line_numbers(delimited.read_tsv(spark, str(tmp_path)))
        assert lines_df.rdd.getNumPartitions() > 8
        position_by_key = dict(
            lines_df.select(delimited.line_sort_key(lines_df), "place").collect()
        )
    assert "Join" not in get_query_plan(lines_df)
    assert [int(position_by_key[key]) for key in sorted(position_by_key)] == list(
        range(9500)
    )


def test_csv_strings_round_trip_with_spark_and_python_readers(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        " a,b ",
        "\\",
        'a\\"b',
        "a\nb",
        "a\r\nb",
        "#é",
        "NULL",
    ]
    notes_df = create_local_df(spark, enumerate(texts), NOTES.schema).coalesce(1)
    assert delimited.write_csv(notes_df, str(tmp_path), "notes") == len(texts)

    actual_df = delimited.conform_to_schema(
        delimited.read_csv(spark, str(tmp_path / "notes")), NOTES
    )
    assert rows(actual_df) == list(enumerate(texts))
    with next(tmp_path.glob("notes/*.csv")).open(newline="") as file:
        assert [row["text"] for row in csv.DictReader(file)] == [
            text or "" for text in texts
        ]


def test_write_csv_overwrites_with_header_only_for_empty_df(spark, tmp_path):
    for records in ([(1, "old")], []):
        delimited.write_csv(
            create_local_df(spark, records, NOTES.schema), str(tmp_path), "notes"
        )
    assert [file.read_text() for file in tmp_path.glob("notes/*.csv")] == [
        "place,text\n"
    ]


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes" / "precious.csv"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("place,text\n")
    with pytest.raises(FileExistsError, match="precious"):
        delimited.write_csv(
            create_local_df(spark, [], NOTES.schema), str(tmp_path), "notes"
        )
    assert unrelated_file.exists()


def test_conform_to_schema_casts_invalid_values_to_null(spark, tmp_path):
    (tmp_path / "days.csv").write_text("place,day\n1,2010-01-31\nx,2010-02-31\n")
    table = define_table("days", ["place"], place=LONG, day=DATE)
    days_df = delimited.conform_to_schema(
        delimited.read_csv(spark, str(tmp_path)), table
    )
    assert rows(days_df) == [(1, date(2010, 1, 31)), (None, None)]


@pytest.mark.parametrize(
    ("last", "is_split"), [('"a, ""b"""', True), ('"two\nlines"', False)]
)
def test_large_csv_is_split_unless_it_has_multiline_values(
    spark, tmp_path, last, is_split
):
    lines = [
        "place,text",
        *[f"{position},plain" for position in range(3000)],
        f"3000,{last}",
    ]
    (tmp_path / "notes.csv").write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        notes_df = delimited.conform_to_schema(
            delimited.read_csv(spark, str(tmp_path)), NOTES
        )
        assert (notes_df.rdd.getNumPartitions() > 4) is is_split
        assert rows(notes_df)[2999:] == [
            (2999, "plain"),
            (3000, next(csv.reader([last]))[0]),
        ]
