import re
import sys
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from patentloom.functions import names, text
from patentloom.functions.dates import YearRange, compact_date, iso_date
from patentloom.operators.actions import create_local_df

few_batches = settings(max_examples=15, deadline=None, database=None, derandomize=True)


def apply_column_function(spark, function, values) -> dict:
    df = create_local_df(spark, zip(values), "value string")
    return dict(df.select("value", function(col("value"))).collect())


def text_batch_strategy(*tokens: str):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=7).map("".join), min_size=60
    )


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == whitespace - set(separators)


def test_unquote_examples(spark):
    expected = {
        '"""a"""': "a",
        ' "a" ': "a",
        '" a "': " a ",
        '""a"': '"a',
        '"a""b"': 'a""b',
        '"a': '"a',
        '"': "",
        '""': "",
        '"""': "",
        None: None,
    }
    assert apply_column_function(spark, text.unquote, expected) == expected


@few_batches
@given(
    values=text_batch_strategy(
        '"', '""', "a", " ", "\x85", "\N{IDEOGRAPHIC SPACE}", "é", "\\"
    )
)
def test_unquote_strips_matching_quote_pairs(spark, values):
    def reference_unquote(value: str) -> str:
        trimmed = value.strip()
        pair_count = len(trimmed) - max(
            len(trimmed.lstrip('"')), len(trimmed.rstrip('"'))
        )
        return trimmed[pair_count : len(trimmed) - pair_count]

    assert apply_column_function(spark, text.unquote, values) == {
        value: reference_unquote(value) for value in values
    }


def test_company_name_examples(spark):
    expected = {
        "Acme Inc.": "Acme .",
        "Acme Inc.com": "Acme com",
        "  A   B  Ltd": "A B",
        "Corporation LIMITED": "Unknown Company",
        "Incline Unlimited": "Incline Unlimited",
        "éInc": "éInc",
        None: "Unknown Company",
    }
    assert apply_column_function(spark, names.company_name, expected) == expected


@few_batches
@given(values=text_batch_strategy("inc", "LTD", "Corp", "oration", *". \xa0_é𠮷,"))
def test_legal_suffixes_are_removed_only_as_whole_words(spark, values):
    def normalize_name(value: str) -> str:
        tokens = [*re.findall(r"\w+|\W", value), "", ""]
        dropped_indices = set()
        for i, token in enumerate(tokens[:-2]):
            if token.lower() in ("inc", "ltd", "corp", "corporation"):
                dropped_indices.add(i)
                if (
                    len(token) < 5
                    and tokens[i + 1] == "."
                    and re.match(r"\w", tokens[i + 2])
                ):
                    dropped_indices.add(i + 1)
        stripped = "".join(
            token for i, token in enumerate(tokens) if i not in dropped_indices
        )
        return re.sub(r"\s+", " ", stripped).strip() or "Unknown Company"

    assert apply_column_function(spark, names.company_name, values) == {
        name: normalize_name(name) for name in values
    }


def test_standard_country(spark):
    expected = {
        None: "Unknown",
        "": "Unknown",
        " ": "",
        " usa ": "US",
        "u.s.": "US",
        "na": "NA",
    }
    assert apply_column_function(spark, names.standard_country, expected) == expected


@pytest.mark.parametrize(("aliases", "code"), [({"UK": "GB"}, "GB"), ({}, "UK")])
def test_country_aliases_can_be_overridden(spark, aliases, code):
    actual = apply_column_function(
        spark, lambda country: names.standard_country(country, aliases), ["uk", "usa"]
    )
    assert actual == {"uk": code, "usa": "USA"}


def test_owner_type_prioritizes_university_over_government(spark):
    expected = {
        "National Institute": "University",
        "INTERNATIONAL": "Government",
        "A": "Corporate",
    }
    assert apply_column_function(spark, names.owner_type, expected) == expected


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            iso_date,
            "2012-02-29",
            ["2013-02-29", "2012-2-29", "2012-02-29 ", "2012", "20120229"],
        ),
        (
            compact_date,
            "20120229",
            ["20130229", "2012-02-29", "201202290", "20120229\n", None],
        ),
    ],
)
def test_date_parsers_require_valid_date_and_exact_format(spark, parse, good, bad):
    expected = {good: date(2012, 2, 29)} | dict.fromkeys([*bad, ""])
    assert apply_column_function(spark, parse, [good, *bad, ""]) == expected


def test_year_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="2020-2010"):
        YearRange(2020, 2010)
