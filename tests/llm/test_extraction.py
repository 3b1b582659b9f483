"""Tests for main-text extraction on synthetic websites."""

import html
import re
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, nullif

from patentloom.llm import queries
from patentloom.llm.extraction import infer_templates, extract_main_text
from patentloom.llm.markup import Page
from patentloom.llm.templates import Template
from patentloom.operators.actions import create_local_df
from tests.llm.support import column, prose
from tests.support import assert_rows_equal, rows

FRAGMENTS = [
    *'< > </ /> <!-- " = &# ; x'.split(),
    *"<p> </p> <li> <a> </a> <div> </div> <article> <td> <tr> <script> <h1>".split(),
]


def make_pages_df(spark, records):
    records_with_ids = [(page_id, *record) for page_id, record in enumerate(records)]
    return create_local_df(
        spark, records_with_ids, "page_id long, url string, html string"
    )


def line(random: Random, num_words: int) -> str:
    return " ".join(prose(random, num_words).split())


def make_non_semantic_pages(num_pages: int) -> tuple[list[str], list[str]]:
    """Return pages without semantic HTML markup and the expected article text for each."""
    random, pages, articles = Random(0), [], []
    ads = [line(random, 40) for _ in range(3)]
    legal_text = line(random, 300)
    for page_id in range(num_pages):
        title = line(random, 6)
        paragraphs = [
            line(random, 60 if page_id else 3) for _ in range(1 + page_id % 5)
        ]
        comments = "".join(
            f"<div class=k><div class=u>{line(random, 2)}</div>"
            f"<div class=v>{line(random, 70)}</div></div>"
            for _ in range(page_id % 7)
        )
        pages.append(
            f"<div class=a><a href=/>Home</a> <a href=/{page_id}>{line(random, 3)}</a></div>"
            f"<div class=w><div class=b>{random.choice(ads)}</div>"
            f"<div class=c><h2>{title}</h2><p>{'<p>'.join(paragraphs)}"
            f"<div class=d>{random.choice(ads)}</div><p>Please tell your friends.</div>"
            f"<div class=e>{comments}</div></div><div class=f>{legal_text}</div>"
        )
        articles.append("\n".join([title, *paragraphs]))
    return pages, articles


def test_inferred_template_extracts_articles_from_non_semantic_html(
    spark, no_broadcasts
):
    pages, articles = make_non_semantic_pages(60)
    pages_df = make_pages_df(spark, [("http://site.test/", page) for page in pages])
    templates_df = infer_templates(pages_df)
    assert (
        column(extract_main_text(pages_df, templates_df), "text", "page_id") == articles
    )
    assert all(
        Template().main_text(Page(p)) != article for p, article in zip(pages, articles)
    )

    root, *children = Template.from_json(templates_df.first().template).classes
    assert root.parent is None and [child.parent for child in children] == [0, 0]
    assert sorted(len(child.tokens) for child in children) == [2, 6]


def test_duplicate_pages_and_common_lines_are_not_treated_as_boilerplate(spark):
    random = Random(1)
    duplicates = [["Copied title", line(random, 30)]] * 40
    overlapping = [
        [line(random, 5), *["A common line."] * (n % 2), line(random, 9)]
        for n in range(20)
    ]
    sites = {
        "http://copies.test/": duplicates,
        "http://mixed.test/": duplicates + overlapping,
    }
    records = [
        (url, f"<div><p>{'<p>'.join(a)}</div>") for url in sites for a in sites[url]
    ]
    expected = [
        "\n".join(article) for articles in sites.values() for article in articles
    ]
    assert (
        column(extract_main_text(make_pages_df(spark, records)), "text", "page_id")
        == expected
    )


def test_includes_title_outside_article_but_excludes_site_name(spark):
    random = Random(2)
    articles = [(line(random, 3), line(random, 90)) for _ in range(8)]
    layout = "<div class=a><h1>Site</h1></div><div class=b><h1>{}</h1></div><div class=c><p>{}"
    pages_df = make_pages_df(
        spark, [("http://site.test/", layout.format(*parts)) for parts in articles]
    )
    assert column(extract_main_text(pages_df), "text", "page_id") == list(
        map("\n".join, articles)
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def build_expected_row(page_id: int, url: str, markup: str) -> tuple:
        text_nodes = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        return page_id, url, text, len(text)

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    assert_rows_equal(
        queries.page_texts(spark, sample_dir),
        [build_expected_row(*page.values()) for page in pages],
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("just &amp; text &#233;&#x41; 1 < 2", "just & text éA 1 < 2"),
        ("<P>a \n <B>b</B>c<p>&lt;p&gt;<br>d", "a bc\n<p>\nd"),
        (
            '<script>"</p><p>x"</script><style>p{}</style><!-- <p>y --><p title=">">z',
            "z",
        ),
        (
            "<title>t</title><nav>n</nav><header>h</header><p>a<aside>s</aside><footer>f",
            "a",
        ),
        (
            "<article><header><h1>T</h1></header><p>a<form>f</form><div class='x ad'>d</div>",
            "T\na",
        ),
        (
            "<article>a<section id=comments><article>long comment</article></section>",
            "a",
        ),
        (
            "<article><p>see <a href=1>this</a> and <a href=2>that</a>",
            "see this and that",
        ),
        ("<article><p>a<ul><li><a href=1>one</a><li><a href=2>two</a></ul>", "a"),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e<tr><td>f",
            "a\nb\nc\nd\ne\nf",
        ),
        ("<p>a<span hidden>b</span><button>c</button><svg><text>d</text></svg>e", "ae"),
        (
            "<div class=has-sidebar><h1>T</h1><div><p>a much longer text",
            "T\na much longer text",
        ),
        ("<p>a</div></b><p>b<!-- never closed <p>c", "a\nb"),
        (
            "<div id=header><h1>Site</h1></div><main><header><h1>T</h1></header><p>a",
            "T\na",
        ),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_extracts_text_without_site_template(markup, text):
    assert Template().main_text(Page(markup)) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(pieces):
    text = Template().main_text(Page("".join(pieces)))
    assert all(block and block == block.strip() for block in text.splitlines())


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_html = "<p>word " * 50_000
    nested_html = "<div>" * 5000 + "deep"
    records = [
        (None, "<p>a"),
        ("no url", None),
        ("http://a.test", ""),
        ("http://a.test", long_html),
    ]
    pages_df = make_pages_df(spark, [*records, ("http://a.test", nested_html)])
    pages_df = pages_df.union(pages_df).withColumns(
        dict.fromkeys(("text", "host", "template"), lit(0))
    )
    result_df = extract_main_text(
        pages_df.withColumn("page_id", nullif("page_id", lit(4)))
    )
    assert result_df.columns == ["page_id", "url", "host", "template", "text"]
    expected_texts = ["a", "", "", "\n".join(["word"] * 50_000), "deep"]
    assert [row[-1] for row in rows(result_df)] == [
        text for text in expected_texts for _ in range(2)
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
