import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from patentloom.llm import queries
from patentloom.llm.boosting import fit_trees
from patentloom.llm.urls import LEXICAL_FEATURES, Rule, fit_url_model, classify_urls
from patentloom.operators.actions import create_local_df
from tests.llm.support import column
from tests.support import get_query_plan, rows


def pages(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def make_labelled_urls(spark, seed: int, count: int):
    """Generate synthetic URLs. Blocked URLs have a random hex host, or a deep path with many parameters."""
    rng, records = Random(seed), []
    for _ in range(count):
        is_generated, is_deep, has_many_params = (
            rng.random() < p for p in (0.15, 0.5, 0.5)
        )
        host = (
            f"{rng.getrandbits(60):x}"
            if is_generated
            else rng.choice(["news", "my-town", "wiki"])
        )
        path = "/part" * (rng.randint(4, 6) if is_deep else rng.randint(0, 2))
        query = "&".join(
            ["k=v"] * (rng.randint(3, 5) if has_many_params else rng.randint(0, 1))
        )
        suffix = rng.choice(["test", "example"])
        records.append(
            (
                f"https://{host}.{suffix}{path}?{query}",
                is_generated or (is_deep and has_many_params),
            )
        )
    return create_local_df(
        spark, [*records, (None, True), ("x", None)], "url string, blocked boolean"
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(make_labelled_urls(spark, 0, 0))


def test_classifies_held_out_urls_by_lexical_features(spark):
    model = fit_url_model(make_labelled_urls(spark, 1, 900), trees=4, max_labelled=400)
    classified_df = classify_urls(make_labelled_urls(spark, 2, 400).dropna(), model)
    assert classified_df.filter("(verdict = 'block') = blocked").count() > 0.96 * 400


def test_leaf_values_match_hand_computed_newton_steps(spark):
    train_df = spark.range(40).selectExpr(
        "id % 4 AS x", "1 AS flat", "id % 4 = 3 AS yes"
    )
    model = fit_trees(
        train_df, ["x", "flat"], "yes", trees=1, depth=2, learning_rate=1.0
    )
    (tree,), p = model.trees, 10.5 / 41
    assert tree.splits == {1: ("x", 2.0)}
    steps = {
        2: -30 * p / (30 * p * (1 - p) + 1),
        3: 10 * (1 - p) / (10 * p * (1 - p) + 1),
    }
    assert tree.values == pytest.approx(steps)


def test_lexical_features_match_hand_computed_values(spark):
    url, host, path = (
        "http://a-1.b.test/x/y2.html?p=1&q#r?s",
        "a-1.b.test",
        "/x/y2.html",
    )
    df = create_local_df(
        spark, [(url, host, path)], "url string, host string, path string"
    )
    features = dict(
        zip(LEXICAL_FEATURES, df.selectExpr(*LEXICAL_FEATURES.values()).first())
    )
    char_probs = [count / len(url) for count in Counter(url).values()]
    assert features["url_entropy"] == pytest.approx(
        -sum(p * math.log2(p) for p in char_probs)
    )
    assert features["digit_ratio"] == pytest.approx(3 / len(url))
    count_features = (
        "host_depth",
        "host_hyphens",
        "path_depth",
        "parameters",
        "extension_length",
    )
    assert [features[name] for name in count_features] == [3, 1, 2, 2, 4]


def test_longest_matching_rule_takes_precedence(spark, untrained):
    cases = {
        "https://M.Example.ORG/es/1?x=/": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#a": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/\n?y=http://a.org/": ("É.com", "/de/\n", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://com/de/"
        + "é/" * 100_000: ("com", "/de/" + "é/" * 100_000, "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(pages(spark, cases), untrained, queries.URL_RULES)
    assert [row[2:6] for row in rows(classified_df)] == list(cases.values())


def test_handles_rule_ties_duplicates_column_collisions_and_empty_input(
    spark, untrained
):
    pages_df = pages(spark, ["http://a.test/"]).withColumns(
        {name: lit("mine") for name in ("verdict", "suffix", "row", "url_length")}
    )
    tied_rules = [Rule("block", "test"), Rule("allow", "test")]
    classified_df = classify_urls(pages_df.union(pages_df), untrained, tied_rules)
    assert column(classified_df, "verdict", "page_id") == ["block"] * 2
    assert column(classified_df, "suffix", "page_id") == ["mine"] * 2
    assert classify_urls(pages_df.limit(0), untrained).isEmpty()


def test_url_verdicts_avoids_python_udfs_and_shuffles(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert not [
        node
        for node in ("Python", "Arrow", "hashpartitioning")
        if node in get_query_plan(result)
    ]
    assert result.count() == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert set(column(result.filter("rule IS NULL"), "verdict", "page_id")) == {
        "allow",
        "block",
    }
