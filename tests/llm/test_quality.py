from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from patentloom.llm import queries
from patentloom.llm.latent import compute_term_weights
from patentloom.llm.quality import SIMILARITY_EXPONENT, fit_quality_model, score_quality
from patentloom.operators.actions import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    prose,
    make_documents_df,
)


def make_labels_df(spark, records):
    return create_local_df(spark, records, "doc_id long, quality int")


def junk(random: Random, words: int) -> str:
    """Generate low-quality text made of uppercase words separated by `###`."""
    return " ### ".join(prose(random, words).upper().split())


@pytest.fixture(scope="module")
def model(spark):
    random = Random(0)
    docs_df = documents(
        spark, [(prose if n % 4 else junk)(random, 60) for n in range(160)]
    )
    labels = [(n, int(n % 4 > 0)) for n in range(160)]
    return fit_quality_model(
        docs_df, make_labels_df(spark, [*labels, (None, 1), (3, None), (999, 0)])
    )


def test_recall_on_held_out_sample_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recalls = (
        held_out_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.85 for _, recall in recalls)


def test_blockwise_knn_scores_match_brute_force(model):
    random = Random(1)
    texts = [
        prose(random, 40) + " " + junk(random, num_words) for num_words in range(150)
    ]
    expected = []
    for vector in model.space.embed(compute_term_weights(texts)):
        neighbours = sorted(zip(model.vectors @ vector, model.labels), reverse=True)[
            :50
        ]
        similarities, labels = np.array(neighbours).T
        expected.append(np.average(labels, weights=similarities**SIMILARITY_EXPONENT))
    assert np.allclose(model.scores(texts, 50), expected) and np.ptp(expected) > 0.5


def test_detects_low_quality_text_from_two_negative_examples(spark):
    random = Random(3)
    docs_df = documents(
        spark, [(junk if n < 2 else prose)(random, 60) for n in range(50)]
    )
    model = fit_quality_model(
        docs_df, make_labels_df(spark, [(n, int(n >= 2)) for n in range(50)])
    )
    assert model.scores([f"{junk(random, 60)} {prose(random, 20)}"], 15) < 0.3


def test_handles_edge_case_and_long_texts(spark, model):
    random = Random(2)
    text_with_noisy_suffix = prose(random, 7000) + junk(random, 80_000)
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, text_with_noisy_suffix, prose(random, 50_000)]
    )
    scores = column(
        score_quality(docs_df.withColumn("score", lit("mine")), model), "score"
    )
    assert scores[:4] == [0.75] * 4 and all(0 <= score <= 1 for score in scores)
    assert scores[-2] < 0.3 < 0.9 < scores[-1]
    assert score_quality(docs_df.limit(0), model).isEmpty()


def test_knn_includes_tied_neighbours_and_ignores_duplicate_rows(spark):
    docs_df = make_documents_df(
        spark, [(n, "the same text") for n in (1, 1, 2, 3, 4, None)]
    )
    model = fit_quality_model(
        docs_df, make_labels_df(spark, [(1, 1), (1, 1), (2, 0), (3, 0), (4, 0)])
    )
    scores = [
        row.score for row in score_quality(docs_df, model, neighbours=1).collect()
    ]
    assert scores == pytest.approx([0.25] * 6)


def test_caps_training_sample_and_handles_empty_labels(spark):
    docs_df = documents(spark, [f"text {n}" for n in range(30)])
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(30)])
    assert len(fit_quality_model(docs_df, labels_df, max_labelled=7).labels) == 7
    untrained_model = fit_quality_model(docs_df, labels_df.limit(0))
    assert set(column(score_quality(docs_df, untrained_model), "score")) == {0.5}
