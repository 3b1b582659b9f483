from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from patentloom.llm import queries
from patentloom.llm.language import (
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from patentloom.operators.actions import create_local_df
from tests.llm.support import SYLLABLES, column, documents, prose, make_documents_df
from tests.support import rows


def make_labelled_df(spark, records):
    return create_local_df(spark, records, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def examples(spark):
    random, languages = Random(0), [*SYLLABLES] * 60
    records = [
        (n, prose(random, 80, language), language)
        for n, language in enumerate(languages)
    ]
    edge_cases = [
        (900, None, "aa"),
        (901, "kalo", None),
        (None, "kalo mita", "aa"),
        (902, "12", "dd"),
    ]
    return make_labelled_df(spark, [*records, *records[:3], *edge_cases])


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    result_df = queries.document_languages(spark, sample_dir)
    joined_rows = result_df.join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    ).collect()
    held_out_rows = [row for row in joined_rows if row.held_out]
    assert 0.25 < len(held_out_rows) / len(joined_rows) < 0.42
    assert np.mean([row.lang == row.lang_pred for row in held_out_rows]) > 0.98
    assert np.mean([row.rejected for row in joined_rows]) < 0.02


def test_short_text_scores_are_calibrated_and_rejection_improves_precision(model):
    random, y_true = Random(1), np.arange(3000) % 3
    texts = [
        prose(random, random.randint(1, 3), model.languages[label]) for label in y_true
    ]
    y_pred, scores, rejected = model.predict(texts)
    assert abs(scores.mean() - (y_pred == y_true).mean()) < 0.03
    assert (y_pred == y_true)[~rejected].mean() >= max(0.97, (y_pred == y_true).mean())


def test_label_noise_does_not_cause_rejection_of_clean_texts(model):
    random, y_true = Random(6), np.arange(3000) % 3
    texts = [
        prose(random, random.randint(3, 30), model.languages[label]) for label in y_true
    ]
    noisy_labels = np.where(np.arange(3000) % 10 == 0, (y_true + 1) % 3, y_true)
    y_pred, _, rejected = model.calibrated(texts, noisy_labels, 0.97).predict(texts)
    assert rejected.mean() < 0.02 and (y_pred == y_true)[~rejected].mean() >= 0.97


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        " 12 !? ",
        "Это совсем другой язык",
        prose(Random(2), 30, "bb").upper(),
    ]
    result_df = identify_languages(documents(spark, texts), model)
    assert model.languages == ("aa", "bb", "cc")
    assert (
        rows(result_df.filter("doc_id < 3").select("lang_pred", "score"))
        == [("und", 0.0)] * 3
    )
    assert column(result_df, "lang_pred")[4] == "bb"
    assert column(result_df, "rejected") == [True, True, True, True, False]


def test_long_text_is_not_truncated(spark, model):
    random = Random(3)
    text = prose(random, 20_000, "aa") + " " + prose(random, 90_000, "cc")
    assert column(identify_languages(documents(spark, [text]), model), "lang_pred") == [
        "cc"
    ]


@pytest.mark.parametrize("phrase_words", [1, 2, 12])
def test_repeated_phrase_does_not_dominate_prediction(model, phrase_words):
    random = Random(5)
    text = prose(random, 80, "aa") + f" {prose(random, phrase_words, 'bb')}" * 300
    y_pred, scores, rejected = model.predict([text])
    assert (model.languages[y_pred[0]], rejected[0]) == ("aa", False) and scores[
        0
    ] > 0.9


def test_consecutive_identical_texts_are_scored_independently(model):
    _, scores, rejected = model.predict(["kalo mita"] * 20)
    assert np.allclose(scores, scores[0]) and not rejected.any()


def test_handles_duplicate_rows_and_column_collisions(spark, model):
    text = prose(Random(4), 20)
    docs_df = make_documents_df(spark, [(1, text), (1, text), (None, text), (2, None)])
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("score", "rejected", "row")}
    )
    assert rows(drop_rejected(docs_df, model)) == rows(
        docs_df.filter("text IS NOT NULL")
    )
    assert dict(identify_languages(docs_df, model).dtypes)["score"] == "double"
    assert identify_languages(docs_df.limit(0), model).isEmpty()


def test_model_is_independent_of_partitioning(examples):
    model_a, model_b = (
        fit_language_model(
            examples.repartition(num_partitions), documents_per_language=10
        )
        for num_partitions in (1, 5)
    )
    assert np.array_equal(model_a.embeddings, model_b.embeddings)


@pytest.mark.parametrize(
    ("records", "expected"), [([], "und"), ([(1, "kalo mita", "aa")], "aa")]
)
def test_fits_on_empty_or_single_row_input(spark, records, expected):
    model = fit_language_model(make_labelled_df(spark, records))
    assert column(
        identify_languages(documents(spark, ["kalo"]), model), "lang_pred"
    ) == [expected]
