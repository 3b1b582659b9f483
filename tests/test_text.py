import re
from collections import Counter
from math import hypot, log

import numpy as np
import pytest

from patentloom.operators import scratch
from patentloom.operators.actions import create_local_df
from patentloom.store.tables import open_store
from patentloom.text import classifier, queries
from patentloom.text.evaluation import confusion_matrix
from patentloom.text.keywords import keyword_trends
from patentloom.text.model import load, predict, save
from patentloom.text.stop_words import ENGLISH_STOP_WORDS, STOP_WORDS
from tests.support import assert_rows_equal, make_store, patent, rows, run_sql


def make_abstract_store(spark, *examples: tuple[str | None, str | None]):
    return make_store(
        spark,
        patents=[
            patent(str(key), section=section)
            for key, (section, _) in enumerate(examples)
        ],
        g_abstract=[(str(key), text) for key, (_, text) in enumerate(examples)],
    )


def score_texts(spark, model, *texts) -> list[tuple]:
    texts_df = create_local_df(spark, enumerate(texts), "place int, text string")
    return [row[2:] for row in rows(predict(model, texts_df, "text"))]


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def predictions(spark, sample_dir, model_dir) -> list:
    return queries.classifier_train(spark, sample_dir, model_dir).collect()


def test_keyword_trends_match_hand_computed_tfidf(spark):
    long_text = "gear " * 5000 + "Rotor the rotor, a wafer"
    store = make_abstract_store(
        spark, ("G", long_text), ("G", "THE"), ("G", " "), ("G", None)
    )
    rotor_tfidf = 2 * (1 + log(4 / 2))
    the_tfidf = 1 + log(4 / 3)
    assert_rows_equal(
        keyword_trends(store, stop_words=["GEAR"], per_year=2),
        [
            (2010, "rotor", rotor_tfidf / hypot(rotor_tfidf, the_tfidf)),
            (2010, "the", the_tfidf / hypot(rotor_tfidf, the_tfidf) + 1),
        ],
    )


def test_stratified_split_holds_out_20_percent_per_section(
    spark, odd_dir, no_broadcasts
):
    join_sql = "SELECT patent_id, cpc_section, abstract_text FROM patents NATURAL JOIN g_abstract"
    expected = [
        row
        for row in run_sql(odd_dir, join_sql)[1]
        if row[1] and (row[2] or "").strip()
    ]
    examples_df = queries.classifier_training_split(spark, odd_dir)
    assert_rows_equal(examples_df.drop("split"), expected)

    section_counts = Counter(section for _, section, _ in expected)
    test_counts = Counter(
        row.cpc_section for row in examples_df.collect() if row.split == "test"
    )
    assert test_counts == Counter(
        {section: round(count / 5) for section, count in section_counts.items()}
    )


def test_held_out_accuracy_exceeds_majority_class_baseline(predictions):
    test_rows = [row for row in predictions if row.split == "test"]
    accuracy = np.mean([row.cpc_section == row.predicted_section for row in test_rows])
    baseline = max(Counter(row.cpc_section for row in test_rows).values()) / len(
        test_rows
    )
    assert accuracy > baseline + 0.4
    assert all(1 / 9 <= row.confidence <= 1 for row in predictions)


def test_saved_model_confusion_matrix_matches_predictions(
    spark, sample_dir, model_dir, predictions
):
    sections = {row.cpc_section for row in predictions}
    cells = Counter(
        (r.cpc_section, r.predicted_section) for r in predictions if r.split == "test"
    )
    accuracy = sum(cells[section, section] for section in sections) / cells.total()
    expected = [
        (
            actual,
            predicted,
            cells[actual, predicted],
            sum(cells[actual, s] for s in sections),
        )
        for actual in sections
        for predicted in sections
    ]
    matrix_df = queries.classifier_confusion(spark, sample_dir, model_dir)
    assert_rows_equal(matrix_df, [(*cell, accuracy) for cell in expected])


def test_returns_one_row_per_unclassified_patent(
    spark, odd_dir, model_dir, predictions
):
    unclassified_sql = """
        SELECT patent_id, abstract_text FROM patents LEFT JOIN g_abstract USING (patent_id)
        WHERE coalesce(cpc_section, '') = ''
    """
    ids, texts = zip(*run_sql(odd_dir, unclassified_sql)[1])
    expected = zip(ids, *zip(*score_texts(spark, load(spark, model_dir), *texts)))
    assert_rows_equal(
        queries.classify_missing_sections(spark, odd_dir, model_dir), expected
    )


def test_predictions_depend_only_on_full_text(spark, tmp_path):
    store = make_abstract_store(
        spark, *[("F", "rotor blade")] * 40, *[("H", "wafer etching")] * 4
    )
    model = classifier.train(classifier.build_labelled_examples(store))
    texts = [
        "Wafer",
        "WAFER",
        "unheard " * 9000 + "wafer",
        "unheard",
        None,
        "\N{EM SPACE}",
    ]
    wafer, upper, long, unknown, missing, blank = results = score_texts(
        spark, model, *texts
    )

    assert wafer[:2] == (True, "H") and wafer == upper == long
    assert unknown[0] and unknown[2] == pytest.approx(0.5, abs=0.01)
    assert missing == blank == (False, None, 0.0)

    other_model = classifier.train(
        classifier.build_labelled_examples(make_abstract_store(spark, ("A", "hoe")))
    )
    for model_to_save in (other_model, model):
        save(spark, model_to_save, str(tmp_path))
    assert score_texts(spark, load(spark, str(tmp_path)), *texts) == results


def test_model_matches_dense_gradient_descent_reference(spark, odd_dir):
    examples_df = queries.classifier_training_split(spark, odd_dir)
    train_rows = examples_df.filter("split = 'train'").collect()
    tokenized_docs = [
        re.findall(r"\w\w+", row.abstract_text.lower()) for row in train_rows
    ]
    vocabulary = sorted(
        {term for terms in tokenized_docs for term in terms} - set(STOP_WORDS)
    )
    sections = sorted({row.cpc_section for row in train_rows})

    counts = np.array(
        [[terms.count(term) for term in vocabulary] for terms in tokenized_docs]
    )
    features = counts * (1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))))
    features /= np.linalg.norm(features, axis=1, keepdims=True).clip(1e-9)
    labels = np.array(
        [[row.cpc_section == section for section in sections] for row in train_rows]
    )
    sample_weights = labels @ (len(labels) / len(sections) / labels.sum(axis=0))

    coefficients = np.zeros((len(vocabulary), len(sections)))
    intercepts = np.zeros(len(sections))
    for _ in range(5000):
        exp_logits = np.exp(features @ coefficients + intercepts)
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        errors = (probabilities - labels) * sample_weights[:, None]
        coefficients -= 0.01 * (features.T @ errors + coefficients)
        intercepts -= 0.01 * errors.sum(axis=0)

    results = score_texts(
        spark, classifier.train(examples_df), *[row.abstract_text for row in train_rows]
    )
    assert [result[-1] for result in results] == pytest.approx(
        probabilities.max(axis=1), abs=0.005
    )


def test_held_out_rows_do_not_leak_into_vocabulary(spark):
    examples_df = classifier.build_labelled_examples(
        make_abstract_store(
            spark, *[("GH"[key % 2], f"word{key}") for key in range(20)]
        )
    )
    train_texts = [
        row.abstract_text for row in examples_df.collect() if row.split == "train"
    ]
    assert classifier.train(examples_df).vocabulary == sorted(train_texts)
    assert len(train_texts) == 16


def test_handles_single_section_with_empty_vocabulary(spark, tmp_path):
    store = make_abstract_store(spark, ("G", "the of"), ("G", "a"))
    classifier.load_or_train(spark, store, str(tmp_path))
    model = load(spark, str(tmp_path))
    assert score_texts(spark, model, "rotor") == [(True, "G", 1.0)]
    matrix_df = confusion_matrix(model, classifier.build_labelled_examples(store))
    assert rows(matrix_df) == [("G", "G", 0, 0, 0.0)]


def test_empty_training_set_yields_no_predictions(spark, empty_dir, tmp_path):
    with pytest.raises(classifier.NoExamplesError):
        queries.classifier_train(spark, empty_dir)
    assert queries.classifier_confusion(spark, empty_dir).isEmpty()

    model = classifier.load_or_train(spark, open_store(spark, empty_dir), str(tmp_path))
    unclassified_df = classifier.predict_missing_sections(
        make_abstract_store(spark, (None, "rotor")), model
    )
    assert rows(unclassified_df) == [("0", True, None, 0.0)]


def test_supports_high_cardinality_section_labels(spark, tmp_path):
    examples = [(f"S{n}", f"device topic{n}") for n in range(250)] * 5
    store = make_abstract_store(spark, *examples, (None, "topic7"))
    model = classifier.load_or_train(spark, store, str(tmp_path))
    matrix_df = confusion_matrix(model, classifier.build_labelled_examples(store))
    assert (matrix_df.count(), matrix_df.first().accuracy) == (250 * 250, 1.0)
    assert (
        classifier.predict_missing_sections(store, model).first().predicted_section
        == "S7"
    )


def test_training_materializes_texts_and_vectors_once(
    spark, monkeypatch, no_broadcasts
):
    folder_labels = []
    original_new_folder = scratch._new_folder
    monkeypatch.setattr(
        scratch,
        "_new_folder",
        lambda *args: folder_labels.append(args[1]) or original_new_folder(*args),
    )
    classifier.train(
        classifier.build_labelled_examples(
            make_abstract_store(spark, ("A", "rotor"), ("B", "wafer"))
        )
    )
    assert [label for label in folder_labels if not label.startswith("last-")] == [
        "examples",
        "batches",
    ]


def test_stop_words_are_configurable(spark, odd_dir, tmp_path):
    stop_words = set(ENGLISH_STOP_WORDS)
    assert (
        len(stop_words) >= 300
        and not {"method", "device", "data", "battery"} & stop_words
    )
    assert {
        *STOP_WORDS,
        "one",
        "may",
        "each",
        "first",
        "such",
        "when",
        "wherein",
    } < stop_words

    store = make_abstract_store(spark, ("A", "one rotor wherein"), ("B", "one wafer"))
    assert (
        "one" in classifier.train(classifier.build_labelled_examples(store)).vocabulary
    )
    model = classifier.load_or_train(spark, store, str(tmp_path), "english")
    assert sorted(model.vocabulary) == ["rotor", "wafer"]
    all_terms = [
        row.term for row in queries.abstract_vocabulary(spark, odd_dir).collect()
    ]
    assert queries.keyword_trends_filtered(
        spark, odd_dir, stop_words=all_terms
    ).isEmpty()


def test_training_and_scoring_limit_python_batch_size(spark, batch_megabytes):
    store = make_abstract_store(spark, ("A", "plough soil"), ("G", "lens prism"))
    model = classifier.train(classifier.build_labelled_examples(store))
    assert batch_megabytes() <= 9
    assert score_texts(spark, model, "prism")[0][1] == "G"
    assert batch_megabytes() <= 9
