"""Predefined text analysis queries over the store in `data_dir`.

The classifier is saved in `model_dir`, which defaults to a temporary directory that lasts for the
lifetime of the application. `stop_words` is a sequence of words or the name of a built-in list:
"basic" or "english".
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patentloom.store.selection import DEFAULT_SELECTION, FEATURED_SELECTION, Selection
from patentloom.store.tables import open_store
from patentloom.text import classifier, keywords
from patentloom.text.evaluation import confusion_matrix
from patentloom.text.model import predict, save, get_temp_model_dir
from patentloom.text.stop_words import ENGLISH_STOP_WORDS, STOP_WORDS
from patentloom.text.terms import vocabulary


def abstract_vocabulary(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Return every term in the abstracts, flagging those excluded as stop words."""
    return vocabulary(open_store(spark, data_dir).abstracts, stop_words)


def keyword_trends(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the top ten abstract keywords per year to show how topics change over time."""
    return keywords.keyword_trends(open_store(spark, data_dir), selection, stop_words)


def keyword_trends_filtered(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = FEATURED_SELECTION,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the top keywords per year for patents in the featured countries and sections."""
    return keyword_trends(spark, data_dir, selection, stop_words)


def classifier_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled abstracts with an 80/20 train/test split, stratified by section."""
    return classifier.build_labelled_examples(open_store(spark, data_dir))


def classifier_train(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Train and save the section classifier, and return its prediction for every example."""
    examples = classifier.build_labelled_examples(open_store(spark, data_dir))
    model = classifier.train(examples, stop_words)
    save(spark, model, model_dir or get_temp_model_dir(spark, data_dir, stop_words))
    return predict(model, examples, "abstract_text").drop("abstract_text", "has_text")


def classifier_confusion(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the saved classifier's confusion matrix and accuracy on the held-out abstracts."""
    store = open_store(spark, data_dir)
    model_dir = model_dir or get_temp_model_dir(spark, data_dir, stop_words)
    model = classifier.load_or_train(spark, store, model_dir, stop_words)
    return confusion_matrix(model, classifier.build_labelled_examples(store))


def classify_missing_sections(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return a predicted section and confidence for each stored patent with no CPC section."""
    store = open_store(spark, data_dir)
    model_dir = model_dir or get_temp_model_dir(spark, data_dir, stop_words)
    model = classifier.load_or_train(spark, store, model_dir, stop_words)
    return classifier.predict_missing_sections(store, model)
