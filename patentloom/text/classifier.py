"""Train a CPC section classifier on patent abstracts using TF-IDF and logistic regression."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, desc, lit, when

from patentloom.functions.text import has_text, is_filled
from patentloom.operators.logistic import fit_logistic
from patentloom.operators.sampling import flag_stratified
from patentloom.operators.scratch import materialize_if_needed, scratch_scope
from patentloom.operators.sizes import repartition_if_small
from patentloom.store.tables import Store
from patentloom.text import vectors
from patentloom.text.model import SectionModel, load, predict, save
from patentloom.text.stop_words import STOP_WORDS
from patentloom.text.terms import (
    SENTINEL_TERM,
    inverse_document_frequency,
    compute_term_statistics,
    extract_terms,
)

TEST_FRACTION = 0.2
SEED = 42
VOCABULARY_SIZE = 10_000
MAX_ITERATIONS = 1000
# C: the weight of the summed loss relative to the L2 penalty, 0.5 * ||coefficients||^2.
INVERSE_REGULARIZATION = 1.0


class NoExamplesError(ValueError):
    """Raised when there are no labelled abstracts to train on."""


def build_labelled_examples(store: Store) -> DataFrame:
    """Return abstracts with text and a section, with a stratified 80/20 train/test `split`."""
    patents = store.patents.filter(is_filled("cpc_section")).select(
        "patent_id", "cpc_section"
    )
    examples = materialize_if_needed(
        patents.join(store.abstracts.filter(has_text("abstract_text")), "patent_id"),
        "examples",
    )
    return flag_stratified(
        examples, "cpc_section", "patent_id", TEST_FRACTION, SEED
    ).select(
        *examples.columns,
        when(col("sampled"), "test").otherwise("train").alias("split"),
    )


def train(examples: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> SectionModel:
    """Fit the model on the 'train' split with balanced class weights."""
    train_df = repartition_if_small(examples.filter(col("split") == "train"))
    documents = train_df.select(
        "cpc_section", extract_terms("abstract_text").alias("terms")
    )
    with scratch_scope(examples.sparkSession):
        return _fit(documents, stop_words)


def load_or_train(
    spark: SparkSession,
    store: Store,
    model_dir: str,
    stop_words: Sequence[str] = STOP_WORDS,
) -> SectionModel | None:
    """Load the saved model, or train and save one. Return None if training finds no examples.

    A saved model keeps the stop words that it was trained with.
    """
    model = load(spark, model_dir)
    if model is None:
        try:
            model = train(build_labelled_examples(store), stop_words)
        except NoExamplesError:
            return None
        save(spark, model, model_dir)
    return model


def predict_missing_sections(store: Store, model: SectionModel | None) -> DataFrame:
    """Predict a CPC section for every stored patent that is missing one."""
    unclassified = store.patents.filter(~is_filled("cpc_section")).select("patent_id")
    abstracts = unclassified.join(store.abstracts, "patent_id", "left")
    return predict(model, abstracts, "abstract_text").drop("abstract_text")


def _fit(documents: DataFrame, stop_words: Sequence[str]) -> SectionModel:
    class_counts = _count_by_section(documents)
    sections = list(class_counts)
    num_documents = sum(class_counts.values())
    vocabulary, idf = _build_vocabulary(documents, num_documents, stop_words)

    def vectorize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = vectors.build_tfidf_vectors(batch["terms"], vocabulary, idf)
        column_names = ["label", "weight", "indices", "values"]
        return pa.record_batch(
            [batch["label"], batch["weight"], *features], names=column_names
        )

    label = (array_position(lit(sections), col("cpc_section")) - 1).cast("int")
    class_weight = lit(
        [num_documents / (len(class_counts) * count) for count in class_counts.values()]
    )[label]
    train_df = documents.select(
        label.alias("label"), class_weight.alias("weight"), "terms"
    )
    coefficients = fit_logistic(
        train_df,
        len(sections),
        len(idf),
        1 / INVERSE_REGULARIZATION,
        MAX_ITERATIONS,
        prepare=vectorize_batch,
    )
    return SectionModel(sections, vocabulary.to_pylist(), idf, coefficients)


def _count_by_section(documents: DataFrame) -> dict[str, int]:
    counts_df = documents.groupBy("cpc_section").count().orderBy("cpc_section")
    class_counts = dict(counts_df.collect())
    if not class_counts:
        raise NoExamplesError(
            "no patent has both a section and an abstract to learn from"
        )
    return class_counts


def _build_vocabulary(
    documents: DataFrame, num_documents: int, stop_words: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent terms and their IDF values, breaking ties lexicographically."""
    idf = inverse_document_frequency(col("documents"), lit(num_documents))
    top_terms = (
        compute_term_statistics(documents, stop_words)
        .filter(col("term") != SENTINEL_TERM)
        .orderBy(desc("occurrences"), "term")
        .limit(VOCABULARY_SIZE)
        .select("term", idf.alias("idf"))
        .toArrow()
    )
    return top_terms["term"].combine_chunks(), top_terms["idf"].to_numpy()
