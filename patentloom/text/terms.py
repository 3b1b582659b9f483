"""Text tokenization and term frequency statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, col, lit, log, lower, regexp_extract_all

from patentloom.functions.text import WORD_CHARACTER
from patentloom.operators.frequencies import item_counts
from patentloom.operators.sizes import repartition_if_small
from patentloom.text.stop_words import (
    ENGLISH_STOP_WORDS,
    STOP_WORDS,
    resolve_stop_words,
)

# A term is a maximal sequence of two or more word characters in the lowercased text.
TERM_PATTERN = WORD_CHARACTER + "{2,}"

# Real terms are never empty, so the empty string is a safe sentinel for counting documents.
SENTINEL_TERM = ""


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into lowercase terms, preserving order, duplicates and stop words."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def compute_term_statistics(
    documents_df: DataFrame,
    stop_words: Sequence[str] = STOP_WORDS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute each `term`'s `occurrences` and document frequency (`documents`) in one pass.

    `SENTINEL_TERM` is appended to every document, so its row holds the total document count.

    Args:
        documents_df: DataFrame with an array column `terms`.
    """
    counts_df = item_counts(
        documents_df, array_append("terms", SENTINEL_TERM), group_cols
    )
    return counts_df.withColumnsRenamed({"item": "term", "rows": "documents"}).filter(
        ~col("term").isin(resolve_stop_words(stop_words))
    )


def vocabulary(
    abstracts_df: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Return each term in the abstracts with its frequencies and a stop word flag."""
    texts_df = repartition_if_small(abstracts_df.select("abstract_text").dropna())
    counts_df = item_counts(texts_df, extract_terms("abstract_text"))
    return counts_df.toDF("term", "occurrences", "document_count").withColumn(
        "is_stop_word", col("term").isin(resolve_stop_words(stop_words))
    )


def inverse_document_frequency(doc_freq: Column, num_docs: Column) -> Column:
    """Compute smoothed IDF, adding one so a term in every document has a nonzero weight."""
    return 1 + log((1 + num_docs) / (1 + doc_freq))
