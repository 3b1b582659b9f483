"""Top abstract keywords per year, weighted by TF-IDF."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    get,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from patentloom.operators.sizes import repartition_if_small
from patentloom.store.selection import (
    DEFAULT_SELECTION,
    Selection,
    filter_patents,
    filter_by_inventor_country,
)
from patentloom.store.tables import Store
from patentloom.text.stop_words import STOP_WORDS
from patentloom.text.terms import (
    SENTINEL_TERM,
    inverse_document_frequency,
    compute_term_statistics,
    extract_terms,
)


def keyword_trends(
    store: Store,
    selection: Selection = DEFAULT_SELECTION,
    stop_words: Sequence[str] = STOP_WORDS,
    per_year: int = 10,
) -> DataFrame:
    """Return each year's most frequent terms, scored by their summed weights across its abstracts.

    An abstract's weights are its L2-normalized TF-IDF values over that year's keywords.
    Both passes over the abstracts share one join with patents, then shuffle only aggregates.
    """
    patents = filter_by_inventor_country(
        store, filter_patents(store, selection), selection.countries
    )
    abstracts = patents.join(
        store.abstracts.filter("abstract_text IS NOT NULL"), "patent_id"
    )
    documents = repartition_if_small(abstracts.select("year", "abstract_text")).select(
        "year", extract_terms("abstract_text").alias("terms")
    )

    # Use one column per keyword, because a higher-order array function would fall out of codegen.
    weights = {
        f"weight_{i}": _tfidf_weight(get("keywords", i)) for i in range(per_year)
    }
    l2_norm = sqrt(sum(col(name) * col(name) for name in weights))
    # Safe to broadcast: at most `per_year` terms for each year in the range.
    keywords = broadcast(_select_keywords_per_year(documents, stop_words, per_year))
    return (
        documents.join(keywords, "year")
        .withColumns(weights)
        .groupBy("year", col("keywords.term").alias("names"))
        .agg(
            array(*[F.sum(try_divide(name, l2_norm)) for name in weights]).alias(
                "scores"
            )
        )
        .select("year", inline(arrays_zip("names", "scores")).alias("keyword", "score"))
        .filter(col("keyword").isNotNull())
    )


def _tfidf_weight(keyword: Column) -> Column:
    """Return the keyword's TF-IDF weight in the document, or 0 if the year has too few keywords."""
    term_frequency = size("terms") - size(array_remove("terms", keyword["term"]))
    return coalesce(term_frequency * keyword["idf"], lit(0.0))


def _select_keywords_per_year(
    documents: DataFrame, stop_words: Sequence[str], per_year: int
) -> DataFrame:
    """Return one row per year with a `keywords` array of (`term`, `idf`) structs."""
    is_sentinel = col("term") == SENTINEL_TERM
    # The sentinel row holds the year's document count. Rank it first so the top-N filter keeps it.
    rank_window = Window.partitionBy("year").orderBy(
        is_sentinel.desc(), desc("occurrences"), "term"
    )
    idf = inverse_document_frequency(
        col("documents"), first("documents").over(rank_window)
    )
    return (
        compute_term_statistics(documents, stop_words, ["year"])
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= per_year + 1)
        .withColumn("idf", idf)
        .filter(~is_sentinel)
        .groupBy("year")
        .agg(sort_array(collect_list(struct("term", "idf"))).alias("keywords"))
    )
