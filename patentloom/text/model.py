"""Persistence and inference for the fitted section classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when
from pyspark.sql.types import ArrayType

from patentloom.functions.text import has_text
from patentloom.operators import softmax
from patentloom.operators.actions import create_local_df
from patentloom.operators.batches import limit_arrow_batch_size
from patentloom.operators.scratch import scratch_folder
from patentloom.schemas import DOUBLE, INT, TEXT, define_table
from patentloom.sources.warehouse import Warehouse
from patentloom.text import vectors
from patentloom.text.stop_words import STOP_WORDS, resolve_stop_words
from patentloom.text.terms import extract_terms

# A model is saved as two small tables. Terms have one coefficient per section, ordered by `place`.
MODEL_SECTIONS = define_table(
    "model_sections", ["place"], place=INT, section=TEXT, intercept=DOUBLE
)
MODEL_TERMS = define_table(
    "model_terms",
    ["place"],
    place=INT,
    term=TEXT,
    idf=DOUBLE,
    coefficients=ArrayType(DOUBLE),
)

# Pickle the helper modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(softmax)
cloudpickle.register_pickle_by_value(vectors)


@dataclass(frozen=True, eq=False)
class SectionModel:
    """A fitted CPC section classifier.

    `coefficients` has one row per section and one column per term, plus a final intercept column.
    """

    sections: list[str]
    vocabulary: list[str]
    idf: np.ndarray
    coefficients: np.ndarray


def get_temp_model_dir(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> str:
    """Return this session's temporary model directory for the given store and stop words."""
    return _get_session_dir(spark, data_dir, frozenset(resolve_stop_words(stop_words)))


def save(spark: SparkSession, model: SectionModel, model_dir: str) -> None:
    """Save the model atomically. Readers see the previous model until the write commits."""
    *term_coefficients, intercepts = model.coefficients.T.tolist()
    rows_by_table = {
        MODEL_SECTIONS: zip(model.sections, intercepts),
        MODEL_TERMS: zip(model.vocabulary, model.idf.tolist(), term_coefficients),
    }
    with Warehouse(spark, model_dir).change() as txn:
        for table, rows in rows_by_table.items():
            indexed_rows = [(index, *row) for index, row in enumerate(rows)]
            txn.replace(
                table, create_local_df(spark, indexed_rows, table.schema).coalesce(1)
            )


def load(spark: SparkSession, model_dir: str) -> SectionModel | None:
    """Load the current model from `model_dir`, or return None if none has been saved."""
    snapshot = Warehouse(spark, model_dir).snapshot()
    if not snapshot.has(MODEL_SECTIONS):
        return None
    sections = sorted(snapshot.read(MODEL_SECTIONS).collect())
    terms = sorted(snapshot.read(MODEL_TERMS).collect())
    columns = [
        *[row.coefficients for row in terms],
        [row.intercept for row in sections],
    ]
    return SectionModel(
        sections=[row.section for row in sections],
        vocabulary=[row.term for row in terms],
        idf=np.array([row.idf for row in terms]),
        coefficients=np.column_stack(columns),
    )


def predict(model: SectionModel | None, df: DataFrame, text_col: str) -> DataFrame:
    """Add `has_text`, `predicted_section` and `confidence` to a batch or streaming DataFrame.

    `confidence` is the probability of the predicted section. If the text or the model is missing,
    the section is null and the confidence is 0.
    """
    flagged_df = df.withColumn("has_text", has_text(text_col))
    if model is None:
        return flagged_df.withColumns(
            {"predicted_section": lit(None).cast("string"), "confidence": lit(0.0)}
        )
    limit_arrow_batch_size(df.sparkSession)
    sections = pa.array(model.sections)
    vocabulary = pa.array(model.vocabulary, pa.string())
    idf = model.idf
    coefficients = df.sparkSession.sparkContext.broadcast(model.coefficients)

    @arrow_udf("section string, probability double")
    def predict_section(terms: pa.Array) -> pa.Array:
        indices, values = vectors.build_tfidf_vectors(terms, vocabulary, idf)
        log_probs = softmax.log_probabilities(indices, values, coefficients.value)
        prediction_arrays = [
            sections.take(log_probs.argmax(axis=0)),
            pa.array(np.exp(log_probs.max(axis=0))),
        ]
        return pa.StructArray.from_arrays(prediction_arrays, ["section", "probability"])

    text_present = col("has_text")
    return flagged_df.withColumn(
        "_best", predict_section(extract_terms(coalesce(text_col, lit(""))))
    ).select(
        *flagged_df.columns,
        when(text_present, col("_best.section")).alias("predicted_section"),
        when(text_present, col("_best.probability")).otherwise(0.0).alias("confidence"),
    )


@cache
def _get_session_dir(spark: SparkSession, *identity: object) -> str:
    return scratch_folder(spark, "model")
