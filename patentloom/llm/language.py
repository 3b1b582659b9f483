"""Language identification: train on a bounded sample, then classify every text in a single scan."""

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    struct,
    substr,
    transform,
)

from patentloom.llm import subwords
from patentloom.llm.sampling import draw
from patentloom.llm.subwords import LanguageModel
from patentloom.llm.workers import (
    ensure_min_partitions,
    text_or_empty,
    with_text_columns,
)

UNDETERMINED = "und"
# Training passage lengths in characters. They vary so that short texts are calibrated too.
PASSAGE_CHARS = (20, 60, 240)
# Maximum passage sets per document when oversampling a language with few documents.
MAX_PASSAGE_SETS = 8
CALIBRATION_FRACTION = 0.15
_LETTER = regex.compile(r"\p{L}")


def fit_language_model(
    labelled_df: DataFrame,
    *,
    documents_per_language: int = 1500,
    precision: float = 0.97,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a language classifier on `label_col`, ignoring rows with no label or no letters.

    Args:
        documents_per_language: maximum documents sampled per language. Passages are taken at
            pseudo-random offsets, and some documents are held out for calibration.
        precision: target precision on the accepted calibration passages, after allowing for label
            noise.
    """
    docs = labelled_df.select(
        col(id_col).alias("id"),
        col(label_col).cast("string").alias("language"),
        col(text_col).alias("text"),
    ).filter(col("language").isNotNull())
    sample = sorted(_sample_passages(docs, documents_per_language).collect())

    label_ids: dict[str, int] = {}
    training, calibration = [], []
    for language, rank, passage in sample:
        if _LETTER.search(passage):
            example = (
                _trim_partial_words(passage),
                label_ids.setdefault(language, len(label_ids)),
            )
            is_held_out = rank % round(1 / CALIBRATION_FRACTION) == 0
            (calibration if is_held_out else training).append(example)
    model = subwords.fit(*_unzip_examples(training), list(label_ids))
    return model.calibrated(*_unzip_examples(calibration), precision)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score` and a `rejected` flag.

    A text is rejected if confidence is low or its subwords are out of distribution. Null texts,
    texts without letters, and all texts under an empty model are rejected as 'und' with score 0.
    Ties are broken alphabetically. Texts are never truncated, the row count is preserved, and
    existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.Array) -> tuple:
        texts = batch.to_pylist()
        classifier = broadcast_model.value
        if not classifier.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        has_letter = np.array([_LETTER.search(text) is not None for text in texts])
        label_ids, scores, rejected = classifier.predict(texts)
        languages = pa.array([*classifier.languages, UNDETERMINED])
        label_ids = np.where(has_letter, label_ids, len(classifier.languages))
        return languages.take(label_ids), scores * has_letter, rejected | ~has_letter

    schema = "lang_pred string, score double, rejected boolean"
    return with_text_columns(
        ensure_min_partitions(docs), text_col, schema, predict_batch
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, preserving the input columns."""
    nested_df = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    return identify_languages(nested_df, model).filter(~col("rejected")).select("row.*")


def _sample_passages(docs: DataFrame, max_docs: int) -> DataFrame:
    """Sample passages from up to `max_docs` documents per language, with each document's rank."""
    counts = dict(docs.groupBy("language").count().collect()) or {UNDETERMINED: 1}
    num_docs = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
        col("language")
    ]
    num_sets = least(ceil(max_docs / num_docs), lit(MAX_PASSAGE_SETS)).cast("int")

    def extract_passage(index):
        length = lit(list(PASSAGE_CHARS))[index % len(PASSAGE_CHARS)]
        max_start = greatest(F.length("text") - length + 1, lit(1))
        return text_or_empty(
            substr("text", 1 + (draw("id", index) * max_start).cast("int"), length)
        )

    passages = transform(
        sequence(lit(1), num_sets * len(PASSAGE_CHARS)), extract_passage
    )
    sample_window = Window.partitionBy("language").orderBy("chance", "passages")
    return (
        docs.filter(draw("id") < max_docs / num_docs)
        .select("language", draw("id").alias("chance"), passages.alias("passages"))
        .groupBy("language", "chance")
        .agg(F.max("passages").alias("passages"))
        .withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= max_docs)
        .select("language", "place", explode("passages"))
    )


def _trim_partial_words(passage: str) -> str:
    """Drop the possibly partial first and last words of a passage sliced from a longer text."""
    words = passage.split()
    return (
        " ".join(words[1:-1])
        if len(passage) in PASSAGE_CHARS and len(words) > 2
        else passage
    )


def _unzip_examples(examples: list[tuple[str, int]]) -> tuple[list[str], np.ndarray]:
    return [text for text, _ in examples], np.array(
        [label for _, label in examples], int
    )
