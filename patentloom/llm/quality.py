"""Document quality scoring with weighted k-nearest neighbours (k-NN).

The labelled documents' LSA embeddings are broadcast. Each task multiplies batches of its own
embeddings by them, so the neighbour search is exact and the corpus is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from patentloom.llm.arrays import from_binary, lengths_to_offsets, to_binary
from patentloom.llm.latent import TERM_BUCKETS, LatentSpace, compute_term_weights
from patentloom.llm.sampling import bounded_sample
from patentloom.llm.workers import ensure_min_partitions, with_text_columns

BLOCK_ROWS = 64
# Neighbours are weighted by cosine similarity raised to this power, so that two close examples of
# a rare kind of text outweigh a dozen distant ones.
SIMILARITY_EXPONENT = 8
# Similarities that differ by less than this are ties.
_TIE_TOLERANCE = 1e-9
_TERM_DTYPE = np.dtype([("bucket", "<u2"), ("weight", "<f4")])


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model over labelled unit vectors. Texts with no similar example fall back to `prior`."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def scores(self, texts: Sequence[str], neighbours: int) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), self.prior)
        batches = (
            texts[start : start + BLOCK_ROWS]
            for start in range(0, len(texts), BLOCK_ROWS)
        )
        return np.concatenate([self._vote(batch, neighbours) for batch in batches])

    def _vote(self, texts: Sequence[str], neighbours: int) -> np.ndarray:
        similarities = self.space.embed(compute_term_weights(texts)) @ self.vectors.T
        kth = max(len(self.labels) - neighbours, 0)
        cutoff = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        rows, neighbour_ids = np.divmod(
            np.flatnonzero(similarities > cutoff[:, None]), len(self.labels)
        )
        weights = similarities[rows, neighbour_ids] ** SIMILARITY_EXPONENT
        total_weight = np.bincount(rows, weights, len(texts))
        weighted_sum = np.bincount(
            rows, weights * self.labels[neighbour_ids], len(texts)
        )
        return np.divide(
            weighted_sum,
            total_weight,
            out=np.full(len(texts), self.prior),
            where=total_weight > 0,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 8000,
    dimensions: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a k-NN model on the full texts of up to `max_labelled` sampled documents labelled 0 or 1.

    Labels that are null, or whose id is null or not in `docs`, are ignored. Conflicting labels for
    an id average to 0.5, and an id with several texts is deduplicated to one of them.
    """
    valid_labels = labels.select(
        col(id_col).alias("id"),
        (col(label_col).cast("double") > 0).cast("int").alias("label"),
    ).dropna()
    sample_df = broadcast(bounded_sample(valid_labels, max_labelled))
    texts_df = ensure_min_partitions(
        docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    )
    examples = (
        with_text_columns(
            texts_df.join(sample_df, "id"),
            "text",
            "terms binary",
            _encode_sparse_vectors,
        )
        .groupBy("id")
        .agg(F.max("terms").alias("terms"), avg("label").alias("label"))
        .toArrow()
        .sort_by("id")
    )
    targets = examples["label"].to_numpy()
    term_weights = _to_dense_vectors(examples["terms"].combine_chunks())
    space = LatentSpace.fit(term_weights, dimensions)
    batches = np.array_split(term_weights, len(term_weights) // BLOCK_ROWS + 1)
    vectors = np.concatenate([space.embed(batch) for batch in batches])
    return QualityModel(
        space, vectors, targets, float(targets.mean()) if len(targets) else 0.5
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    neighbours: int = 15,
    text_col: str = "text",
) -> DataFrame:
    """Add `score`: the mean label of the nearest neighbours, weighted by cosine similarity.

    All neighbours tied at rank k are included. Null and empty texts, and those with no neighbour of
    positive similarity, get the sample's mean label, or 0.5 if nothing was labelled. Texts are
    never truncated, the row count is preserved, and an existing `score` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> tuple:
        return (broadcast_model.value.scores(texts.to_pylist(), neighbours),)

    return with_text_columns(
        ensure_min_partitions(docs), text_col, "score double", score_batch
    )


def _encode_sparse_vectors(texts: pa.Array) -> tuple:
    weights = compute_term_weights(texts.to_pylist())
    rows, buckets = np.nonzero(weights)
    terms = np.rec.fromarrays([buckets, weights[rows, buckets]], dtype=_TERM_DTYPE)
    return (
        to_binary(terms, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))),
    )


def _to_dense_vectors(column: pa.Array) -> np.ndarray:
    weights = np.zeros((len(column), TERM_BUCKETS), np.float32)
    terms, offsets = from_binary(column, _TERM_DTYPE)
    weights[np.repeat(np.arange(len(column)), np.diff(offsets)), terms["bucket"]] = (
        terms["weight"]
    )
    return weights
