"""Latent semantic analysis (LSA) embeddings: hashed TF-IDF features reduced by truncated SVD.

Half of the hash buckets hold lexical features: words and runs of symbols. The other half hold
token-shape bigrams: capitalisation, length, punctuation and consecutive repeats. The shape features
distinguish prose from lists, all-caps text and spam in any language.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from patentloom.llm import words
from patentloom.llm.arrays import GOLDEN_GAMMA, mix64

TERM_BUCKETS = 2048
_HALF = TERM_BUCKETS // 2
_POWER_ITERATIONS, _SPARE_DIRECTIONS = 2, 16


@dataclass(frozen=True)
class LatentSpace:
    """An LSA projection. `basis` applies IDF and maps term weights to latent components."""

    basis: np.ndarray

    @classmethod
    def fit(cls, term_weights: np.ndarray, dimensions: int) -> "LatentSpace":
        """Find the leading right singular vectors by subspace iteration (Halko et al., 2011)."""
        doc_freqs = np.count_nonzero(term_weights, axis=0)
        idf = (1 + np.log((1 + len(term_weights)) / (1 + doc_freqs))).astype(np.float32)
        tfidf = _normalise_rows(term_weights * idf)
        shape = (TERM_BUCKETS, dimensions + _SPARE_DIRECTIONS)
        subspace = np.random.default_rng(0).standard_normal(shape, np.float32)
        for _ in range(_POWER_ITERATIONS + 1):
            subspace, _ = np.linalg.qr(tfidf.T @ (tfidf @ subspace))
        _, singular_values, components = np.linalg.svd(
            tfidf @ subspace, full_matrices=False
        )
        components = components[singular_values > 1e-4][:dimensions]
        return cls((idf[:, None] * (subspace @ components.T)).astype(np.float64))

    def embed(self, term_weights: np.ndarray) -> np.ndarray:
        """Return L2-normalised embeddings. A text with no terms maps to the zero vector."""
        return _normalise_rows(term_weights @ self.basis)


def compute_term_weights(texts: Sequence[str]) -> np.ndarray:
    """Return a document-term matrix holding the square roots of the term counts."""
    counts = np.zeros((len(texts), TERM_BUCKETS), np.float32)
    for chunk in words.iter_chunks(texts):
        starts, buckets = _hash_terms(chunk)
        start_row = chunk.rows[0]
        stop_row = chunk.rows[-1] + 1
        rows = np.repeat(
            chunk.rows - start_row, np.diff(np.searchsorted(starts, chunk.offsets))
        )
        flat_indices = (rows * TERM_BUCKETS + buckets).ravel()
        chunk_counts = np.bincount(
            flat_indices, minlength=(stop_row - start_row) * TERM_BUCKETS
        )
        counts[start_row:stop_row] += chunk_counts.reshape(-1, TERM_BUCKETS)
    return np.sqrt(counts)


def _hash_terms(chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start offset and its lexical and shape-bigram hash buckets."""
    kinds = chunk.kinds()
    char_classes = np.minimum(kinds, words.DIGIT)
    boundaries = 1 + np.flatnonzero(char_classes[1:] != char_classes[:-1])
    is_token = char_classes[boundaries[:-1]] != words.SPACE
    starts = boundaries[:-1][is_token]
    stops = boundaries[1:][is_token]
    token_hashes = chunk.hashes(kinds != words.SPACE, starts)

    length_bins = np.minimum((stops - starts + 1) // 4, 4)
    symbols = np.where(kinds[starts] == words.SYMBOL, chunk.codes[stops - 1], 0)
    shapes = (
        symbols * 512 + length_bins * 64 + kinds[starts] * 8 + kinds[stops - 1]
    ).astype("u8")
    continues_line = chunk.codes[starts - 1] != ord("\n")
    bigrams = shapes * GOLDEN_GAMMA + np.roll(shapes, 1) * continues_line
    bigrams[continues_line & (token_hashes == np.roll(token_hashes, 1))] = 0
    buckets = np.stack([token_hashes % _HALF, _HALF + mix64(bigrams) % _HALF])
    return starts, buckets.astype(np.int64)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-12)[:, None]
    return matrix
