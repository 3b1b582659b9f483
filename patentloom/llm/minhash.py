"""MinHash signatures of word shingles, and Bayesian pruning of candidate pairs."""

from collections.abc import Sequence

import numpy as np
import xxhash

from patentloom.llm.arrays import batch_by_size, distinct, mix64, lengths_to_offsets
from patentloom.llm.words import RaggedArray, shingles_per_text, word_hashes

NUM_HASHES = 160
HASHES_PER_STEP = 32
# Maximum false-negative rate for a pair at the similarity threshold. Limits the LSH band width.
MAX_BAND_MISS_PROBABILITY = 1e-5
# Only the low byte of each hash is compared, so different hashes can collide.
_COLLISION_PROBABILITY = 1 / 256
_SHINGLES_IN_CACHE = 1 << 16
_MULTIPLIERS = (
    mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def shingle_texts(texts: Sequence[str], shingle_size: int) -> RaggedArray:
    """Return one or more shingle hashes per text. A text with no words is hashed as one shingle."""
    words = word_hashes(texts)
    shingles = shingles_per_text(words, shingle_size)
    for row in np.flatnonzero(words.lengths() == 0):
        shingles.row(row)[0] = xxhash.xxh3_64_intdigest(texts[row].encode())
    return shingles


def build_shingle_sets(texts: Sequence[str], shingle_size: int) -> RaggedArray:
    sets = [distinct(row) for row in shingle_texts(texts, shingle_size).rows()]
    return RaggedArray(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )


def signatures(shingles: RaggedArray) -> np.ndarray:
    """Compute each text's signature: a 16-bit digest of the minimum hash per hash function."""
    keys = (shingles.values >> 32).astype(np.uint32) | 1
    min_hashes = np.empty((NUM_HASHES, len(shingles.offsets) - 1), np.uint32)
    for batch in batch_by_size(shingles.lengths(), _SHINGLES_IN_CACHE):
        start = shingles.offsets[batch.start]
        stop = shingles.offsets[batch.stop]
        offsets = shingles.offsets[batch] - start
        hashes = np.empty(stop - start, np.uint32)
        for hash_index, multiplier in enumerate(_MULTIPLIERS):
            np.multiply(keys[start:stop], multiplier, out=hashes)
            min_hashes[hash_index, batch] = np.minimum.reduceat(hashes, offsets)
    return mix64(min_hashes.T.astype(np.uint64, order="C")).astype(np.uint16)


def rows_per_band(threshold: float) -> int:
    """Return the LSH band width: how many consecutive hashes must match for a candidate pair."""
    widths = range(2, NUM_HASHES + 1)
    valid_widths = [
        rows
        for rows in widths
        if (1 - threshold**rows) ** (NUM_HASHES // rows) <= MAX_BAND_MISS_PROBABILITY
    ]
    return max(valid_widths, default=1)


class BayesianPruner:
    """BayesLSH-Lite (Satuluri and Parthasarathy, 2012) with a uniform prior on the similarity.

    Hashes are compared in steps. After each step, a pair is pruned if the posterior probability
    that its similarity is at least `threshold` is below `tolerance`. That probability increases
    with the number of matches, so the test reduces to a minimum match count per step.
    """

    def __init__(self, threshold: float, tolerance: float) -> None:
        similarities = (np.arange(2000) + 0.5) / 2000
        match_prob = similarities + (1 - similarities) * _COLLISION_PROBABILITY
        meets_threshold = similarities >= min(threshold, similarities[-1])
        self.least_matches = []
        for num_compared in range(HASHES_PER_STEP, NUM_HASHES + 1, HASHES_PER_STEP):
            matches = np.arange(num_compared + 1)[:, None]
            likelihood = np.exp(
                matches * np.log(match_prob)
                + (num_compared - matches) * np.log1p(-match_prob)
            )
            posterior = likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(
                axis=1
            )
            self.least_matches.append(int(np.count_nonzero(posterior < tolerance)))

    def survivors(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that pass pruning. `sketches` has `NUM_HASHES` bytes per row."""
        step_hashes = sketches.reshape(-1, HASHES_PER_STEP)
        matches = np.zeros(len(left), np.uint8)
        for step, min_matches in enumerate(self.least_matches):
            left_indices, right_indices = (
                rows * len(self.least_matches) + step for rows in (left, right)
            )
            is_match = step_hashes.take(left_indices, axis=0) == step_hashes.take(
                right_indices, axis=0
            )
            matches += sum(np.bitwise_count(is_match.view(np.uint64)).T)
            keep_indices = np.flatnonzero(matches >= min_matches)
            left, right, matches = (
                left[keep_indices],
                right[keep_indices],
                matches[keep_indices],
            )
        return left, right
