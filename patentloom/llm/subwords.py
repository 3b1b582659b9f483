"""Language classifier over hashed subwords, based on Joulin et al., "Bag of Tricks" (2017).

Each text is represented by the mean embedding of its subwords: character n-grams of length 1 to 4
within a word, including its boundary markers. A linear softmax layer predicts the language.
Consecutive repeats of a phrase are masked so that they cannot dominate the prediction.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from patentloom.llm import words

BUCKET_BITS = 18
DIMENSIONS = 16
MAX_SUBWORD_LENGTH = 4
LEARNING_RATE = 4.0
MIN_STEPS, MIN_EPOCHS, MAX_EPOCHS = 20_000, 2, 30
# Subword count above which text length no longer increases prediction confidence.
SATURATION_COUNT = 1000
# A text is out of distribution if less than this fraction of its subwords was seen in training.
MIN_SUBWORD_COVERAGE = 0.25
# A word is a repeat if the LOOP_WORDS-gram it ends also ended at most LONGEST_LOOP words earlier.
LOOP_WORDS, LONGEST_LOOP = 3, 12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier. Logits are multiplied by `scale * subword_count ** growth`."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    scale: float = 1.0
    growth: float = 0.0
    threshold: float = 0.5

    def predict(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the language index, calibrated probability and rejection flag for each text."""
        logits, counts, coverage = self._evidence(texts)
        probs = _softmax(logits * _inverse_temperature(counts, self.scale, self.growth))
        scores = probs.max(axis=1)
        rejected = (scores <= self.threshold) | (coverage < MIN_SUBWORD_COVERAGE)
        return probs.argmax(axis=1), scores, rejected

    def calibrated(
        self, texts: Sequence[str], labels: np.ndarray, precision: float
    ) -> "LanguageModel":
        """Return a model with its temperature and rejection threshold fitted on held-out texts.

        Selects the lowest threshold, starting at 0.5, at which accepted predictions reach the
        target `precision`. Thresholding cannot remove label noise, so the target is relative to
        the accuracy of the more confident half of the predictions.
        """
        logits, counts, _ = self._evidence(texts)
        logits, labels, counts = (
            logits[counts > 0],
            labels[counts > 0],
            counts[counts > 0],
        )
        if not len(labels):
            return self

        def log_loss(params: tuple[float, float]) -> float:
            probs = _softmax(logits * _inverse_temperature(counts, *params))
            return -np.log(probs[np.arange(len(labels)), labels] + 1e-3).mean()

        scale, growth = min(
            product(2.0 ** np.arange(-6, 2, 0.5), (0, 0.25, 0.5, 0.75)), key=log_loss
        )
        probs = _softmax(logits * _inverse_temperature(counts, scale, growth))
        scores = probs.max(axis=1)
        is_correct = probs.argmax(axis=1) == labels
        attainable_precision = is_correct[scores >= np.median(scores)].mean()
        for threshold in np.arange(50, 100) / 100:
            accepted = is_correct[scores > threshold]
            if accepted.sum() >= precision * attainable_precision * len(accepted):
                break
        return replace(self, scale=scale, growth=growth, threshold=threshold)

    def _evidence(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return raw logits, subword counts and the fraction of subwords seen in training."""
        sums = np.zeros((len(texts), DIMENSIONS))
        counts = np.zeros(len(texts))
        seen_counts = np.zeros(len(texts))
        for row, buckets in subword_buckets(texts):
            sums[row] += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            counts[row] += len(buckets)
            seen_counts[row] += np.count_nonzero(self.seen.take(buckets))
        divisor = np.maximum(counts, 1)
        return (sums / divisor[:, None]) @ self.weights, counts, seen_counts / divisor


def fit(
    texts: Sequence[str], labels: np.ndarray, languages: Sequence[str]
) -> LanguageModel:
    """Train the classifier on cross-entropy loss using SGD with linear learning rate decay."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(size=(DIMENSIONS, len(languages))).astype(np.float32)
    seen = np.zeros(1 << BUCKET_BITS, bool)
    examples = []
    for row, buckets in subword_buckets(texts):
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        examples.append(
            (unique_buckets, (counts / counts.sum()).astype(np.float32), labels[row])
        )
        seen[unique_buckets] = True

    epochs = int(np.clip(MIN_STEPS // max(len(examples), 1), MIN_EPOCHS, MAX_EPOCHS))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, example_idx in enumerate(order):
        unique_buckets, frequencies, label = examples[example_idx]
        vectors = embeddings.take(unique_buckets, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ weights)
        error[label] -= 1
        error *= LEARNING_RATE * (1 - step / len(order))
        embeddings[unique_buckets] = vectors - np.outer(frequencies, weights @ error)
        # The softmax weights are updated on every example, so use a much smaller step size.
        weights -= np.outer(mean, error / 100)
    return LanguageModel(tuple(languages), embeddings, weights, seen)


def subword_buckets(texts: Sequence[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (text index, subword hash buckets) pairs. Long texts are yielded in multiple parts."""
    for chunk in words.iter_chunks(text.casefold() for text in texts):
        is_letter = _non_repeating_letter_mask(chunk)
        # Collapse the characters between two words into a single zero separator.
        positions = np.flatnonzero(is_letter[:-1] | is_letter[1:])
        letters = np.pad((chunk.codes * is_letter)[positions], (0, MAX_SUBWORD_LENGTH))
        shifted = [
            letters[start : start + len(positions)]
            for start in range(MAX_SUBWORD_LENGTH)
        ]

        buckets = np.empty((len(positions), MAX_SUBWORD_LENGTH), np.intp)
        is_subword = np.empty(buckets.shape, bool)
        hashes = np.ones(len(positions), np.uint32)
        within_word = np.ones(len(positions), bool)
        for shift, last_chars in enumerate(shifted):
            hashes = ((hashes ^ (hashes >> 15)) + last_chars) * _HASH_MULTIPLIER
            buckets[:, shift] = hashes >> (32 - BUCKET_BITS)
            is_subword[:, shift] = within_word if shift else last_chars != 0
            if shift:
                within_word &= last_chars != 0

        bounds = np.searchsorted(positions, chunk.offsets)
        for row, start, stop in zip(chunk.rows, bounds[:-1], bounds[1:], strict=True):
            if start < stop:
                yield row, buckets[start:stop].ravel().compress(
                    is_subword[start:stop].ravel()
                )


def _non_repeating_letter_mask(chunk: words.Chunk) -> np.ndarray:
    is_letter = chunk.kinds() >= words.LETTER
    starts = 1 + np.flatnonzero(is_letter[1:] & ~is_letter[:-1])
    # Salt each hash with its part index so that repeats never match across texts.
    part_ids = np.searchsorted(chunk.offsets, starts).astype(np.uint64)
    shingles = words.shingles(chunk.hashes(is_letter, starts) + part_ids, LOOP_WORDS)
    is_repeat = np.zeros(len(starts), bool)
    for lag in range(1, LONGEST_LOOP + 1):
        is_repeat[LOOP_WORDS - 1 + lag :] |= shingles[lag:] == shingles[:-lag]
    if is_repeat.any():
        is_letter[starts[0] :] &= ~np.repeat(
            is_repeat, np.diff(starts, append=len(is_letter))
        )
    return is_letter


def _inverse_temperature(counts: np.ndarray, scale: float, growth: float) -> np.ndarray:
    return (scale * np.minimum(counts, SATURATION_COUNT) ** growth)[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
