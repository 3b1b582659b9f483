"""SimHash index for matching a bounded block of benchmark items against documents."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from patentloom.llm.simhash import MAX_WEIGHT, HammingIndex, window_fingerprints
from patentloom.llm.words import RaggedArray, shingles, word_hashes

WINDOWS_PER_ITEM = 3
_WORDS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Attributes:
        threshold: minimum similarity, measured as weighted containment: the fraction of the item's
            total shingle weight that occurs in one span of the document.
        radius: maximum Hamming distance between 64-bit fingerprints for a window to be verified.
            Verbatim copies are always candidates; a larger radius improves recall on edited copies.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 11


class WordWeights:
    """Weight lookup for words common to many items. Other words default to `MAX_WEIGHT`."""

    def __init__(self, common_weights: dict[int, int]) -> None:
        entries = sorted({**common_weights, (1 << 64) - 1: MAX_WEIGHT}.items())
        self._words = np.array([word for word, _ in entries], np.uint64)
        self._weights = np.array([weight for _, weight in entries], np.uint8)

    def of(self, words: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._words, words)
        return np.where(
            self._words[indices] == words, self._weights[indices], MAX_WEIGHT
        )


def window_size(word_count: int) -> int:
    """Round an item's length down by less than 20% to limit the number of distinct window sizes."""
    dropped_bits = max(word_count.bit_length() - 3, 0)
    return word_count >> dropped_bits << dropped_bits


class ItemIndex:
    """Index of each item's start, middle and end window fingerprints, grouped by window size."""

    def __init__(
        self, items: Sequence[str], weights: WordWeights, config: MatchConfig
    ) -> None:
        self._items = word_hashes(items)
        self._weights = weights
        self._matching = config
        windows = defaultdict(list)
        for item_idx, words in enumerate(self._items.rows()):
            if size := window_size(len(words)):
                fingerprints = window_fingerprints(words, weights.of(words), [size])[
                    size
                ]
                offsets = set(
                    np.linspace(0, len(fingerprints) - 1, WINDOWS_PER_ITEM, dtype=int)
                )
                windows[size] += [
                    (fingerprints[offset], item_idx, offset) for offset in offsets
                ]
        self._by_size = {}
        for size, entries in windows.items():
            fingerprints, item_indices, offsets = map(
                np.array, zip(*entries, strict=True)
            )
            self._by_size[size] = (
                HammingIndex(fingerprints, config.radius),
                item_indices,
                offsets,
            )

    def matches(self, texts: Sequence[str]) -> list[dict[int, float]]:
        """Return a mapping from matched item index to similarity for each text."""
        words = word_hashes(texts)
        scores: list[dict[int, float]] = [{} for _ in texts]
        for text_idx, item_idx, start in self._candidates(words):
            if (best_score := scores[text_idx].get(item_idx, 0.0)) < 1:
                similarity = self._similarity(
                    self._items.row(item_idx), words.row(text_idx), start
                )
                if similarity >= max(best_score, self._matching.threshold):
                    scores[text_idx][item_idx] = similarity
        return scores

    def _candidates(self, words: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Yield candidates as (text index, item index, word offset where the item would start)."""
        max_window_size = max(self._by_size, default=1)
        stride = max(_WORDS_PER_BATCH, max_window_size)
        for batch_start in range(0, len(words.values), stride):
            batch = words.values[
                batch_start : batch_start + stride + max_window_size - 1
            ]
            fingerprints = window_fingerprints(
                batch, self._weights.of(batch), self._by_size
            )
            for size, (index, item_indices, offsets) in self._by_size.items():
                starts, entries = index.search(fingerprints[size][:stride])
                if len(starts := starts + batch_start):
                    text_indices = np.searchsorted(words.offsets, starts, "right") - 1
                    item_starts = (
                        starts - words.offsets[text_indices] - offsets[entries]
                    )
                    candidates = np.column_stack(
                        [text_indices, item_indices[entries], item_starts]
                    )
                    in_bounds = starts + size <= words.offsets[text_indices + 1]
                    yield from set(map(tuple, candidates[in_bounds].tolist()))

    def _similarity(self, item: np.ndarray, text: np.ndarray, start: int) -> float:
        """Compute the weighted containment of the item's shingles in the span around `start`.

        A shingle's weight is the sum of its word weights. The span is padded to allow insertions.
        """
        size = min(self._matching.shingle_words, len(item))
        padding = len(item) // 4
        span = text[max(start - padding, 0) : start + len(item) + padding]
        span_shingles = set(shingles(span, size).tolist())
        weights = np.convolve(self._weights.of(item), np.ones(size), "valid")
        is_present = [
            shingle in span_shingles for shingle in shingles(item, size).tolist()
        ]
        return float(weights[is_present].sum() / weights.sum())
