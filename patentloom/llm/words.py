"""Convert texts to arrays of code points, word hashes and shingle hashes.

A word is a run of letters, marks and digits in the case-folded text. In Chinese and Japanese, which
are written without spaces, each character is a word.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import regex

from patentloom.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

SPACE, SYMBOL, DIGIT, LETTER, CAPITAL, IDEOGRAPH = range(6)
_CHAR_CLASS_PATTERNS = {
    SPACE: r"\s+",
    DIGIT: r"\p{N}+",
    LETTER: r"[\p{L}\p{M}]+",
    CAPITAL: r"\p{Lu}+",
    IDEOGRAPH: r"[\p{Han}\p{Hiragana}\p{Katakana}]+",
}
# Sized so that a chunk's arrays fit in the CPU cache.
CHUNK_CHARS = 1 << 15
_WHITE_SPACE = re.compile(r"\s")


class Chunk(NamedTuple):
    """Text segments as code points, with a newline before each segment and after the last.

    Segment `i` spans `codes[offsets[i]:offsets[i + 1]]` and belongs to the text at index `rows[i]`.
    """

    codes: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray

    def kinds(self) -> np.ndarray:
        return _char_class_table().take(self.codes)

    def hashes(self, mask: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the characters `mask` selects from each start to the next."""
        powers, inverses = _rolling_hash_powers(
            (len(self.codes) // CHUNK_CHARS // 4 + 1) * 4 * CHUNK_CHARS
        )
        weighted = (self.codes * mask) * powers[: len(self.codes)]
        return mix64(np.add.reduceat(weighted, starts) * inverses[starts])


class RaggedArray(NamedTuple):
    """Hashes for a batch of texts, where text `i` maps to `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return map(self.row, range(len(self.offsets) - 1))

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def iter_chunks(texts: Iterable[str]) -> Iterator[Chunk]:
    """Pack texts into chunks, splitting long ones at whitespace independently of adjacent texts."""
    segments, row_indices, size = [], [], 0
    for row_index, text in enumerate(texts):
        start = 0
        while start < len(text):
            boundary = _WHITE_SPACE.search(text, start + CHUNK_CHARS)
            stop = boundary.start() if boundary else len(text)
            segments.append(text[start:stop])
            row_indices.append(row_index)
            size, start = size + stop - start + 1, stop
            if size >= CHUNK_CHARS:
                yield _build_chunk(segments, row_indices)
                segments, row_indices, size = [], [], 0
    if segments:
        yield _build_chunk(segments, row_indices)


def word_hashes(texts: Sequence[str]) -> RaggedArray:
    """Return the word hashes of each text, in order."""
    hashes = [np.empty(0, np.uint64)]
    counts = np.zeros(len(texts), np.int64)
    for chunk in iter_chunks(text.casefold() for text in texts):
        char_classes = chunk.kinds()
        in_word = char_classes >= DIGIT
        is_ideograph = char_classes == IDEOGRAPH
        starts = 1 + np.flatnonzero(
            in_word[1:] & (~in_word[:-1] | is_ideograph[:-1] | is_ideograph[1:])
        )
        hashes.append(chunk.hashes(in_word, starts))
        np.add.at(counts, chunk.rows, np.diff(np.searchsorted(starts, chunk.offsets)))
    return RaggedArray(np.concatenate(hashes), lengths_to_offsets(counts))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of `size` consecutive words."""
    count = max(len(words) - size + 1, 0)
    hashes = words[:count]
    for offset in range(1, size):
        hashes = hashes * GOLDEN_GAMMA + words[offset : offset + count]
    return mix64(hashes)


def shingles_per_text(words: RaggedArray, size: int) -> RaggedArray:
    """Return each text's shingle hashes. Texts under `size` words are padded to one shingle."""
    lengths = words.lengths()
    pad_lengths = np.maximum(size - lengths, 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    counts = lengths + pad_lengths - size + 1
    valid_starts = concat_ranges(lengths_to_offsets(lengths + pad_lengths)[:-1], counts)
    return RaggedArray(shingles(padded, size)[valid_starts], lengths_to_offsets(counts))


def _build_chunk(segments: list[str], row_indices: list[int]) -> Chunk:
    codes = np.frombuffer("\n".join(["", *segments, ""]).encode("utf-32-le"), "<u4")
    return Chunk(
        codes,
        lengths_to_offsets([len(segment) + 1 for segment in segments]),
        np.array(row_indices),
    )


@cache
def _char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    table = np.full(len(all_chars), SYMBOL, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = char_class
    return table


@lru_cache(maxsize=1)
def _rolling_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the odd hash base modulo 2^64, and their modular inverses."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    return np.cumprod(np.full(count, GOLDEN_GAMMA)), np.cumprod(np.full(count, inverse))
