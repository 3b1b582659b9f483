"""SimHash fingerprints of sliding windows (Charikar, 2002), and a Hamming-distance search index."""

from collections.abc import Collection
from functools import cache

import numpy as np

MAX_WEIGHT = 4
BLOCKS, BLOCK_VALUES = 4, 1 << 16
_WORDS_IN_CACHE = 1536


def window_fingerprints(
    word_hashes: np.ndarray, weights: np.ndarray, window_sizes: Collection[int]
) -> dict[int, np.ndarray]:
    """Fingerprint every sliding window of each size, at a cost independent of the window size.

    Each word casts a weighted vote on each of the 64 bits. Votes are offset to be unsigned and
    packed into the lanes of 64-bit integers. The prefix sums may overflow their lanes, but the
    difference of two is correct as long as the window's own sum fits in a lane.
    """
    max_size = max(window_sizes, default=1)
    lane = np.uint16 if 2 * MAX_WEIGHT * max_size < 1 << 16 else np.uint32
    vote_table = _build_vote_table(lane)
    fingerprints = {
        size: np.empty(max(len(word_hashes) - size + 1, 0), np.uint64)
        for size in window_sizes
    }
    stride = max(_WORDS_IN_CACHE, max_size)
    for start in range(0, len(word_hashes), stride):
        chunk = slice(start, start + stride + max_size - 1)
        keys = np.repeat(weights[chunk].astype(np.intp) << 8, 8) + word_hashes[
            chunk
        ].view(np.uint8)
        votes = vote_table.take(keys, axis=0).reshape(-1, 64).view(np.uint64)
        prefix_sums = np.empty((len(votes) + 1, votes.shape[1]), np.uint64)
        prefix_sums[0] = 0
        np.cumsum(votes, axis=0, out=prefix_sums[1:])
        for size, output in fingerprints.items():
            bits = (prefix_sums[size:] - prefix_sums[:-size])[:stride].view(
                lane
            ).ravel() > MAX_WEIGHT * size
            output[start : start + stride] = np.packbits(bits).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012): finds every fingerprint within a Hamming radius.

    Two fingerprints within `radius` bits differ by at most `radius // 4` bits in one of their four
    16-bit blocks. Each block is indexed under every value within that distance, so a search needs
    only four lookups. Entries with the same key form a linked list terminated by -1.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // BLOCKS
        )
        self._fingerprints = fingerprints
        self._radius = radius
        self._entries_each = len(flip_masks)
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks.astype(np.uint16)).ravel()
            order = np.argsort(keys, kind="stable")
            is_last = np.diff(keys[order].astype(int), append=-1) != 0
            dtype = np.min_scalar_type(-len(keys))
            heads = np.full(BLOCK_VALUES, -1, dtype)
            next_entry = np.full(len(keys), -1, dtype)
            heads[keys[order[is_last]]] = order[is_last]
            next_entry[order[1:]] = np.where(is_last[:-1], -1, order[:-1])
            self._tables.append((heads, next_entry))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and fingerprint indices of pairs within the radius. Pairs may repeat."""
        matched_queries = [np.empty(0, np.intp)]
        matched_candidates = [np.empty(0, np.intp)]
        for block, (heads, next_entry) in zip(
            _split_into_blocks(queries), self._tables, strict=True
        ):
            entries = heads.take(block.astype(np.intp))
            query_indices = active = (entries >= 0).nonzero()[0]
            while len(query_indices):
                entries = entries.take(active).astype(np.intp)
                candidates = entries // self._entries_each
                diff_bits = queries.take(query_indices) ^ self._fingerprints.take(
                    candidates
                )
                within_radius = (np.bitwise_count(diff_bits) <= self._radius).nonzero()[
                    0
                ]
                matched_queries.append(query_indices[within_radius])
                matched_candidates.append(candidates[within_radius])
                entries = next_entry.take(entries)
                active = (entries >= 0).nonzero()[0]
                query_indices = query_indices.take(active)
        return np.concatenate(matched_queries), np.concatenate(matched_candidates)


@cache
def _build_vote_table(lane: type) -> np.ndarray:
    signs = 2 * np.unpackbits(np.arange(256, dtype=np.uint8)).astype(int) - 1
    return (
        (MAX_WEIGHT + np.outer(np.arange(MAX_WEIGHT + 1), signs))
        .astype(lane)
        .reshape(-1, 8)
    )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
