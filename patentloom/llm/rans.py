"""A static range asymmetric numeral system (rANS) codec (Duda, 2013), interleaved (Giesen, 2014).

Symbol `i` of a block belongs to lane `i % num_lanes`. Each lane has a 64-bit state, all lanes
advance together, and they share one stream of 32-bit words. The block layout is little-endian:

    header       magic, CRC-32 of the frequency table, number of symbols, number of lanes
    checkpoints  one for every `CHECKPOINT_STEPS` steps: the offset in the word stream, the CRC-32
                 of the symbols up to the next checkpoint, and the state of each lane
    words

Given the frequency table, each block and each checkpointed segment can be decoded independently.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

MAGIC = b"rAN1"
MAX_LANES = 2048
CHECKPOINT_STEPS = 256
_HEADER = struct.Struct("<4sIQQ")
_STATE_LOWER_BOUND = np.uint64(1 << 31)


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Symbol frequencies that sum to a power of two."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = np.asarray(frequencies, "<u8")
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.bits = int(self.frequencies.sum()).bit_length() - 1
        self.checksum = zlib.crc32(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalise counts, keeping observed symbols nonzero. At least one count must be positive."""
        num_nonzero = int(np.count_nonzero(counts))
        total = 1 << max(16, num_nonzero.bit_length() + 5)
        frequencies = (counts / counts.sum() * (total - num_nonzero)).astype(
            np.int64
        ) + (counts > 0)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))


def encode(symbols: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode symbols as one block, processing them in reverse so that they decode in order."""
    symbols = np.ascontiguousarray(symbols, "<u4")
    num_lanes = int(np.clip(-(-len(symbols) // CHECKPOINT_STEPS), 1, MAX_LANES))
    segment_size = num_lanes * CHECKPOINT_STEPS
    checkpoints = np.zeros(
        -(-len(symbols) // segment_size), _checkpoint_dtype(num_lanes)
    )
    states = np.full(num_lanes, _STATE_LOWER_BOUND)
    emitted_words = []
    num_words = 0
    for start in reversed(range(0, len(symbols), num_lanes)):
        step_symbols = symbols[start : start + num_lanes].astype(np.intp)
        state = states[: len(step_symbols)]
        frequency = table.frequencies.take(step_symbols)
        if not frequency.all():
            raise ValueError("the frequency table lacks a symbol of the block")
        renorm_lanes = np.flatnonzero(state >= frequency << (63 - table.bits))
        renorm_states = state.take(renorm_lanes)
        emitted_words.append(renorm_states.astype("<u4"))
        num_words += len(renorm_lanes)
        state[renorm_lanes] = renorm_states >> 32
        state += state // frequency * (
            (1 << table.bits) - frequency
        ) + table.starts.take(step_symbols)
        if start % segment_size == 0:
            checkpoints[start // segment_size] = (
                num_words,
                zlib.crc32(symbols[start : start + segment_size]),
                states,
            )
    checkpoints["word"] = num_words - checkpoints["word"]
    header = _HEADER.pack(MAGIC, table.checksum, len(symbols), num_lanes)
    return b"".join([header, checkpoints.tobytes(), *reversed(emitted_words)])


def decode(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the symbols from `start` to `stop`, decoding only the segments that contain them."""
    try:
        magic, table_checksum, num_symbols, num_lanes = _HEADER.unpack_from(block)
        segment_size = num_lanes * CHECKPOINT_STEPS
        checkpoints = np.frombuffer(
            block,
            _checkpoint_dtype(num_lanes),
            -(-num_symbols // segment_size),
            _HEADER.size,
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER.size + checkpoints.nbytes)
    except (struct.error, ValueError, ArithmeticError) as error:
        raise CorruptBlockError(
            "the block is cut off or its header is damaged"
        ) from error
    if (magic, table_checksum) != (MAGIC, table.checksum):
        raise CorruptBlockError("the block was not written with this frequency table")

    stop = num_symbols if stop is None else min(stop, num_symbols)
    first_segment = start // segment_size
    segments = [
        _decode_segment(
            checkpoints[i],
            words,
            min(segment_size, num_symbols - i * segment_size),
            table,
        )
        for i in range(first_segment, -(-stop // segment_size))
    ]
    return np.concatenate([np.empty(0, "<u4"), *segments])[
        start % segment_size : stop - first_segment * segment_size
    ]


def _decode_segment(
    checkpoint: np.void, words: np.ndarray, num_symbols: int, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"].copy()
    offset = int(checkpoint["word"])
    symbols = np.empty(num_symbols, "<u4")
    for start in range(0, num_symbols, len(states)):
        state = states[: num_symbols - start]
        slots = state & ((1 << table.bits) - 1)
        step_symbols = table.symbol_of_slot.take(slots.view(np.int64)).astype(np.intp)
        symbols[start : start + len(step_symbols)] = step_symbols
        state >>= table.bits
        state *= table.frequencies.take(step_symbols)
        state += slots - table.starts.take(step_symbols)
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        if offset + len(renorm_lanes) > len(words):
            raise CorruptBlockError("the block ends too early")
        state[renorm_lanes] = (
            state.take(renorm_lanes) << 32 | words[offset : offset + len(renorm_lanes)]
        )
        offset += len(renorm_lanes)
    if zlib.crc32(symbols) != checkpoint["checksum"]:
        raise CorruptBlockError("a segment does not match its checksum")
    return symbols


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )
