"""Batch encoding with a `tokenizers` (.json) or `sentencepiece` (.model) file.

Texts are split into words at token boundaries. Words are deduplicated per batch, and only those
missing from the worker's LRU cache go to the tokenizer, which saves most of its run time and bounds
its memory use on long texts. At load time, splitting strategies are validated against the library's
own output on probe texts. If none matches, the encoder falls back to encoding whole texts.
"""

import os
import re
from collections.abc import Callable, Iterator
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from patentloom.llm.arrays import (
    batch_by_size,
    from_binary,
    lengths_to_offsets,
    to_binary,
)
from patentloom.llm.vocabulary import VocabularyFile

BATCH_BYTES = 12 << 20
LIBRARY_CALL_BYTES = 1 << 14
# Together these limit each worker's word cache to a few tens of megabytes.
REMEMBERED_WORDS = 1 << 20
LONGEST_REMEMBERED_BYTES = 32

EncodeFn = Callable[[list[str]], list[list[int]]]
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_LATIN_LETTERS = "".join(
    filter(re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]").match, map(chr, range(256)))
)
_PROBE_TEXTS = (
    "One of the best, in the end. It's 3.14, or 1,000 (e.g. U.S.A.)... they'll go.\nNew line",
    " a  b   c \n d\n\ne\r\nf\tg \u00a0 h\u3000 i ! ? ... 's 'S.\n\n- x;\n}\n ",
    "ΟΔΟΣ ΟΔΟΣ. İ e\u0301 \u0301 東京 です。 😀 x ▁ y▁ <|endoftext|> <s> </s>, z ",
    f"{_LATIN_LETTERS} {_LATIN_LETTERS}, {' '.join(_LATIN_LETTERS)} camelCase",
    "",
    " ",
)


class TextEncoder:
    """Caching encoder that produces the same ids as whole-text encoding, adding no special tokens.

    Args:
        cut_before: whitespace and punctuation bytes before which a text may be split.
        prefix: string prepended to each non-empty text.
    """

    def __init__(
        self, encode: EncodeFn, cut_before: bytes = b"", prefix: str = ""
    ) -> None:
        self.cut_before = cut_before
        self._encode, self._prefix = encode, prefix
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its token id sequence."""
        words, bounds = self._cut(texts)
        sizes = [
            ids.value_lengths().to_numpy()[indices]
            for ids, indices in self._look_up(words)
        ]
        return np.diff(
            lengths_to_offsets(np.concatenate([np.empty(0, np.int32), *sizes]))[bounds]
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        words, bounds = self._cut(texts)
        parts = [ids.take(indices) for ids, indices in self._look_up(words)]
        combined = pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *parts])
        return combined.values.to_numpy(), combined.offsets.to_numpy()[bounds].astype(
            np.int64
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words and return the flat word array and each text's offset into it."""
        if self._prefix:
            texts = pc.replace_substring_regex(texts, "(?s)^.", self._prefix + r"\0")
        data, offsets = from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for byte in self.cut_before if len(data) > 1 else ():
            positions = np.flatnonzero(data == byte)
            preceding_bytes = (
                data[positions - 2].astype(np.uint16) << 8 | data[positions - 1]
            )
            is_boundary[positions] = _split_boundary_mask(byte).take(preceding_bytes)
        is_boundary[offsets] = True
        split_points = np.flatnonzero(is_boundary)
        return to_binary(data, split_points), np.searchsorted(split_points, offsets)

    def _look_up(self, words: pa.Array) -> Iterator[tuple[pa.ListArray, np.ndarray]]:
        """Yield, per batch, the distinct words' token ids and each word's dictionary index."""
        for part in batch_by_size(pc.binary_length(words).to_numpy(), BATCH_BYTES):
            dict_array = words[part].dictionary_encode()
            yield self._ids_of_distinct(
                dict_array.dictionary
            ), dict_array.indices.to_numpy()

    def _ids_of_distinct(self, words: pa.Array) -> pa.ListArray:
        cache_to_batch = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        take_indices = np.full(len(words), -1)
        take_indices[cache_to_batch[cache_to_batch >= 0]] = np.flatnonzero(
            cache_to_batch >= 0
        )
        cache_misses = np.flatnonzero(take_indices < 0)
        take_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        sizes = pc.binary_length(words).to_numpy()
        new_words = (
            words.take(cache_misses).cast(pa.string()).to_numpy(zero_copy_only=False)
        )
        encoded = [
            pa.array(self._encode(new_words[part].tolist()), _TOKEN_IDS_TYPE)
            for part in batch_by_size(sizes[cache_misses], LIBRARY_CALL_BYTES)
        ]
        ids = pa.concat_arrays([self._ids, *encoded]).take(take_indices)

        # Move this batch's words to the front so that the least recently used are evicted first.
        is_cacheable = pa.array(sizes <= LONGEST_REMEMBERED_BYTES)
        not_in_batch = pa.array(cache_to_batch < 0)
        self._words, self._ids = (
            pa.concat_arrays(
                [current.filter(is_cacheable), cached.filter(not_in_batch)]
            )[:REMEMBERED_WORDS]
            for current, cached in ((words, self._words), (ids, self._ids))
        )
        return ids


@lru_cache(maxsize=2)
def encoder_for(file: VocabularyFile) -> TextEncoder:
    """Return this worker's cached encoder for a tokenizer file."""
    return load_encoder(file.name, file.content.value)


def load_encoder(name: str, content: bytes) -> TextEncoder:
    """Return the fastest encoder that matches the tokenizer library's output on the probe texts."""
    encode_texts, candidates = (
        _load_sentencepiece_candidates
        if name.endswith(".model")
        else _load_tokenizers_candidates
    )(content)
    expected = encode_texts(list(_PROBE_TEXTS))
    for delimiters in (b" \n.,", b" "):
        for encode, prefix in candidates:
            encoder = TextEncoder(encode, delimiters, prefix)
            ids, offsets = encoder.ids(pa.array(_PROBE_TEXTS))
            if [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected:
                return encoder
    return TextEncoder(encode_texts)


def _load_tokenizers_candidates(
    content: bytes,
) -> tuple[EncodeFn, list[tuple[EncodeFn, str]]]:
    # Avoid oversubscribing CPUs: Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_latin_word = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch

    def encode_texts(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_words(
        words: list[str], normalize: Callable[[str], str]
    ) -> list[list[int]]:
        """Encode Latin-letter words directly with the BPE model; they need no pre-tokenization."""
        latin_words = list(filter(is_latin_word, words))
        tokenize = tokenizer.model.tokenize
        symbols = _to_byte_symbols(normalize("|".join(latin_words))).split("|")
        ids = {
            word: [token.id for token in tokenize(s)]
            for word, s in zip(latin_words, symbols)
        }
        remaining = [word for word in words if word not in ids]
        ids.update(zip(remaining, encode_texts(remaining), strict=True))
        return [ids[word] for word in words]

    for token in tokenizer.get_added_tokens_decoder().values():
        if (
            token.rstrip
            or is_latin_word(token.content)
            or re.search(r"[ \n.,]", token.content)
        ):
            return encode_texts, []
    normalizers = (str, lambda text: text.replace(" ", "").lower())
    fast_paths = [
        partial(encode_words, normalize=normalize) for normalize in normalizers
    ]
    return encode_texts, [(encode, "") for encode in (*fast_paths, encode_texts)]


def _load_sentencepiece_candidates(
    content: bytes,
) -> tuple[EncodeFn, list[tuple[EncodeFn, str]]]:
    processor = SentencePieceProcessor(model_proto=content)
    encode_texts = partial(processor.encode, num_threads=1)
    space_ids = [processor.piece_to_id("\u2581")]

    def encode_words(words: list[str]) -> list[list[int]]:
        """Encode words without their leading space, which SentencePiece's dummy prefix replaces."""
        return [ids or space_ids for ids in encode_texts([word[1:] for word in words])]

    return encode_texts, [(encode_texts, ""), (encode_words, " ")]


@cache
def _split_boundary_mask(byte: int) -> np.ndarray:
    """Build a lookup table of allowed splits before `byte`, indexed by the two preceding bytes.

    Whitespace is split off after any non-whitespace, and punctuation only after a Latin letter.
    """
    is_space = chr(byte).isspace()
    spaces = "▁" + "".join(filter(str.isspace, map(chr, range(0x3001))))
    table = np.full((256, 256), is_space)
    for suffix in (
        character.encode() for character in (spaces if is_space else _LATIN_LETTERS)
    ):
        table[suffix[-2] if len(suffix) > 1 else slice(None), suffix[-1]] = not is_space
    return table.ravel()


def _to_byte_symbols(text: str) -> str:
    return (
        _byte_alphabet()[np.frombuffer(text.encode(), np.uint8)]
        .tobytes()
        .decode("utf-16-le")
    )


@cache
def _byte_alphabet() -> np.ndarray:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, others to U+0100 up."""
    alphabet = np.arange(256, dtype="<u2")
    remapped = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    alphabet[remapped] = 256 + np.arange(len(remapped))
    return alphabet
