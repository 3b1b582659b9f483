"""Byte-level BPE encoding and decoding with `tiktoken` and a local rank file."""

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce
from pyspark.sql.types import StructType

from patentloom.llm.arrays import lengths_to_offsets
from patentloom.llm.vocabulary import VocabularyFile, broadcast_vocabulary
from patentloom.llm.workers import (
    slice_by_bytes,
    quoted_col,
    ensure_min_partitions,
    text_or_empty,
)

# The pre-tokenization pattern used by GPT-2 vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PART_CHARS = 1 << 16
# Safe chunk boundary: no match or lookahead of the pattern crosses the start of a whitespace run.
_START_OF_SPACE = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
_SPACE_BEFORE = regex.compile(r"(?r)\p{White_Space}*")
_SPACE_MATCH = regex.compile(r"\p{White_Space}+(?!\P{White_Space})")


class ByteBpe:
    """A BPE tokenizer built from a rank file with one Base64 token and its id per line."""

    def __init__(self, rank_file: bytes, chunk_chars: int = PART_CHARS) -> None:
        lines = map(bytes.split, filter(None, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._part_chars = chunk_chars

    def encode(self, text: str) -> np.ndarray:
        encoded_chunks = [
            encoding.encode_to_numpy(chunk, disallowed_special=())
            for encoding, chunk in self._parts(text)
        ]
        return np.concatenate(encoded_chunks).view(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        starts = range(0, len(ids), self._part_chars)
        chunks = (ids[start : start + self._part_chars].tolist() for start in starts)
        return b"".join(map(self._splitting.decode_bytes, chunks))

    def _parts(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        """Split a long text into chunks at match boundaries of the split pattern.

        A whitespace run at a chunk boundary is already a single match and is encoded without
        splitting, because tiktoken's regex engine overflows its stack on very long runs.
        """
        start = 0
        while (target := start + self._part_chars) < len(text):
            if run := _SPACE_MATCH.match(text, target):
                run_start = _SPACE_BEFORE.match(text, start, target).start()
                yield self._splitting, text[start:run_start]
                yield self._unsplit, text[run_start : run.end()]
                start = run.end()
            elif boundary := _START_OF_SPACE.search(text, target):
                yield self._splitting, text[start : boundary.start()]
                start = boundary.start()
            else:
                break
        yield self._splitting, text[start:]

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    *,
    also_decode: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Replace the text column with `token_ids`, matching `tiktoken` output for the full text.

    Special token strings are treated as ordinary text. Null and empty texts produce no ids, and
    long texts are never truncated. Returns one row per input row. Other columns are preserved
    unless their name conflicts with an output column.

    Args:
        also_decode: also decode the ids into a binary `decoded` column in the same pass.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, ranks_path)
    new_fields = StructType.fromDDL(
        "token_ids array<int>" + ", decoded binary" * also_decode
    )
    other_cols = docs.drop(text_col, *new_fields.names).columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load_tokenizer(vocabulary)
        for chunk in (
            batch[span] for batch in batches for span in slice_by_bytes(batch.column(0))
        ):
            ids = [tokenizer.encode(text) for text in chunk.column(0).to_pylist()]
            id_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, ids))), np.concatenate(ids)
            )
            result = chunk.remove_column(0).append_column("token_ids", id_lists)
            if also_decode:
                result = result.append_column(
                    "decoded", pa.array(map(tokenizer.decode, ids))
                )
            yield result

    # `mapInArrow` does not support all column names, so temporarily alias the passthrough columns.
    aliased_cols = [
        quoted_col(name).alias(f"other_{i}") for i, name in enumerate(other_cols)
    ]
    input_df = ensure_min_partitions(
        docs.select(text_or_empty(text_col).alias("text"), *aliased_cols)
    )
    schema = StructType([*input_df.drop("text").schema, *new_fields])
    return input_df.mapInArrow(encode, schema).toDF(*other_cols, *new_fields.names)


def decode_ids(df: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Decode token ids into a `decoded` column, replacing it if it exists.

    The output is binary because an id sequence may end mid-character. Null or empty lists decode
    to empty bytes, and null ids are skipped. An id missing from the rank file fails the job.
    """
    vocabulary = broadcast_vocabulary(df.sparkSession, ranks_path)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        tokenizer = _load_tokenizer(vocabulary)
        return pa.array(
            [tokenizer.decode(ids.values.to_numpy()) for ids in id_lists], pa.binary()
        )

    return df.withColumn("decoded", decode(coalesce(array_compact(ids_col), array())))


@lru_cache(maxsize=2)
def _load_tokenizer(file: VocabularyFile) -> ByteBpe:
    return ByteBpe(file.content.value)
