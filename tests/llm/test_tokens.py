"""Test token counts and byte-level BPE against reference libraries run on unsplit texts."""

import base64
import hashlib
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers

from patentloom.llm import queries, tokenizing
from patentloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts
from patentloom.llm.token_counts import count_tokens
from patentloom.llm.vocabulary import vocabulary_path
from patentloom.operators.actions import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    prose,
    make_documents_df,
)
from tests.support import assert_rows_equal, rows

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")
FRAGMENTS = [
    *" \n\t\r.,'!1aZéßÿµ×Σİ\u0301\u00a0\u0085\u2028\u3000\u2581\x1c東😀",
    "  ",
    "'s",
    "'ll",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, " the", "<|endoftext|>"]), max_size=25
).map("".join)


@cache
def library(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=vocabulary_path(name)).encode
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str) -> tokenizing.TextEncoder:
    return tokenizing.load_encoder(name, Path(vocabulary_path(name)).read_bytes())


@cache
def ranked(part_chars: int) -> tuple[ByteBpe, tiktoken.Encoding]:
    content = Path(vocabulary_path(queries.BYTE_BPE_RANKS)).read_bytes()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe(content, part_chars), reference


def load_sample_texts(sample_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    return [(row["doc_id"], row["text"] or "") for row in table.to_pylist()]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), max_size=5))
def test_word_splitting_preserves_token_ids(name, texts):
    assert encoder(name).cut_before
    array = pa.array(texts, pa.string())
    expected = list(map(library(name), texts))
    ids, offsets = encoder(name).ids(array)
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected
    assert encoder(name).lengths(array).tolist() == list(map(len, expected))


def test_small_batch_and_cache_sizes_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "BATCH_BYTES", 500)
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 90)
    text = prose(Random(0), 3000, "cc")
    assert encoder(TOKENIZER_FILES[1]).ids(pa.array([text]))[0].tolist() == library(
        TOKENIZER_FILES[1]
    )(text)


def test_unsplittable_tokenizer_falls_back_to_whole_texts():
    tokenizer = Tokenizer(models.BPE({"#": 0, "a": 1, " ": 2}, []))
    tokenizer.normalizer = normalizers.Prepend("#")
    fallback_encoder = tokenizing.load_encoder(
        "made-up.json", tokenizer.to_str().encode()
    )
    assert fallback_encoder.ids(pa.array(["a a"]))[0].tolist() == [0, 1, 2, 1]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_for_edge_case_and_long_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, prose(Random(1), 30_000, "bb"), "x" * 50_000]
    docs_df = documents(spark, texts).withColumn("n_tokens", lit("mine"))
    counts = column(count_tokens(docs_df, vocabulary_path(name)), "n_tokens")
    assert counts == [len(library(name)(text or "")) for text in texts]


def test_token_counts_on_sample_data(spark, sample_dir):
    encode = library(queries.COUNTING_TOKENIZER)
    sizes = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in load_sample_texts(sample_dir)
    ]
    assert_rows_equal(
        queries.token_counts(spark, sample_dir), [(*s, s[2] > 2048) for s in sizes]
    )


@pytest.mark.parametrize("part_chars", [1, 3])
@settings(deadline=None, max_examples=500)
@given(text=EDGE_CASE_TEXT_STRATEGY | st.text(max_size=30))
def test_chunking_preserves_byte_bpe_token_ids(part_chars, text):
    bpe, reference = ranked(part_chars)
    assert bpe.encode(text).tolist() == reference.encode_ordinary(text)
    assert bpe.decode(bpe.encode(text)) == text.encode()


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(Random(2), 40_000, "cc"),
        "a" + " " * 1_200_000 + "b",
    ]
    path = vocabulary_path(queries.BYTE_BPE_RANKS)
    encoded_df = encode_texts(documents(spark, texts), path)
    assert column(decode_ids(encoded_df, path), "decoded") == [
        (t or "").encode() for t in texts
    ]
    expected = [ranked(1)[1].encode_ordinary(text or "") for text in texts[:-1]]
    assert (
        column(encoded_df.filter(col("doc_id") < len(expected)), "token_ids")
        == expected
    )


def test_token_ids_truncated_mid_character_decode_to_byte_prefix(spark):
    ids = ranked(1)[1].encode_ordinary("😀")
    records = enumerate([ids[:-1], None, [None]])
    df = create_local_df(spark, records, "doc_id int, token_ids array<int>")
    prefix, *decoded_nulls = column(
        decode_ids(df, vocabulary_path(queries.BYTE_BPE_RANKS)), "decoded"
    )
    assert (
        "😀".encode().startswith(prefix)
        and 0 < len(prefix) < 4
        and decoded_nulls == [b"", b""]
    )


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (1, "a"), (None, "a")])
    docs_df = docs_df.withColumns(
        {name: lit(0) for name in ("token_ids", "decoded", "a.b")}
    )
    ranks_path, tokenizer_path = map(
        vocabulary_path, (queries.BYTE_BPE_RANKS, queries.COUNTING_TOKENIZER)
    )
    encoded_df = encode_texts(docs_df, ranks_path, also_decode=True)
    assert rows(encoded_df) == [(doc_id, 0, [64], b"a") for doc_id in (1, 1, None)]
    assert rows(count_tokens(docs_df, tokenizer_path).select("n_tokens")) == [(1,)] * 3
    assert encode_texts(docs_df.limit(0), ranks_path).isEmpty()
    assert count_tokens(docs_df.limit(0), tokenizer_path).isEmpty()


def test_round_trip_digests_on_sample_data(spark, sample_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = np.array(ranked(1)[1].encode_ordinary(text), str)
        digests = [
            hashlib.sha256(part.encode()).hexdigest() for part in (" ".join(ids), text)
        ]
        return (doc_id, len(ids), *digests)

    result = queries.byte_bpe_round_trip(spark, sample_dir)
    assert_rows_equal(
        result,
        [build_expected_row(*document) for document in load_sample_texts(sample_dir)],
    )
