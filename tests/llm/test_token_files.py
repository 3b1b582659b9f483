import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import lit

from patentloom.llm import queries, rans
from patentloom.llm.token_files import read_token_files, write_token_files
from patentloom.llm.vocabulary import vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, make_documents_df
from tests.llm.test_tokens import library, load_sample_texts
from tests.support import assert_rows_equal, configured


def stored(records: list[tuple]) -> list[tuple]:
    """Return the expected (document ID, start offset, token IDs) rows for sorted records."""
    ids = [[*library(queries.STORAGE_TOKENIZER)(text or ""), 2] for _, text in records]
    return list(
        zip(
            (doc_id for doc_id, _ in records), accumulate(map(len, ids), initial=0), ids
        )
    )


def write(docs_df, output_dir, end_id: int = 2, **options) -> str:
    tokenizer_path = vocabulary_path(queries.STORAGE_TOKENIZER)
    write_token_files(
        docs_df, str(output_dir), tokenizer_path, end_id=end_id, **options
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def large_block():
    symbols = np.random.default_rng(0).zipf(1.2, 1_200_001) % 70_000
    table = rans.FrequencyTable.from_counts(np.bincount(symbols))
    return symbols, table, rans.encode(symbols, table)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 70_000), max_size=600),
    st.integers(1, 10**15),
)
def test_rans_round_trip_with_skewed_frequencies(symbols, weight):
    counts = np.bincount([0, *symbols])
    counts[0] = weight
    table = rans.FrequencyTable.from_counts(counts)
    assert rans.decode(rans.encode(np.array(symbols), table), table).tolist() == symbols


def test_block_size_is_close_to_entropy_bound(large_block):
    symbols, _, block = large_block
    counts = np.unique(symbols, return_counts=True)[1]
    assert 8 * len(block) < 1.05 * -(counts * np.log2(counts / len(symbols))).sum()


def test_segments_decode_from_checkpoints_despite_corruption_elsewhere(large_block):
    symbols, table, block = large_block
    corrupt_block = bytearray(block)
    corrupt_block[100_000] ^= 1
    start, stop = 600_000, 1_100_000
    assert np.array_equal(
        rans.decode(corrupt_block, table, start, stop), symbols[start:stop]
    )
    with pytest.raises(rans.CorruptBlockError):
        rans.decode(corrupt_block, table, 0, 10)


def test_rejects_truncated_blocks_and_mismatched_frequency_tables(large_block):
    _, table, block = large_block
    wrong_table = rans.FrequencyTable.from_counts(np.array([1, 0, 2]))
    for args in ((block[:10], table), (block[:-400], table), (block, wrong_table)):
        with pytest.raises(rans.CorruptBlockError):
            rans.decode(*args)
    with pytest.raises(ValueError, match="lacks"):
        rans.encode(np.array([1]), wrong_table)


def test_unsorted_documents_are_sorted_across_files(spark, tmp_path):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        *[prose(rng, 30) for _ in range(200)],
    ]
    records = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *zip(range(0, 999, 3), texts),
    ]
    docs_df = make_documents_df(spark, rng.sample(records, len(records))).withColumn(
        "id", lit("mine")
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        output_dir = write(docs_df, tmp_path, block_tokens=500)

    assert_rows_equal(read_token_files(spark, output_dir), stored(records))
    rows_in_range = [row for row in stored(records)[1:] if 100 <= row[0] <= 300]
    assert_rows_equal(
        read_token_files(spark, output_dir, between=(100, 300)), rows_in_range
    )
    files = sorted(tmp_path.glob("blocks/*.parquet"))
    written_ids = [
        n
        for file in files
        for ids in pq.read_table(file)["ids"].to_pylist()
        for n in ids
    ]
    assert len(files) > 4 and written_ids == [doc_id for doc_id, _ in records]


def test_supports_token_ids_wider_than_16_bits(spark, tmp_path):
    output_dir = write(documents(spark, ["a", None]), tmp_path, end_id=200_000)
    assert_rows_equal(
        read_token_files(spark, output_dir), [(0, 0, [64, 200_000]), (1, 2, [200_000])]
    )


def test_modified_document_ids_fail_checksum(spark, tmp_path):
    write(documents(spark, ["one"]), tmp_path / "good")
    blocks = pq.read_table(tmp_path / "good" / "blocks")
    blocks = blocks.set_column(blocks.column_names.index("ids"), "ids", pa.array([[7]]))
    (tmp_path / "blocks").mkdir()
    pq.write_table(blocks, tmp_path / "blocks" / "changed.parquet")
    (tmp_path / "manifest.json").write_bytes(
        (tmp_path / "good" / "manifest.json").read_bytes()
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_output_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    assert read_token_files(spark, write(documents(spark, []), tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="exists"):
        write(documents(spark, ["other"]), tmp_path)


def test_token_file_index_on_sample_data(spark, sample_dir):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in stored(sorted(load_sample_texts(sample_dir)))
    ]
    assert_rows_equal(queries.token_file_index(spark, sample_dir), expected)
