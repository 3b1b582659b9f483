"""Read and write a corpus as entropy-coded token ids, sorted by ascending document id.

    blocks/        uncompressed Parquet files with one row per rANS block (see `rans`); each block
                   contains whole documents along with their ids and lengths
    manifest.json  the frequency table shared by all blocks, and each shard's starting token offset

All I/O goes through Spark, so any storage backend works and tasks can be retried safely. The
manifest is written last as a commit marker: a folder without one is incomplete.
"""

import json
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from patentloom.llm import rans
from patentloom.llm.arrays import (
    batch_by_size,
    from_binary,
    lengths_to_offsets,
    to_binary,
)
from patentloom.llm.tokenizing import BATCH_BYTES, encoder_for
from patentloom.llm.vocabulary import VocabularyFile, broadcast_vocabulary
from patentloom.llm.workers import (
    slice_by_bytes,
    ensure_min_partitions,
    prepare_workers,
    text_or_empty,
)
from patentloom.operators.scratch import scratch_folder, scratch_scope
from patentloom.operators.sizes import shuffle_partitions
from patentloom.sources import files

BLOCK_TOKENS = 1 << 20
MANIFEST, BLOCKS = "manifest.json", "blocks"
# Token ids are stored as two 16-bit halves. Most vocabularies fit in 16 bits, so `upper` is empty.
_TOKENIZED_SCHEMA = "id long, lower binary, upper binary"
_BLOCK_SCHEMA = (
    "first_id long, last_id long, offset long, n_tokens long, "
    "ids array<long>, lengths array<long>, index_checksum long, payload binary"
)
# Blocks are already compressed, and small row groups let many tasks read one file in parallel.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled#payload": "false",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text, append `end_id`, and write to a folder with no existing token files.

    Texts are tokenized once and staged in a scratch table, which is used to build the frequency
    table and is then sorted, encoded and written.

    Null and empty texts produce only `end_id`, and a text longer than a block gets its own block.
    Document ids are integers and nulls sort first. Rows with duplicate ids are all written, ordered
    by token hash. Other columns are ignored, and empty input produces files with no blocks.
    """
    spark = docs.sparkSession
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    input_df = docs.select(
        col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    with scratch_scope(spark):
        scratch_path = scratch_folder(spark, "tokenized")
        tokenize = partial(_tokenize, vocabulary, end_id)
        tokenized_df = ensure_min_partitions(input_df).mapInArrow(
            tokenize, _TOKENIZED_SCHEMA
        )
        tokenized_df.write.parquet(scratch_path, mode="append", compression="zstd")
        tokenized_df = spark.read.schema(_TOKENIZED_SCHEMA).parquet(scratch_path)

        table = _frequency_table(tokenized_df)
        sort_keys = ["id", xxhash64("lower", "upper")]
        encode = partial(
            _encode_blocks, spark.sparkContext.broadcast(table), block_tokens
        )
        blocks_df = (
            tokenized_df.repartitionByRange(shuffle_partitions(input_df), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(encode, _BLOCK_SCHEMA)
            .withColumn("shard", spark_partition_id())
        )
        blocks_df.write.options(**_PARQUET_OPTIONS).parquet(files.join(folder, BLOCKS))

    shard_sizes = dict(
        _read_blocks(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    offsets = lengths_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0) + 1)]
    )
    manifest = {
        "tokenizer": vocabulary.name,
        "tokenizer_sha256": vocabulary.digest,
        "end_id": end_id,
        "n_tokens": int(offsets[-1]),
        "shard_starts": offsets[:-1].tolist(),
        "frequencies": table.frequencies.tolist(),
    }
    files.write_text_atomic(spark, files.join(folder, MANIFEST), json.dumps(manifest))


def read_token_files(
    spark: SparkSession,
    folder: str,
    *,
    between: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (global token offset) and `token_ids`.

    Blocks are decoded in parallel. A corrupt block fails the job.

    Args:
        between: inclusive range of document ids to read. Blocks outside the range are skipped,
            and decoding within a block starts at the nearest checkpoint.
        as_bytes: return token ids as packed little-endian uint32 bytes instead of an array.
    """
    prepare_workers(spark)
    manifest = json.loads(files.read_text(spark, files.join(folder, MANIFEST)))
    table = rans.FrequencyTable(manifest["frequencies"])
    broadcast_metadata = spark.sparkContext.broadcast(
        (table, np.array(manifest["shard_starts"]))
    )
    blocks_df = _read_blocks(spark, folder)
    if between:
        blocks_df = blocks_df.filter(
            (col("last_id") >= between[0]) & (col("first_id") <= between[1])
        )
    return blocks_df.mapInArrow(
        partial(_decode_blocks, broadcast_metadata, between, as_bytes),
        f"doc_id long, start long, token_ids {'binary' if as_bytes else 'array<int>'}",
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCK_SCHEMA}, shard int").parquet(
        files.join(folder, BLOCKS)
    )


def _tokenize(
    vocabulary: VocabularyFile, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], BATCH_BYTES)
    ):
        tokens, offsets = encoder_for(vocabulary).ids(rows["text"])
        tokens = np.insert(tokens, offsets[1:], end_id)
        lengths = np.diff(offsets) + 1
        needs_upper = (
            np.maximum.reduceat(tokens, lengths_to_offsets(lengths)[:-1]) >= 1 << 16
        )
        upper = (tokens[np.repeat(needs_upper, lengths)] >> 16).astype("<u2")
        yield pa.record_batch(
            {
                "id": rows["id"],
                "lower": to_binary(tokens.astype("<u2"), lengths_to_offsets(lengths)),
                "upper": to_binary(upper, lengths_to_offsets(lengths * needs_upper)),
            }
        )


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch], chunk_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (document ids, lengths, concatenated tokens) for chunks of whole documents."""
    for batch in batches:
        lengths = pc.binary_length(batch["lower"]).to_numpy().astype(np.int64) // 2
        for part in batch_by_size(lengths, chunk_tokens):
            tokens = from_binary(batch["lower"][part], "<u2")[0].astype("<u4")
            upper, offsets = from_binary(batch["upper"][part], "<u2")
            if len(upper):
                tokens[np.repeat(np.diff(offsets) > 0, lengths[part])] |= (
                    upper.astype("<u4") << 16
                )
            yield batch["id"][part], lengths[part], tokens


def _frequency_table(tokenized_df: DataFrame) -> rans.FrequencyTable:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for _, _, tokens in _iter_token_chunks(batches, BLOCK_TOKENS):
            prev_counts = counts
            counts = np.bincount(tokens, minlength=len(counts))
            counts[: len(prev_counts)] += prev_counts
        token_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token": token_ids, "n": counts[token_ids]})

    partial_counts_df = tokenized_df.mapInArrow(
        count_partition_tokens, "token long, n long"
    )
    totals = dict(partial_counts_df.groupBy("token").sum("n").collect()) or {0: 1}
    return rans.FrequencyTable.from_counts(
        np.bincount(list(totals), list(totals.values()))
    )


def _encode_blocks(
    table: Broadcast, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for doc_ids, lengths, tokens in _iter_token_chunks(batches, block_tokens):
        yield pa.record_batch(
            {
                "first_id": [pc.min(doc_ids)],
                "last_id": [pc.max(doc_ids)],
                "offset": [offset],
                "n_tokens": [len(tokens)],
                "ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "lengths": [lengths],
                "index_checksum": [
                    _index_checksum(offset, doc_ids.to_pylist(), lengths)
                ],
                "payload": [rans.encode(tokens, table.value)],
            }
        )
        offset += len(tokens)


def _decode_blocks(
    shared: Broadcast,
    between: tuple[int, int] | None,
    as_bytes: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    table, shard_starts = shared.value
    for block in (block for batch in batches for block in batch.to_pylist()):
        doc_ids, offsets = block["ids"], lengths_to_offsets(block["lengths"])
        if (
            _index_checksum(block["offset"], doc_ids, block["lengths"])
            != block["index_checksum"]
        ):
            raise rans.CorruptBlockError(
                "a block's list of documents does not match its checksum"
            )
        if between:
            n_skipped = sum(doc_id is None or doc_id < between[0] for doc_id in doc_ids)
            doc_ids = [doc_id for doc_id in doc_ids[n_skipped:] if doc_id <= between[1]]
            offsets = offsets[n_skipped : n_skipped + len(doc_ids) + 1]
        tokens = rans.decode(block["payload"], table, offsets[0], offsets[-1])
        relative_offsets = offsets - offsets[0]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": shard_starts[block["shard"]] + block["offset"] + offsets[:-1],
                "token_ids": (
                    to_binary(tokens, relative_offsets)
                    if as_bytes
                    else pa.ListArray.from_arrays(
                        relative_offsets, tokens.view(np.int32)
                    )
                ),
            }
        )


def _index_checksum(
    offset: int, doc_ids: list[int | None], lengths: np.ndarray | list[int]
) -> int:
    return zlib.crc32(
        np.asarray(lengths, "<i8"), zlib.crc32(json.dumps([offset, doc_ids]).encode())
    )
