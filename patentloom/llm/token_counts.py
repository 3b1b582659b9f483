"""Count tokens per document with an Arrow function that returns only lengths."""

import pyarrow as pa
from pyspark.sql import DataFrame

from patentloom.llm.tokenizing import BATCH_BYTES, encoder_for
from patentloom.llm.vocabulary import broadcast_vocabulary
from patentloom.llm.workers import ensure_min_partitions, with_text_columns


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column using a `tokenizers` (.json) or `sentencepiece` (.model) file.

    No special tokens, truncation or padding are applied. Special token strings in the text follow
    the library's default handling. Batches are sized by bytes and texts are split only at token
    boundaries, so counts are exact for texts of any length. Null and empty texts have 0 tokens.
    The row count is preserved, and an existing `n_tokens` column is overwritten.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def count_batch(texts: pa.Array) -> tuple:
        return (encoder_for(vocabulary).lengths(texts),)

    return with_text_columns(
        ensure_min_partitions(docs), text_col, "n_tokens long", count_batch, BATCH_BYTES
    )
