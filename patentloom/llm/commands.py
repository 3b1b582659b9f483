"""CLI commands for corpus jobs. Each parameter becomes an option of the same name."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.llm.byte_bpe import encode_texts
from patentloom.llm.corpus import read_corpus_table
from patentloom.llm.extraction import infer_templates
from patentloom.llm.queries import BYTE_BPE_RANKS
from patentloom.llm.token_files import read_token_files
from patentloom.llm.vocabulary import vocabulary_path


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents, replacing their text with byte-level BPE ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(docs, vocabulary_path(BYTE_BPE_RANKS, tokenizer_dir))


def decode_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's token ids from a token file directory. Fails on a corrupt block."""
    return read_token_files(spark, input_dir)


def site_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a template for each host that can be reused to extract text from later crawls."""
    return infer_templates(read_corpus_table(spark, data_dir, "pages"))
