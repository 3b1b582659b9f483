"""Report queries that run each corpus operator over a full table with standard parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from patentloom.llm.byte_bpe import encode_texts
from patentloom.llm.corpus import read_corpus_table
from patentloom.llm.decontamination import find_contamination
from patentloom.llm.exact_dedup import copy_groups
from patentloom.llm.extraction import extract_main_text
from patentloom.llm.jaccard import cluster_near_duplicates
from patentloom.llm.language import fit_language_model, identify_languages
from patentloom.llm.quality import fit_quality_model, score_quality
from patentloom.llm.token_counts import count_tokens
from patentloom.llm.token_files import read_token_files, write_token_files
from patentloom.llm.urls import Rule, fit_url_model, classify_urls, host_has_abuse_word
from patentloom.llm.vocabulary import vocabulary_path
from patentloom.operators.scratch import scratch_folder

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
STORAGE_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
MIN_QUALITY = 0.3


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold_id(3) == 1
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to boosted trees.

    The corpus has no labelled URLs, so the trees train on weak labels: whether the host contains an
    abuse keyword. The features cover only URL structure, not the keywords themselves.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(pages.withColumn("blocked", host_has_abuse_word("url")))
    return classify_urls(pages, model, URL_RULES).drop("url")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 2,048-token context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(
        docs, vocabulary_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_dir = output_dir or scratch_folder(spark, "token-files")
    tokenizer_path = vocabulary_path(STORAGE_TOKENIZER, tokenizer_dir)
    write_token_files(docs, token_dir, tokenizer_path, end_id=END_ID)
    return read_token_files(spark, token_dir, as_bytes=True).select(
        "doc_id",
        "start",
        expr("length(token_ids) div 4").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ranks_path = vocabulary_path(BYTE_BPE_RANKS, tokenizer_dir)
    token_ids_str = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encode_texts(docs, ranks_path, also_decode=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the latest document (largest id) in each group as kept."""
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    docs = read_corpus_table(spark, data_dir, "documents")
    return copy_groups(docs, keep="largest", carry=[digest])


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
