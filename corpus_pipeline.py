"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All but the last preserve the input schema, regardless of column names. Every stage processes
texts of any length without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, size

from patentloom.llm.byte_bpe import encode_texts
from patentloom.llm.corpus import fingerprint_corpus, read_corpus_table
from patentloom.llm.decontamination import drop_contaminated
from patentloom.llm.exact_dedup import drop_exact_duplicates
from patentloom.llm.jaccard import drop_near_duplicates
from patentloom.llm.language import drop_rejected, fit_language_model
from patentloom.llm.queries import BYTE_BPE_RANKS
from patentloom.llm.stages import run_stages
from patentloom.llm.vocabulary import vocabulary_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the `lang` labels and drop the documents it rejects.

    Texts that are null or contain no letters are dropped. A null `lang` or id is not a reason for
    rejection, and duplicate rows are kept or dropped together. If no row has a label, no model can
    be fitted and the input is returned unchanged.
    """
    model = fit_language_model(docs)
    return drop_rejected(docs, model) if model.languages else docs


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id (nulls last).

    Null and empty texts are treated as equal. Fully identical rows are also deduplicated.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id (nulls last) in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Null and
    empty texts form one cluster. Fully identical rows are also deduplicated.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that its token ids decode to the original text.

    Returns `doc_id`, `token_ids`, `n_tokens` and `round_trip_ok`. Null and empty texts produce no
    tokens.
    """
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    texts = docs.select("doc_id", "text", digest)
    return encode_texts(
        texts, vocabulary_path(BYTE_BPE_RANKS), also_decode=True
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (sha2("decoded", 256) == col("text_sha256")).alias("round_trip_ok"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the token table.

    If `output_dir` is set, each stage's output is checkpointed there so an interrupted run can
    resume. Any change to the document or benchmark files invalidates the checkpoints.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    fingerprint = (
        fingerprint_corpus(spark, sf_dir, "documents", "benchmark")
        if output_dir
        else ""
    )
    return run_stages(STAGES, docs, sf_dir, output_dir, fingerprint)
