"""URL filtering using only DataFrame functions: explicit rules first, then boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from patentloom.llm.boosting import BoostedTrees, fit_trees
from patentloom.llm.sampling import bounded_sample
from patentloom.operators.scratch import materialize

# Hostname keywords that indicate gambling, adult, drug, advertising and spam sites.
ABUSE_WORDS = (
    "ads adserver adult bet bets betting casino escort gambling jackpot lottery malware payday "
    "phishing pills poker porn slots spam tracker viagra warez xxx"
).split()
# Statistics for rarer suffixes are dropped, which caps the broadcast table at 10,000 rows.
MIN_SUFFIX_SHARE = 1e-4
# Pseudo-count used to smooth each suffix's block rate towards the global rate.
SUFFIX_SMOOTHING = 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ENTROPY_SQL = """aggregate(
    transform(array_distinct(split({0}, '')),
              c -> 1 - try_divide(length(replace({0}, c)), length({0}))),
    0D, (bits, share) -> bits - coalesce(share * log2(share), 0))"""
LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "url_entropy": _ENTROPY_SQL.format("url"),
    "host_entropy": _ENTROPY_SQL.format("host"),
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
    "extension_length": "length(regexp_extract(path, '[.]([^./]*)$'))",
}
SUFFIX_FEATURES = ("suffix_share", "suffix_block_rate")


class Rule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first '://' up to '/', '?' or '#', lowercasing ASCII letters."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to '?' or '#'."""
    return _extract_url_part(url, 2)


def host_has_abuse_word(
    url: Column | str, abuse_words: Sequence[str] = ABUSE_WORDS
) -> Column:
    """Check whether the host contains an abuse word, as a weak label for unlabelled corpora."""
    return arrays_overlap(split(extract_host(url), "[^a-z]+"), lit(list(abuse_words)))


def fit_url_model(
    labelled_df: DataFrame,
    *,
    max_labelled: int = 20_000,
    trees: int = 10,
    depth: int = 3,
    learning_rate: float = 0.5,
    url_col: str = "url",
    label_col: str = "blocked",
) -> UrlModel:
    """Train a classifier for URLs to block. Rows with a null URL or label are ignored.

    Suffix statistics use all rows. The trees are fitted on at most `max_labelled` distinct rows.
    """
    train_df = labelled_df.select(
        col(url_col).alias("url"), col(label_col).cast("boolean").alias("blocked")
    ).dropna()
    count_exprs = [count("*").alias("urls"), count_if("blocked").alias("blocks")]
    url_count, blocked_count = train_df.agg(*count_exprs).first()
    block_rate = blocked_count / max(url_count, 1)
    prior_blocks = SUFFIX_SMOOTHING * block_rate
    smoothed_rate = (col("blocks") + prior_blocks) / (col("urls") + SUFFIX_SMOOTHING)
    suffix_stats = materialize(
        train_df.groupBy(_extract_suffix(extract_host("url")).alias("suffix"))
        .agg(*count_exprs)
        .select("suffix", col("urls") / max(url_count, 1), smoothed_rate)
        .toDF("suffix", *SUFFIX_FEATURES)
        .filter(col("suffix_share") >= MIN_SUFFIX_SHARE),
        "suffixes",
    )
    fitted_trees = fit_trees(
        _with_features(
            bounded_sample(train_df, max_labelled), suffix_stats, block_rate
        ),
        [*LEXICAL_FEATURES, *SUFFIX_FEATURES],
        "blocked",
        trees=trees,
        depth=depth,
        learning_rate=learning_rate,
    )
    return UrlModel(fitted_trees, suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    *,
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matched `rule`, the `verdict` and the model's `block_probability`.

    The longest matching rule applies, with ties resolved to 'block'. If none matches, a URL is
    blocked when its probability exceeds `threshold`; a model trained on no labels predicts 0.5.
    A null URL, or one without '://', has an empty host and path and falls back to the model. URLs
    are never truncated, each input row yields one output row, and existing columns with the same
    names are replaced. No shuffle is required.
    """
    rule_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict, rule.name)
    ):
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        result = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        rule_match = when(
            host_matches & col("path").startswith(rule.path), result
        ).otherwise(rule_match)
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )

    added_cols = ("host", "path", "rule", "verdict", "block_probability")
    passthrough_cols = [
        col("row")[name].alias(name) for name in pages.drop(*added_cols).columns
    ]
    urls_df = pages.select(
        struct("*").alias("row"), coalesce(url_col, lit("")).alias("url")
    )
    return (
        _with_features(urls_df, model.suffixes, model.block_rate)
        .withColumn("block_probability", model.trees.probability())
        .withColumn("rule", rule_match["rule"])
        .withColumn("verdict", coalesce(rule_match["verdict"], model_verdict))
        .select(*passthrough_cols, *added_cols)
    )


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    return (
        df.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumn("suffix", _extract_suffix("host"))
        .join(broadcast(suffix_stats), "suffix", "left")
        .fillna({"suffix_share": 0.0, "suffix_block_rate": block_rate})
        .withColumns({name: expr(sql) for name, sql in LEXICAL_FEATURES.items()})
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)


def _extract_suffix(host: Column | str) -> Column:
    return substring_index(substring_index(host, ".", -1), ":", 1)
