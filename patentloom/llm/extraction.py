"""Extract the main text of web pages using a template inferred from all pages of each host.

A token's occurrence vector (its count on each page) is never built. It is represented by a sum of
(page, count) hashes, which Spark can partially aggregate, so large hosts do not cause skew. Only a
host's frequent tokens are collected into one row to build its nested template (see `templates`).
"""

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    expr,
    struct,
    xxhash64,
)

from patentloom.llm.markup import END, KIND_BITS, ROOT, TEXT, Page
from patentloom.llm.templates import Template, TokenStats
from patentloom.llm.urls import extract_host
from patentloom.llm.workers import (
    slice_by_bytes,
    quoted_col,
    ensure_min_partitions,
    prepare_workers,
    text_or_empty,
)
from patentloom.operators.joins import lookup_join
from patentloom.operators.scratch import materialize

_TOKEN_STATS_COLUMNS = ("page", "token", "parent", "count", "place", "chars")


def infer_templates(
    pages: DataFrame,
    *,
    min_pages: int = 4,
    min_share: float = 0.05,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per `host` with an inferred `template`, serialized as JSON for storage.

    Pages with no host or no content are ignored.

    Args:
        min_pages: minimum number of pages with distinct text that must contain a template token.
            Prevents duplicates of one article from being mistaken for a template.
        min_share: minimum fraction of the host's pages that must contain the token. Limits a
            template to the tokens of `1 / min_share` average pages.
    """
    prepare_workers(pages.sparkSession)
    pages_with_host = pages.select(
        extract_host(url_col).alias("host"), text_or_empty(html_col).alias("html")
    )
    token_counts = ensure_min_partitions(
        pages_with_host.filter(col("host") != "")
    ).mapInArrow(
        _count_tokens,
        "host string, " + ", ".join(f"{name} long" for name in _TOKEN_STATS_COLUMNS),
    )
    token_stats = materialize(
        token_counts.groupBy("host", "token").agg(
            F.min("parent").alias("parent"),
            xxhash64(F.sum(xxhash64("page", "count").cast("decimal(20)"))).alias(
                "vector"
            ),
            F.count("*").alias("pages"),
            expr("bit_count(bit_or(shiftleft(1L, int(page & 63))))").alias(
                "different_pages"
            ),
            F.sum("count").alias("occurrences"),
            avg("place").alias("mean_place"),
            F.sum(col("chars") * col("count")).alias("weight"),
            F.max("chars").alias("distinct_weight"),
        ),
        "tokens",
    )

    # Also roll up each text token's weights to its parent element.
    is_text = col("token").bitwiseAND(KIND_BITS) == TEXT
    weight_cols = ("weight", "distinct_weight")
    parent_weights = token_stats.filter(is_text).select(
        "host", col("parent").alias("token"), *weight_cols
    )
    _, *stat_cols = TokenStats._fields
    recurring_tokens = materialize(
        token_stats.filter(col("different_pages") >= min_pages)
        .unionByName(parent_weights, allowMissingColumns=True)
        .groupBy("host", "token")
        .agg(
            *[
                (F.sum if name in weight_cols else F.max)(name).alias(name)
                for name in stat_cols
            ]
        )
        .filter(col("pages").isNotNull()),
        "recurring-tokens",
    )
    host_page_counts = recurring_tokens.filter(col("token") == ROOT).selectExpr(
        "host", "pages AS host_pages"
    )

    @arrow_udf("string")
    def build_templates(token_lists: pa.Array) -> pa.Array:
        host_stats = (
            [TokenStats(**stats) for stats in tokens.as_py()] for tokens in token_lists
        )
        return pa.array(
            [Template.deduce(tokens).to_json() for tokens in host_stats], pa.string()
        )

    return materialize(
        lookup_join(recurring_tokens, host_page_counts, "host", spread_by="token")
        .filter(col("pages") >= min_share * col("host_pages"))
        .groupBy("host")
        .agg(
            build_templates(collect_list(struct(*TokenStats._fields))).alias("template")
        ),
        "templates",
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Replace the HTML with `text`: the main content without boilerplate, one block per line.

    Character references are decoded and whitespace within a block is collapsed. A page with a null
    URL or no host template is treated as a single content slot and extracted from its markup alone.
    Null or empty HTML produces empty text, and long pages are never truncated. Returns one row per
    input row, preserving other columns and replacing any existing `text` column.

    Args:
        templates: output of `infer_templates`; inferred from `pages` by default.
        id_col: any column that varies within a host, used to salt the join for skewed hosts.
    """
    prepare_workers(pages.sparkSession)
    if templates is None:
        templates = infer_templates(pages, url_col=url_col, html_col=html_col)

    @arrow_udf("string")
    def extract_text(htmls: pa.Array, template_jsons: pa.Array) -> pa.Array:
        pairs = zip(htmls, template_jsons, strict=True)
        texts = (
            _parse_template(json.as_py()).main_text(Page(html.as_py()))
            for html, json in pairs
        )
        return pa.array(texts, pa.string(), size=len(htmls))

    other_cols = [quoted_col(name) for name in pages.drop(html_col, "text").columns]
    input_df = ensure_min_partitions(pages).select(
        struct(*other_cols).alias("row"),
        col(id_col).alias("id"),
        extract_host(url_col).alias("host"),
        text_or_empty(html_col).alias("html"),
    )
    return lookup_join(input_df, templates, "host", "left", spread_by="id").select(
        "row.*", extract_text("html", "template").alias("text")
    )


@lru_cache(maxsize=256)
def _parse_template(json: str | None) -> Template:
    return Template.from_json(json) if json else Template()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of token statistics, with one row per page and distinct token."""
    for chunk in (
        batch[span] for batch in batches for span in slice_by_bytes(batch["html"])
    ):
        page_stats = [
            _compute_token_stats(Page(html)) for html in chunk["html"].to_pylist()
        ]
        entries = np.array([entry for stats in page_stats for entry in stats], np.int64)
        hosts = chunk["host"].take(
            np.repeat(np.arange(len(chunk)), list(map(len, page_stats)))
        )
        columns = entries.reshape(-1, len(_TOKEN_STATS_COLUMNS)).T
        yield pa.record_batch(
            [hosts, *map(pa.array, columns)], ["host", *_TOKEN_STATS_COLUMNS]
        )


def _compute_token_stats(page: Page) -> list[tuple[int, ...]]:
    if len(page.tokens) == 2:
        return []
    content_tokens = np.array(
        [block.token for block in page.blocks if block.weight], np.int64
    )
    page_hash = xxhash.xxh3_64_intdigest(content_tokens.tobytes()) >> 1
    parent_and_weight = {
        block.token: (block.element, block.weight) for block in page.blocks
    }
    for element, (parent, _) in page.elements.items():
        parent_and_weight[element] = parent_and_weight[element | END] = (parent, 0)
    return [
        (
            page_hash,
            token,
            parent_and_weight[token][0],
            count,
            position,
            parent_and_weight[token][1],
        )
        for position, (token, count) in enumerate(Counter(page.tokens).items())
    ]
