from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from patentloom.llm import minhash, queries, sql, tiles
from patentloom.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    documents,
    apply_random_edits,
    prose,
    make_documents_df,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows_equal, configured, rows


def brute_force_clusters(texts: list[str | None], threshold: float) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = split_words(text)
        starts = range(max(len(words) - 4, 1))
        return (
            {tuple(words[start : start + 5]) for start in starts}
            if words
            else {text or ""}
        )

    shingles = list(map(get_shingles, texts))
    degrees = [0] * len(texts)
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= threshold:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [min_id if cid == max_id else cid for cid in cluster_ids]
    return [
        (n, cid, degrees[n], cluster_ids.count(cid), n == cid)
        for n, cid in enumerate(cluster_ids)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    random = Random(0)
    base_text = prose(random, 150)
    shared_passage = prose(random, 70)
    long_text = prose(random, 60_000)
    edit_chain = [prose(random, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(random, edit_chain[-1], 2))
    unique_words = [f"w{n}" for n in range(14)]
    corpus = [
        *[
            apply_random_edits(random, base_text, random.randint(0, 4))
            for _ in range(150)
        ],
        *[f"{prose(random, 40)} {shared_passage}" for _ in range(40)],
        *edit_chain,
        *[" ".join(unique_words[:length]) for length in (14, 12, 11)],
        *[
            long_text,
            long_text.upper() + " tail",
            long_text[:200_000] + prose(random, 30_000),
        ],
        *[None, "", "!!", "??", "!!", "Two words", "two, WORDS!", "words two"],
    ]
    random.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(threshold=0.6, block_texts=8, block_shingles=1000),
    ],
    ids=str,
)
def test_link_counts_and_clusters_match_brute_force(spark, no_broadcasts, texts, join):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        result_df = cluster_near_duplicates(documents(spark, texts), join)
        assert_rows_equal(result_df, brute_force_clusters(texts, join.threshold))


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_classes(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, sql.NEAR_DUPLICATE_CLASSES)


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    random = Random(1)
    a, b, c = (prose(random, 200) for _ in range(3))
    records = [(None, a), (5, a + " x"), (5, b), (7, b), (7, b), (None, c), (None, c)]
    extra_cols = {
        name: lit(0) for name in ("document", "row", "node", "kept", "class_id")
    }
    docs_df = make_documents_df(spark, records).withColumns(extra_cols)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(5, a + " x"), (5, b), (None, c)]
    )


def test_handles_empty_input(spark):
    assert rows(cluster_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize(("shared", "survival"), [(80, 1.0), (40, 0.0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survival):
    def make_text(pair_id: int, side: str) -> str:
        unique_words = [f"p{pair_id}{side}{n}" for n in range((100 - shared) // 2)]
        return " ".join([*[f"p{pair_id}s{n}" for n in range(shared)], *unique_words])

    num_pairs = 3000
    texts = [make_text(pair_id, side) for pair_id in range(num_pairs) for side in "ab"]
    signatures = minhash.signatures(minhash.shingle_texts(texts, 1))
    jaccard_estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    binomial_std = np.sqrt(shared / 100 * (1 - shared / 100) / minhash.NUM_HASHES)
    assert jaccard_estimates.mean() == pytest.approx(shared / 100, abs=0.005)
    assert jaccard_estimates.std() == pytest.approx(binomial_std, rel=0.1)

    pruner = minhash.BayesianPruner(0.8, JaccardJoinConfig().tolerance)
    left_idx = np.arange(num_pairs) * 2
    candidates, _ = pruner.survivors(
        signatures.astype(np.uint8), left_idx, left_idx + 1
    )
    assert len(candidates) == survival * num_pairs


def test_deduplication_matches_full_clustering_on_skewed_buckets(spark, no_broadcasts):
    random = Random(7)
    originals = [prose(random, 120) for _ in range(2)]
    texts = [
        apply_random_edits(random, text, random.randint(1, 3))
        for text in originals
        for _ in range(120)
    ]
    docs_df = documents(spark, [*texts, *texts[:9], None])
    join_config = JaccardJoinConfig(block_texts=4, crowd_texts=16)
    expected = rows(
        cluster_near_duplicates(docs_df, join_config).filter("kept").select("doc_id")
    )
    assert rows(drop_near_duplicates(docs_df, join_config).select("doc_id")) == expected
    assert 10 < len(expected) < len(texts) / 2


def test_deduplication_scales_linearly_with_cluster_size(spark, monkeypatch):
    original_tiled = tiles.tiled

    def count_tiled_rows(cluster_size: int) -> int:
        random, row_counts = Random(8), []
        base_text = prose(random, 150)
        docs_df = documents(
            spark,
            [apply_random_edits(random, base_text, 1) for _ in range(cluster_size)],
        )
        monkeypatch.setattr(
            tiles,
            "tiled",
            lambda df: row_counts.append(original_tiled(df).count())
            or original_tiled(df),
        )
        deduped_df = drop_near_duplicates(
            docs_df, JaccardJoinConfig(block_texts=16, crowd_texts=64)
        )
        assert rows(deduped_df.select("doc_id")) == [(0,)]
        return sum(row_counts)

    assert count_tiled_rows(2000) < 2.3 * count_tiled_rows(1000) < 20 * 1000
