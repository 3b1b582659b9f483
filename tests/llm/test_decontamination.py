from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from patentloom.llm import queries
from patentloom.llm.decontamination import drop_contaminated, find_contamination
from patentloom.llm.item_index import ItemIndex, MatchConfig, WordWeights
from patentloom.llm.simhash import HammingIndex, window_fingerprints
from patentloom.operators.actions import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    apply_random_edits,
    prose,
    make_documents_df,
    split_words,
)
from tests.support import rows


def make_benchmark_df(spark, records):
    return create_local_df(spark, records, "item_id long, text string")


@pytest.mark.parametrize("size", [1, 7, 9000])
def test_sliding_fingerprints_match_per_window_simhash(size):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 1 << 64, 40_000, np.uint64)
    weights = rng.integers(1, 5, 40_000)
    weighted_bits = (
        2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ).T * weights
    fingerprints = window_fingerprints(hashes, weights, [size])[size]
    for start in (0, 17, 30_000, 40_000 - size):
        bits = weighted_bits[:, start : start + size].sum(axis=1) > 0
        assert fingerprints[start] == np.packbits(bits).view(np.uint64)[0]


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 1 << 64, 300, np.uint64)
    flip_masks = np.packbits(rng.random((6000, 64)) < rng.random((6000, 1)) / 4).view(
        np.uint64
    )
    probes = np.tile(indexed, 20) ^ flip_masks
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert (
        set(zip(*HammingIndex(indexed, radius).search(probes)))
        == set(zip(*expected))
        != set()
    )


def test_matches_full_copies_of_any_length_but_not_fragments():
    random = Random(1)
    items = [prose(random, length, "bb") for length in (*range(8, 70), 500, 9000)]
    index = ItemIndex(items, WordWeights({}), MatchConfig())
    texts = [
        f"{prose(random, 300)} {item.upper()} {prose(random, 5)}" for item in items
    ]
    assert (
        index.matches(texts)
        == index.matches(items)
        == [{n: 1.0} for n in range(len(items))]
    )
    halves = [
        half
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    assert not any(index.matches(halves))


def test_high_recall_on_near_duplicates():
    random = Random(2)
    items = [prose(random, random.randint(35, 90), "bb") for _ in range(300)]
    texts = [
        f"{prose(random, 50)} {apply_random_edits(random, item, 1)} {prose(random, 50)}"
        for item in items
    ]
    results = ItemIndex(items, WordWeights({}), MatchConfig()).matches(texts)
    assert sum(
        0.8 <= matches.get(n, 0) < 1 for n, matches in enumerate(results)
    ) >= 0.97 * len(items)


def test_sample_contamination_agrees_with_substring_search(spark, sample_dir):
    def load_normalized_texts(table_name: str, id_col: str) -> dict[int, str]:
        records = pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()
        return {
            row[id_col]: f" {' '.join(split_words(row['text']))} " for row in records
        }

    items = load_normalized_texts("benchmark", "item_id")
    texts = load_normalized_texts("documents", "doc_id")
    result = queries.benchmark_contamination(spark, sample_dir).collect()
    assert len(result) == len(texts) and any(row.contaminated for row in result)
    for row in result:
        exact_match_ids = {
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        }
        assert exact_match_ids <= set(row.item_ids) and bool(exact_match_ids) == (
            row.similarity == 1
        )


@pytest.mark.parametrize("block_items", [2, 100])
def test_handles_edge_cases_with_single_or_multiple_blocks(spark, block_items):
    random = Random(3)
    a, b, c = (prose(random, 30, "cc") for _ in range(3))
    items = [(1, a), (1, a), (2, a), (3, b), (None, c), (4, None), (5, "?!")]
    items.append((6, "three rare words"))
    texts = [
        f"{b} {prose(random, 50_000)} {a}",
        c,
        "Three, rare words!",
        "rare words",
        *EDGE_CASE_TEXTS,
    ]
    result_df = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, items),
        block_items=block_items,
    )
    assert column(result_df, "item_ids") == [
        [1, 2, 3],
        [None],
        [6],
        *[[]] * (len(EDGE_CASE_TEXTS) + 1),
    ]


def test_shared_boilerplate_is_not_flagged_as_contamination(spark):
    random = Random(4)
    boilerplate = prose(random, 60, "bb")
    items_df = make_benchmark_df(
        spark,
        [
            (n, f"{boilerplate} {apply_random_edits(random, 'a ' * 9, 9)}")
            for n in range(40)
        ],
    )
    result_df = find_contamination(
        documents(spark, [f"{boilerplate} {prose(random, 30)}"]), items_df
    )
    assert column(result_df, "contaminated") == [False]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    item = prose(Random(5), 20)
    docs_df = make_documents_df(
        spark, [(1, item), (1, item), (2, "clean"), (2, "clean"), (None, None)]
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(("contaminated", "row", "ids_0", "original"), lit(0))
    )
    items_df = make_benchmark_df(spark, [(1, item)])
    assert rows(drop_contaminated(docs_df, items_df)) == rows(docs_df)[2:]
    assert rows(drop_contaminated(docs_df, items_df.limit(0))) == rows(docs_df)
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()
