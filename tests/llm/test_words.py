from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from patentloom.llm.arrays import batch_by_size
from patentloom.llm.sampling import bounded_sample
from patentloom.llm.words import shingles_per_text, word_hashes
from patentloom.operators.sieve import BloomFilter
from tests.llm.support import prose, split_words
from tests.support import get_query_plan, rows


@settings(deadline=None)
@given(st.lists(st.text("abAßé1 _.\n", max_size=30), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = word_hashes(texts)
    assert hashes.lengths().tolist() == [len(split_words(text)) for text in texts]
    pairs = set(
        zip(
            (word for text in texts for word in split_words(text)),
            hashes.values.tolist(),
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


def test_chunking_long_text_preserves_all_words():
    words = [*split_words(prose(Random(1), 40_000)), "z" * 200_000, "end"]
    assert np.array_equal(
        word_hashes([" ".join(words)]).values, word_hashes(words).values
    )


def test_each_ideograph_is_a_separate_word():
    assert word_hashes(["東京tower", "東 京 TOWER"]).lengths().tolist() == [3, 3]


def test_shingles_do_not_cross_text_boundaries():
    shingles = shingles_per_text(word_hashes(["a b c d", "", "a b", "b c d"]), 3)
    assert shingles.lengths().tolist() == [2, 1, 1, 1]
    assert (
        shingles.row(0)[1] == shingles.row(3)[0]
        and len(set(shingles.values.tolist())) == 4
    )


@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_batches_cover_all_items_within_size_limit(sizes, max_size):
    batches = [
        sizes[batch_slice]
        for batch_slice in batch_by_size(np.array(sizes, int), max_size)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(sum(batch) <= max_size or len(batch) == 1 for batch in batches)


def test_bloom_filter_matches_all_keys_with_few_false_positives_and_no_shuffle(
    spark, no_broadcasts
):
    ids_df = spark.range(50_000)
    bloom_filter = BloomFilter(ids_df.filter(col("id") % 10 == 0), "id")
    matched_ids = {key for (key,) in bloom_filter.passing(ids_df, "id").collect()}
    assert set(range(0, 50_000, 10)) <= matched_ids and len(matched_ids) < 5050
    assert bloom_filter.failing(ids_df, "id").count() == 50_000 - len(matched_ids)
    assert "hashpartitioning" not in get_query_plan(bloom_filter.passing(ids_df, "id"))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        rows(bounded_sample(spark.range(0, 9000, 1, num_partitions), 50))
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert bounded_sample(spark.range(5), 50).count() == 5
