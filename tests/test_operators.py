import re
from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit, spark_partition_id, when

from patentloom.delivery.extract import flag_dependents
from patentloom.operators import logistic, sieve
from patentloom.operators.actions import run_concurrently, create_local_df
from patentloom.operators.dedupe import first_per_key, last_per_key
from patentloom.operators.frequencies import item_counts
from patentloom.operators.joins import (
    hot_keys,
    lookup_join,
    prefilter_by_keys,
    cache_hot_keys,
)
from patentloom.operators.kmeans import fit_centres
from patentloom.operators.running import in_blocks, with_running_sums
from patentloom.operators.sampling import flag_stratified
from patentloom.operators.scratch import materialize, scratch_folder, scratch_scope
from patentloom.operators.sizes import is_broadcastable
from tests.support import (
    assert_rows_equal,
    configured,
    count_file_scans,
    get_query_plan,
    rows,
)

AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0 and a tenth of the rest are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 10 != 1, col("id") % 5000)
    return spark.range(60_000).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_unsalted_join(spark, skewed, no_broadcasts, how):
    lookup_df = spark.range(0, 4000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = lookup_join(skewed, lookup_df, "key", how, spread_by="id")
    assert "_salt" in get_query_plan(joined_df)
    assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))


def test_lookup_join_distributes_hot_key_across_partitions(
    spark, skewed, no_broadcasts
):
    lookup_df = spark.range(5000).select(col("id").alias("key"))
    assert hot_keys(skewed, "key") == [0, None]
    with configured(spark, AQE_DISABLED):
        assert max_partition_fraction(skewed.join(lookup_df, "key")) > 0.4
        assert (
            max_partition_fraction(
                lookup_join(skewed, lookup_df, "key", spread_by="id")
            )
            < 0.2
        )


def test_detects_hot_keys_for_two_columns_in_single_scan(
    skewed, no_broadcasts, files_read
):
    other_key = when(col("id") % 5 == 0, 7).otherwise(col("id"))
    df = materialize(skewed.withColumn("other", other_key), "skewed")
    for _ in range(2):
        cache_hot_keys(df, ["key", "other"])
    assert (hot_keys(df, "key"), hot_keys(df, "other")) == ([0, None], [7])
    assert count_file_scans("skewed", files_read) == 1


def test_bloom_filter_builds_each_page_once_and_has_no_false_negatives(
    spark, skewed, monkeypatch
):
    plans = []

    def materialize_spy(pages_df, label):
        plans.append(get_query_plan(pages_df))
        return materialize(pages_df, label)

    monkeypatch.setattr(sieve, "materialize", materialize_spy)
    bloom_filter = sieve.BloomFilter(skewed, "key")
    assert bloom_filter.passing(skewed, "key").count() == skewed.count()
    assert bloom_filter.passing(spark.range(5000, 15_000), "id").count() < 10
    assert not re.search(r"lambdafunction\(.*collect_list", *plans)


@pytest.mark.parametrize("hot_id", [None, "", "7"])
def test_extraction_distributes_hot_patent_id_across_partitions(
    spark, no_broadcasts, hot_id
):
    patent_id = when(col("id") % 3 == 0, hot_id).otherwise(
        (col("id") % 5000).cast("string")
    )
    lines_df = spark.range(0, 90_000, 1, 8).select(
        col("id").alias("line_no"), patent_id
    )
    ids_df = spark.range(5000).selectExpr("string(id) AS patent_id")
    with configured(spark, AQE_DISABLED | {"spark.sql.shuffle.partitions": "32"}):
        assert (
            max_partition_fraction(
                flag_dependents(lines_df.toDF("line_no", "patent_id"), ids_df)
            )
            < 0.1
        )


def test_prefilter_by_small_key_set_avoids_shuffle(spark):
    large_df = spark.range(5_000_000)
    filtered_df = prefilter_by_keys(
        large_df, create_local_df(spark, [(7,), (-1,)], "id bigint"), ["id"]
    )
    assert "hashpartitioning" not in get_query_plan(filtered_df)
    assert rows(filtered_df) == [(7,)]


@pytest.mark.parametrize(
    ("threshold", "small"), [("1k", True), ("799b", False), ("-1", False)]
)
def test_is_broadcastable_respects_broadcast_threshold(spark, threshold, small):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert is_broadcastable(spark.range(100)) is small


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_respects_ordering_and_preserves_nulls(spark, partitions):
    records = [
        ("a", 9, "late"),
        ("a", 2, None),
        ("a", 5, "middle"),
        (None, 1, "keyless"),
    ]
    df = create_local_df(
        spark, records, "key string, place int, text string"
    ).repartition(partitions)
    assert rows(first_per_key(df, ["key"], "place", "n")) == [
        (*records[1], 3),
        (*records[3], 1),
    ]
    assert rows(last_per_key(df, ["key"], "place")) == [records[0], records[3]]


def test_item_counts(spark):
    df = create_local_df(
        spark, [(["a", "b", "a"],), (["a"],), ([],), (None,)], "items array<string>"
    )
    assert rows(item_counts(df, "items")) == [("a", 3, 2), ("b", 1, 1)]


def test_running_sums_cross_block_boundaries(spark):
    groups = {"a": [number % 7 for number in range(500)], "b": [3, 4]}
    records = [
        (name, *entry) for name, values in groups.items() for entry in enumerate(values)
    ]
    df = create_local_df(spark, records, "name string, place int, value int")
    with configured(spark, AQE_DISABLED):
        blocks_df = in_blocks(df, ["name", "place"])
    assert blocks_df.select("block").distinct().count() == 8

    sums_df = with_running_sums(
        blocks_df, {"total": col("value")}, ["place"], within=["name"]
    )
    assert_rows_equal(
        sums_df.select("name", "place", "total"),
        [
            (name, *entry)
            for name in groups
            for entry in enumerate(accumulate(groups[name]))
        ],
    )


def test_stratified_sample_is_exact_and_independent_of_partitioning(spark):
    small_strata = [
        (f"size {size}", -100 * size - key)
        for size in range(1, 9)
        for key in range(size)
    ]
    large_stratum_df = spark.range(200_003).select(lit("large"), "id")
    df = create_local_df(spark, small_strata, "stratum string, key bigint").union(
        large_stratum_df
    )

    def sample_rows(input_df, seed=1):
        return rows(
            flag_stratified(input_df, "stratum", "key", 0.2, seed).filter("sampled")
        )

    expected_counts = {"large": 40_001, "size 8": 2} | {
        f"size {size}": 1 for size in range(3, 8)
    }
    assert Counter(stratum for stratum, _, _ in sample_rows(df)) == expected_counts
    assert sample_rows(df) == sample_rows(df.repartition(3))
    assert sample_rows(df) != sample_rows(df, seed=2)


def test_kmeans_converges_to_same_centroids_after_repartitioning(spark):
    points = np.random.default_rng(0).exponential(size=(300, 2)) * [50, 1]
    df = create_local_df(spark, points.tolist(), "x double, y double")
    centroids = fit_centres(df, ["x", "y"], 4, seed=42)
    assert centroids == fit_centres(df.repartition(3), ["x", "y"], 4, seed=42)

    assignments = np.linalg.norm(points[:, None] - np.array(centroids), axis=2).argmin(
        axis=1
    )
    assert np.allclose(
        [points[assignments == cluster].mean(axis=0) for cluster in range(4)], centroids
    )


@pytest.mark.parametrize("values", [[], [0.1] * 3, [0.1] * 3 + [0.7] * 7])
def test_kmeans_caps_cluster_count_at_distinct_points(spark, values):
    centroids = fit_centres(
        create_local_df(spark, zip(values), "x double"), ["x"], 4, seed=42
    )
    assert centroids == sorted({(value,) for value in values}, reverse=True)


@pytest.mark.parametrize("collected_gradients", [32, 1])
def test_logistic_regression_matches_mllib(spark, monkeypatch, collected_gradients):
    monkeypatch.setattr(logistic, "MAX_COLLECTED_GRADIENTS", collected_gradients)
    monkeypatch.setattr(logistic, "MIN_BYTES_PER_TASK", 1)
    rng, records = Random(0), []
    for label in rng.choices(range(3), k=120):
        indices = sorted({label, *rng.sample(range(6), 2)})
        records.append((label, 1.0 + label, indices, [rng.random() for _ in indices]))

    schema = "label int, weight double, indices array<int>, values array<double>"
    coefficients = logistic.fit_logistic(
        create_local_df(spark, records, schema), 3, 6, 2.0, 100, 1e-10
    )

    mllib_rows = [
        (label, weight, Vectors.sparse(6, *entries))
        for label, weight, *entries in records
    ]
    reg_param = 2.0 / sum(weight for _, weight, _ in mllib_rows)
    mllib_model = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False, tol=1e-10
    ).fit(spark.createDataFrame(mllib_rows, ["label", "weight", "features"]))
    assert np.allclose(
        coefficients[:, :-1], mllib_model.coefficientMatrix.toArray(), atol=1e-3
    )
    assert np.allclose(
        coefficients[:, -1], mllib_model.interceptVector.toArray(), atol=1e-3
    )


@pytest.mark.parametrize("gradients_per_sum", [2, 128])
def test_each_training_pass_collects_one_gradient(
    spark, monkeypatch, gradients_per_sum
):
    train_df = spark.range(80, numPartitions=8).selectExpr(
        "int(id % 2) AS label",
        "1D AS weight",
        "array(int(id % 4)) AS indices",
        "array(1D) values",
    )
    single_task_coefficients = logistic.fit_logistic(train_df, 2, 4, 1.0, 2)
    original_collect = type(train_df).collect
    collect_results = []

    def collect_spy(df) -> list:
        collect_results.append(original_collect(df))
        return collect_results[-1]

    monkeypatch.setattr(type(train_df), "collect", collect_spy)
    monkeypatch.setattr(logistic, "MIN_BYTES_PER_TASK", 1)
    monkeypatch.setattr(logistic, "GRADIENTS_PER_SUM", gradients_per_sum)
    assert np.allclose(
        logistic.fit_logistic(train_df, 2, 4, 1.0, 2), single_task_coefficients
    )
    assert set(map(len, collect_results)) == {1}


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(
            spark, ["inside"], lambda label: materialize(spark.range(3), label)
        )
        assert get_first_file(scoped_dfs["inside"]).exists()
    assert not get_first_file(scoped_dfs["inside"]).exists()
    assert get_first_file(unscoped_df).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "anything")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            [0, 1, 2],
            lambda size: results.append(2 // spark.range(size).count()),
        )
    assert sorted(results) == [1, 2]


def test_hot_keys_are_cached_per_snapshot(spark, skewed, no_broadcasts, tmp_path):
    skewed.write.parquet(path := str(tmp_path / "table"))
    initial_keys = hot_keys(spark.read.parquet(path), "key")
    assert hot_keys(spark.read.parquet(path), "key") is initial_keys
    skewed.withColumn("key", lit(-1).cast("long")).write.parquet(path, mode="append")
    assert hot_keys(spark.read.parquet(path), "key") == [-1, *initial_keys]


def test_materialize_deletes_replaced_table(spark):
    old_df = materialize(spark.range(3), "state")
    old_file = Path(urlparse(old_df.inputFiles()[0]).path)
    new_df = materialize(old_df.filter("id > 0"), "state", replacing=old_df)
    assert not old_file.exists() and rows(new_df) == [(1,), (2,)]
