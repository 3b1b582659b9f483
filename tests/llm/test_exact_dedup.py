import pytest
from pyspark.sql.functions import col, length, lit, when

from patentloom.llm import queries, sql
from patentloom.llm.exact_dedup import copy_groups, drop_exact_duplicates, md5_bytes
from tests.llm.support import documents, make_documents_df
from tests.support import assert_matches_sql, assert_rows_equal, get_query_plan, rows

LONG_TEXT = "long " * 400_000
RECORDS = [
    *[(1, "a"), (2, "A"), (3, "a"), (3, "a"), (4, "a "), (5, None), (6, "")],
    *[
        (7, LONG_TEXT + "x"),
        (8, LONG_TEXT + "y"),
        (9, LONG_TEXT + "x"),
        (None, "a"),
        (None, "b"),
    ],
]
parametrize_hashes = pytest.mark.parametrize(
    "content_hash", [md5_bytes, length], ids=["md5", "colliding"]
)


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.exact_copies(spark, sample_dir)
    assert not [
        marker
        for marker in ("Python", "Arrow", "Pandas")
        if marker in get_query_plan(result_df)
    ]
    assert_matches_sql(result_df, sample_dir, sql.EXACT_COPIES)


@parametrize_hashes
def test_groups_by_exact_content_despite_hash_collisions(
    spark, no_broadcasts, content_hash
):
    assert_rows_equal(
        copy_groups(make_documents_df(spark, RECORDS), content_hash=content_hash),
        [
            *[(1, 1, 4, True), (3, 1, 4, False), (3, 1, 4, False), (None, 1, 4, False)],
            *[(2, 2, 1, True), (4, 4, 1, True), (5, 5, 2, True), (6, 5, 2, False)],
            *[
                (7, 7, 2, True),
                (8, 8, 1, True),
                (9, 7, 2, False),
                (None, None, 1, True),
            ],
        ],
    )


@parametrize_hashes
@pytest.mark.parametrize(
    ("keep", "ids"),
    [("smallest", [1, 2, 4, 5, 7, 8, None]), ("largest", [2, 3, 4, 6, 8, 9, None])],
)
def test_deduplicates_by_text_and_preserves_columns(spark, content_hash, keep, ids):
    extra_cols = {name: lit(name) for name in ("hash", "row", "id", "count", "a.b")}
    docs_df = make_documents_df(spark, RECORDS).withColumns(extra_cols)
    deduped_df = drop_exact_duplicates(docs_df, keep=keep, content_hash=content_hash)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df.drop("text")) == [(doc_id, *extra_cols) for doc_id in ids]


def test_handles_skewed_duplicate_groups(spark, no_broadcasts):
    text_col = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    docs_df = spark.range(30_000).select(
        col("id").alias("doc_id"), text_col.alias("text"), "id"
    )
    groups_df = copy_groups(docs_df.withColumn("kept", lit("other")), keep="largest")
    assert rows(groups_df.groupBy("group_size", "kept").count()) == [
        (1, True, 20_000),
        (10_000, False, 9999),
        (10_000, True, 1),
    ]


def test_handles_empty_input(spark):
    assert copy_groups(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
