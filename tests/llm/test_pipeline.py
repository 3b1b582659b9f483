from random import Random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from patentloom.llm.corpus import fingerprint_corpus, read_corpus_table
from patentloom.llm.stages import run_stages
from patentloom.operators.actions import create_local_df
from tests.llm.support import documents, apply_random_edits, prose
from tests.support import rows

CLEAN_DOC_COUNT = 60


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    random = Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    languages = ["aa", "bb"] * (CLEAN_DOC_COUNT // 2)
    clean_records = [
        (n, prose(random, 150, language), language)
        for n, language in enumerate(languages)
    ]
    benchmark_text = prose(random, 30)
    records = [
        *clean_records,
        *[(100, None, "aa"), (101, "", None), (102, "12 34", "bb")],
        (103, "Совсем другой язык", None),
        *[clean_records[0], (200, *clean_records[1][1:])],
        (300, apply_random_edits(random, clean_records[2][1], 1), "aa"),
        (400, f"{prose(random, 40_000)} {benchmark_text}", "aa"),
        (None, prose(random, 100), None),
    ]
    docs_df = create_local_df(spark, records, "doc_id long, text string, lang string")
    colliding_cols = (
        "score",
        "rejected",
        "hash",
        "kept",
        "contaminated",
        "token_ids",
        "row",
    )
    docs_df = docs_df.withColumns(dict.fromkeys(colliding_cols, lit("mine")))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_local_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, corpus_dir, tmp_path):
    tokens_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_ids_by_stage = ([100, 101, 102, 103], [0, 200], [300], [400])
    for stage_dir, ids in zip(
        sorted(tmp_path.glob("*/attempt-*")), dropped_ids_by_stage
    ):
        output_df = spark.read.parquet(str(stage_dir))
        assert output_df.schema == input_df.schema
        assert rows(input_df.exceptAll(output_df).select("doc_id")) == [
            (doc_id,) for doc_id in ids
        ]
        input_df = output_df
    expected = [(doc_id, True) for doc_id in (*range(CLEAN_DOC_COUNT), None)]
    assert rows(tokens_df.select("doc_id", "round_trip_ok")) == expected


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_raw_and_empty_input(spark, corpus_dir, stage):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert (
        CLEAN_DOC_COUNT < stage(spark, docs_df, corpus_dir).count() <= docs_df.count()
    )
    assert stage(spark, docs_df.limit(0), corpus_dir).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    calls = []

    def make_stage(name: str, condition: str):
        return name, lambda _, df, __: calls.append(name) or df.filter(condition)

    docs_df = documents(spark, "abc")
    first_stage = make_stage("first", "doc_id > 0")
    with pytest.raises(Exception, match="lost"):
        run_stages(
            [first_stage, make_stage("second", "raise_error('lost') IS NULL")],
            docs_df,
            "",
            str(tmp_path),
        )
    result_df = run_stages(
        [first_stage, make_stage("second", "doc_id < 2")], docs_df, "", str(tmp_path)
    )
    assert (rows(result_df), calls) == ([(1, "b")], ["first", "second", "second"])


def test_stale_checkpoints_are_not_reused(spark, tmp_path):
    calls, data_dir = [], str(tmp_path)

    def run_pipeline(*stage_names: str) -> list[tuple]:
        stages = [
            (n, lambda _, df, __, n=n: calls.append(n) or df) for n in stage_names
        ]
        docs_df = read_corpus_table(spark, data_dir, "documents")
        fingerprint = fingerprint_corpus(spark, data_dir, "documents")
        return rows(
            run_stages(
                stages, docs_df, data_dir, f"{data_dir}/stages", fingerprint
            ).select("text")
        )

    documents(spark, "a").write.parquet(f"{data_dir}/documents.parquet")
    assert run_pipeline("first", "last") == run_pipeline("first", "last") == [("a",)]
    assert calls == ["first", "last"]
    documents(spark, "b").write.parquet(f"{data_dir}/documents.parquet", mode="append")
    assert (
        run_pipeline("first", "last")
        == run_pipeline("other", "last")
        == [("a",), ("b",)]
    )
    assert calls[2:] == ["first", "last", "other", "last"]
