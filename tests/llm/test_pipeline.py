"""Tests that each stage of the corpus pipeline filters out only the expected rows."""

import pytest

import corpus_pipeline
from skyledger.llm.tables import TABLE_SCHEMAS
from skyledger.runtime import create_literal_df, materialize
from skyledger.sources.filesystem import FileSystem
from tests.llm.samples import random_words, sample_dir
from tests.llm.test_bpe import REFERENCE_ENCODING

SCHEMA = f"{TABLE_SCHEMAS['documents']}, score string, row string"


def run(spark, folder, documents: list[tuple], benchmark_items: list[str]):
    rows = [
        (doc_id, text, "en", None, None, "kept", "too") for doc_id, text in documents
    ]
    create_literal_df(spark, rows, SCHEMA).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_literal_df(
        spark, enumerate(benchmark_items), TABLE_SCHEMAS["benchmark"]
    ).write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_encodes_only_clean_deduplicated_documents(spark, tmp_path):
    # The documents and the benchmark item are synthetic.
    first, second, long_text, item = (
        " ".join(random_words(size, size)) for size in (100, 101, 30_000, 30)
    )
    valid_docs = [
        (1, first),
        (2, second),
        (3, long_text),
        (None, "a row without an id"),
    ]
    non_alphabetic_docs = [(4, None), (5, ""), (6, "1234 !!")]
    duplicate_docs = [(1, first), (7, first), (8, f"{second} and a little more")]
    contaminated_docs = [(9, f"{first[:300]} {item}"), (2, item.upper())]
    encoded_df = run(
        spark,
        tmp_path,
        valid_docs + non_alphabetic_docs + duplicate_docs + contaminated_docs,
        [item],
    )

    result_df = encoded_df.select(
        "doc_id", "token_ids", "round_trip", "score", "row"
    ).orderBy(encoded_df.doc_id.asc_nulls_last())
    assert result_df.collect() == [
        (doc_id, REFERENCE_ENCODING.encode_ordinary(text), True, "kept", "too")
        for doc_id, text in valid_docs
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert run(spark, tmp_path, [], []).collect() == []


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    intermediate_paths = []

    def first_stage(spark, docs, sf_dir):
        materialized_df = materialize(docs.filter("lang = 'de'"))
        intermediate_paths.append(materialized_df.inputFiles()[0])
        return materialized_df

    def run_with_filter(condition: str):
        stages = [
            ("first", first_stage),
            ("second", lambda spark, docs, sf_dir: docs.filter(condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(spark, sample_dir(), str(tmp_path))

    with pytest.raises(Exception, match="made-up stop"):
        run_with_filter("assert_true(text IS NULL, 'made-up stop') IS NULL")
    assert run_with_filter("true").select("lang").distinct().collect() == [("de",)]
    [intermediate_path] = intermediate_paths
    assert not FileSystem(spark, intermediate_path).exists(intermediate_path)
