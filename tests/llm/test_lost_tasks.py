"""Tests that operators that assign row IDs or count as a side effect stay correct when each input task fails once."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from skyledger.llm import lm_scoring
from skyledger.llm.near_duplicates import cluster_near_duplicates
from skyledger.llm.top_k import top_k
from skyledger.runtime import create_literal_df
from tests.llm.samples import documents, random_words


def inject_task_failure(df: DataFrame) -> DataFrame:
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_near_duplicate_clusters_are_correct_after_retry_without_broadcast(
    spark, tiny_limits
):
    original, unrelated = (" ".join(random_words(80, seed)) for seed in (1, 2))
    df = inject_task_failure(
        documents(spark, [unrelated, original, f"{original} more", original, None])
    )
    clusters_df = cluster_near_duplicates(df).select("doc_id", "class_id", "class_size")
    assert sorted(clusters_df.collect()) == [
        (0, 0, 1),
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
    ]


def test_language_model_counts_are_correct_after_retry(spark):
    model = lm_scoring.train(
        inject_task_failure(documents(spark, ["a b a", "b c", None])),
        classes=2,
        stages=[(1.0, 0.01)],
    )
    assert (model.texts, model.tokens, model.distinct_tokens) == (3, 8, 4)
    assert sorted(model.counts.collect()) == [("a", 2), ("b", 2), ("c", 1)]


def test_top_k_is_correct_after_retry(spark):
    vectors_df = create_literal_df(
        spark,
        [(1, [1, 0]), (2, [2, 1]), (3, [0, 5])],
        "vec_id long, vector array<long>",
    )
    result_df = top_k(
        inject_task_failure(vectors_df), inject_task_failure(vectors_df), 1
    )
    assert sorted(result_df.collect()) == [(1, 1, 2, 2), (2, 1, 3, 5), (3, 1, 2, 5)]
