"""Tests that histogram-based top-k selection exactly matches a full sort of the scores."""

import math
import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.queries import nearest_embeddings
from skyledger.llm.queries_sql import NEAREST_EMBEDDINGS
from skyledger.llm.top_k import quantize, top_k
from skyledger.runtime import create_literal_df
from tests.comparing import assert_matches_sql
from tests.llm.samples import sample_dir

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, vector in queries:
        scores = [
            (-sum(a * b for a, b in zip(vector, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("largest, bins", [(3, 4), (600_000_000, 64)])
def test_matches_brute_force_across_tiles_with_ties_and_skew(spark, largest, bins):
    rng = random.Random(largest)
    rows = [
        (
            vec_id,
            (
                [rng.randint(-largest, largest) for _ in range(4)]
                if vec_id % 3
                else [largest] * 4
            ),
        )
        for vec_id in range(150)
    ]
    rows += [rows[0], rows[7], (200, []), (201, [1]), (202, [0, 0, 0, 0, 9])]
    query_rows = [*rows[:40], *rows[-5:]]
    candidates_df = create_literal_df(spark, rows, SCHEMA).withColumns(
        {"row": F.lit(0), "score": F.lit("x"), "id": F.lit(1)}
    )
    result_df = top_k(
        create_literal_df(spark, query_rows, SCHEMA),
        candidates_df,
        6,
        block_rows=32,
        bins=bins,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(query_rows, rows, 6)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 3),
    ]
    vectors_df = create_literal_df(
        spark, rows, "vec_id long, v array<float>"
    ).withColumn("vector", quantize(F.col("v")))
    assert sorted(top_k(vectors_df, vectors_df, 5).collect()) == [
        (1, 1, 2, 127 * 256),
        (2, 1, 1, 127 * 256),
    ]


def test_allows_self_match_when_exclude_own_id_is_false(spark):
    vectors_df = create_literal_df(spark, [(1, [2]), (2, [1])], SCHEMA)
    assert sorted(top_k(vectors_df, vectors_df, 1, exclude_own_id=False).collect()) == [
        (1, 1, 1, 4),
        (2, 1, 1, 2),
    ]


def test_empty_inputs_return_no_rows(spark):
    empty_df = create_literal_df(spark, [], SCHEMA)
    single_row_df = create_literal_df(spark, [(1, [1])], SCHEMA)
    assert (
        top_k(empty_df, single_row_df, 3).collect()
        == top_k(single_row_df, empty_df, 3).collect()
        == []
    )


def test_query_matches_reference_sql(spark):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir()), NEAREST_EMBEDDINGS, sample_dir()
    )
