"""Tests that signatures estimate weighted Jaccard similarity and that clusters match an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import darts, near_duplicates
from skyledger.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from skyledger.runtime import create_literal_df
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_words


def shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_classes(texts: list[str | None]) -> list[int]:
    counts, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        intersection = sum(
            min(counts[i][shingle], counts[j][shingle])
            for shingle in counts[i].keys() & counts[j].keys()
        )
        if intersection / (counts[i].total() + counts[j].total() - intersection) >= 0.8:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edit_indices = rng.sample(range(len(words)), n_edits)
    return [
        f"edit{rng.random()}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    "elements, scale", [(1, 0.01), (3, 1.0), (40, 500.0), (3000, 2.0)]
)
def test_signature_match_rate_estimates_weighted_jaccard(elements, scale):
    weights = np.random.default_rng(elements).exponential(scale, (2, elements))
    ids = np.tile(darts.mix64(np.arange(elements, dtype=np.uint64)), 2)
    left, right = darts.compute_signatures(
        darts.WeightedSets(np.repeat([0, 1], elements), ids, weights.ravel()), 4096
    )
    assert np.mean(left == right) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signatures_are_complete_and_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(length, length) * 2) for length in range(200)),
    ]
    batched = darts.compute_signatures(
        darts.build_weighted_shingles(pa.array(texts), 5), 32
    )
    unbatched = [
        darts.compute_signatures(
            darts.build_weighted_shingles(pa.array([text], pa.string()), 5), 32
        )[0]
        for text in texts
    ]
    assert (batched % 32 == np.arange(32)).all() and (batched == unbatched).all()


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FIRST_TRIALS", 2)
    rng = random.Random(1)
    original = random_words(120, 1)
    passage = random_words(60, 2)
    variants = [apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(90)]
    edit_chain = [random_words(100, 3)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    shared_prefix_docs = [
        passage + random_words(rng.randint(3, 40), seed) for seed in range(10, 70)
    ]
    single_edit_docs = [
        apply_random_edits(words, 1, rng)
        for words in [*shared_prefix_docs[:20], *variants[:20]]
    ]
    long_doc = random_words(30_000, 4)
    other_docs = [
        passage[:9] * 10,
        passage[:9] * 11,
        passage[:9] * 30,
        long_doc,
        long_doc[:26_000],
        long_doc[:15_000] + long_doc[::-2],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "PLAIN\nwords",
        *(
            " ".join(words)
            for words in [
                *variants,
                *edit_chain,
                *shared_prefix_docs,
                *single_edit_docs,
                *other_docs,
            ]
        ),
    ]
    rng.shuffle(texts)

    actual = sorted(cluster_near_duplicates(documents(spark, texts)).collect())
    expected = brute_force_classes(texts)
    assert [row.class_id for row in actual] == expected
    assert [row.class_size for row in actual] == [
        expected.count(label) for label in expected
    ]
    assert [row.doc_id for row in actual if row.is_first] == sorted(set(expected))


def test_large_cluster_and_shared_prefix_need_few_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    original = random_words(150, 1)
    passage = random_words(60, 2)
    pair_counts = []
    variants = [
        apply_random_edits(original, 6 if i % 10 == 0 else 1, rng) for i in range(600)
    ]
    shared_prefix_docs = [passage + random_words(20, seed) for seed in range(10, 610)]
    original_compare = near_duplicates._compare
    monkeypatch.setattr(
        near_duplicates,
        "_compare",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_compare(pairs, *args),
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, [" ".join(words) for words in variants + shared_prefix_docs])
    )
    assert Counter(row.class_size for row in clusters_df.collect()) == {
        540: 540,
        1: 660,
    }
    assert sum(pair_counts) < 8 * 1200


def test_keeps_one_row_per_cluster_regardless_of_ids_and_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "other"),
        (None, "a b"),
        (None, "third"),
        (None, "third"),
        (5, None),
    ]
    conflicting_columns = {
        name: F.lit(7)
        for name in ("class_id", "is_first", "key", "row", "id", "with.dot")
    }
    df = create_literal_df(
        spark, [*rows, (6, "")], "doc_id long, text string"
    ).withColumns(conflicting_columns)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [(1, "a b"), (2, "other"), (None, "third"), (5, None)]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, *[7] * 6) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
