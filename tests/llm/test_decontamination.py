"""Tests that contamination detection, which runs no Python on executors, matches a brute-force sliding window."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    join_within_hamming_radius,
)
from skyledger.runtime import create_literal_df
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_words

# Synthetic benchmark items.
ITEMS = [
    *(random_words(length, length) for length in (5, 9, 14, 33, 34, 60, 200)),
    random_words(4, 1) * 8,
]
SCHEMA = "item_id long, text string"


def shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").upper().lower())
    return [tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))]


def best_similarity(text: str | None, item: list[str]) -> float:
    text_shingles = shingles(text)
    item_counts = Counter(shingles(" ".join(item)))
    starts = [
        start for start, shingle in enumerate(text_shingles) if shingle in item_counts
    ]
    return max(
        [
            (Counter(text_shingles[i : i + item_counts.total()]) & item_counts).total()
            / item_counts.total()
            for i in starts
        ],
        default=0,
    )


def test_flags_match_brute_force_for_copies_edits_and_fragments(spark):
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for item in ITEMS:
        middle = len(item) // 2
        variants = [
            item,
            [f"{word.upper()}!!" for word in item],
            item[:middle] + ["changed"] + item[middle + 1 :],
            item[:middle] + ["inserted"] + item[middle:],
            item[: len(item) * 9 // 10],
            item[:middle] * 2,
            item[:middle] + random_words(300, 7) + item[middle - 4 :],
            item[::-1],
        ]
        for words in variants:
            prefix, suffix = (
                random_words(rng.randint(0, 90), rng.randint(1000, 9999))
                for _ in range(2)
            )
            texts += [" ".join(words), " ".join(prefix + words + suffix)]
    texts.append(" ".join(ITEMS[3] + random_words(50_000, 8) + ITEMS[2]))

    benchmark_df = create_literal_df(spark, enumerate(map(" ".join, ITEMS)), SCHEMA)
    for text, row in zip(
        texts,
        sorted(flag_contamination(documents(spark, texts), benchmark_df).collect()),
        strict=True,
    ):
        scores = [best_similarity(text, item) for item in ITEMS]
        n_matches = sum(score >= 0.8 for score in scores)
        assert row[2:] == (
            (True, n_matches, scores.index(max(scores)), max(scores))
            if n_matches
            else (False, 0, None, None)
        )


@pytest.mark.parametrize("radius, blocks", [(3, 4), (17, 6)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius, blocks):
    def to_signed_int64(bits: int) -> int:
        return bits - (bits >> 63 << 64)

    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        bits ^ sum(1 << bit for bit in rng.sample(range(64), flips))
        for bits in indexed
        for flips in range(22)
    ]
    dfs = [
        create_literal_df(
            spark,
            [(0, n, to_signed_int64(bits)) for n, bits in enumerate(fingerprints)],
            f"g int, {name} int, fingerprint long",
        )
        for name, fingerprints in (("probe", probes), ("item", indexed))
    ]
    expected = [
        (p, i)
        for p, probe in enumerate(probes)
        for i, item in enumerate(indexed)
        if (probe ^ item).bit_count() <= radius
    ]
    assert (
        sorted(
            join_within_hamming_radius(*dfs, "g", radius, blocks)
            .select("probe", "item")
            .collect()
        )
        == expected
    )


def test_handles_edge_cases_when_benchmark_is_too_large_to_broadcast(
    spark, tiny_limits
):
    leaked_text = "die straße ist heute ganz leer"
    benchmark_df = create_literal_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, "Yes"),
            (6, leaked_text),
            (5, leaked_text),
            (None, leaked_text),
        ],
        SCHEMA,
    )
    rows = [
        (1, f"so {leaked_text.upper()}"),
        (1, "yes it is clean"),
        (None, "yes."),
        (None, None),
        (2, ""),
        (2, ""),
        (3, "?!"),
    ]
    df = create_literal_df(spark, rows, "doc_id long, text string")
    df = df.withColumns(
        {name: F.lit(True) for name in ("contaminated", "key", "row", "item_id")}
    )
    clean_df = drop_contaminated(df, benchmark_df)
    assert clean_df.columns == df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        [rows[1], *rows[3:]]
    )
    flagged_df = flag_contamination(df, benchmark_df).filter("contaminated")
    assert sorted(flagged_df.select("item_id", "n_items").collect()) == [(4, 1), (5, 1)]


def test_handles_empty_inputs(spark):
    assert drop_contaminated(
        documents(spark, ["kept"]), create_literal_df(spark, [], SCHEMA)
    ).collect() == [(0, "kept")]
    assert (
        flag_contamination(
            documents(spark, []), create_literal_df(spark, [(1, "a b c")], SCHEMA)
        ).collect()
        == []
    )
