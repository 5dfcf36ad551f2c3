"""Tests the forward algorithm against brute-force segmentation, and language prediction on held-out documents."""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import language_id, queries
from skyledger.llm.piece_lattice import SEGMENT_BYTES, Lattice, PieceTrie
from skyledger.llm.tables import read_table
from skyledger.llm.vocabularies import resolve_tokenizer_path
from skyledger.runtime import create_literal_df
from tests.llm.samples import documents, sample_dir
from tests.plans import get_physical_plan

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"abab",
    b"aa",
    "é".encode(),
    "béa".encode(),
]
WORDS = ["a", "abab", "aababa", "xbéab", "aaaaaaa"]
VOCABULARY_PATH = resolve_tokenizer_path(queries.LANGUAGE_VOCAB_FILE)
LABELLED_SCHEMA = "text string, lang string"


def iter_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("the weather is thick with thunder", "en"),
        ("das Wetter ist schön und kühl", "de"),
        ("天気は晴れです", "ja"),
    ]
    edge_case_rows = [(None, "fr"), ("123 !!", "fr"), ("unlabelled", None), rows[0]]
    return language_id.fit(
        create_literal_df(spark, rows + edge_case_rows, LABELLED_SCHEMA),
        VOCABULARY_PATH,
    )


def test_likelihoods_and_expected_counts_match_brute_force():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(PieceTrie(PIECES), pa.array(["skipped", *WORDS])[1:])
    counts = np.zeros(len(PIECES))
    for index, word in enumerate(WORDS):
        paths = list(iter_segmentations(word.encode()))
        weights = np.array([probabilities[path].prod(axis=0) for path in paths])
        assert lattice.log_likelihoods(probabilities)[index] == pytest.approx(
            np.log(weights.sum(axis=0))
        )
        for path, weight in zip(paths, weights[:, 0] / weights[:, 0].sum()):
            np.add.at(counts, path, weight * index)
    assert lattice.expected_counts(
        probabilities[:, 0], np.arange(len(WORDS))
    ) == pytest.approx(counts)


@pytest.mark.parametrize("probability", [1e-8, 1.0])
def test_long_word_does_not_underflow_or_overflow(probability):
    length = 100 * SEGMENT_BYTES + 3
    lattice = Lattice(PieceTrie(PIECES), pa.array(["z" * length]))
    actual = lattice.log_likelihoods(np.full((len(PIECES), 1), probability))
    assert actual[0, 0] == pytest.approx(length * math.log(probability), abs=1e-6)


def test_predicts_language_of_held_out_documents(spark):
    predictions_df = queries.predicted_languages(spark, sample_dir("sf0.01"))
    held_out_df = predictions_df.filter("held_out").join(
        read_table(spark, sample_dir("sf0.01"), "documents"), "doc_id"
    )
    assert held_out_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97
    assert held_out_df.filter(
        "n_chars > 100 AND lang_pred != 'und' AND score < 0.5"
    ).isEmpty()
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_handles_edge_case_texts_and_does_not_truncate_long_text(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12 + ½ = ?́",
        "THUNDER!!",
        "晴れ",
        "the thunder " * 5000 + "schön kühl " * 30_000,
        "шум",
    ]
    rows = sorted(
        language_id.identify_language(
            documents(spark, texts).withColumn("score", F.lit("stale")), model
        ).collect()
    )
    assert model.languages == ("de", "en", "ja")
    assert [row.lang_pred for row in rows[:-1]] == ["und"] * 4 + ["en", "ja", "de"]
    assert [round(row.score) for row in rows[:-1]] == [0] * 4 + [1] * 3
    assert rows[-1].lang_pred in model.languages


def test_filter_drops_unknown_language_but_keeps_text_with_foreign_quotation(
    spark, model
):
    foreign_text = "сегодня ночью ожидается сильный ветер и гроза"
    texts = [foreign_text, f"{'the weather is thick with thunder ' * 3} {foreign_text}"]
    assert language_id.filter_by_language_score(
        documents(spark, texts), model
    ).collect() == [(1, texts[1])]
    [label], [score] = model.predict(pa.array([foreign_text]))
    assert label in model.languages and score < 0.001


def test_filter_keeps_rows_unchanged_and_evaluates_udf_once(spark, model):
    rows = [
        (1, "thunder", 0.0, "x"),
        (1, "thunder", 0.0, "x"),
        (None, "kühl", None, None),
        (2, None, 1.0, "en"),
    ]
    filtered_df = language_id.filter_by_language_score(
        create_literal_df(spark, rows, "id int, text string, score double, row string"),
        model,
    )
    assert Counter(map(tuple, filtered_df.collect())) == Counter(rows[:3])
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_handles_empty_inputs(spark, model):
    empty_model = language_id.fit(
        create_literal_df(spark, [], LABELLED_SCHEMA), VOCABULARY_PATH
    )
    assert language_id.identify_language(
        documents(spark, ["word"]), empty_model
    ).collect() == [(0, "word", "und", 0.0)]
    assert language_id.identify_language(documents(spark, []), model).collect() == []
    assert language_id.filter_by_language_score(
        documents(spark, ["word", "1", None]), empty_model
    ).collect() == [(0, "word")]
