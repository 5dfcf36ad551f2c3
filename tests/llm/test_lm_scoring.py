"""Tests GRU gradients, likelihoods and token counts, and that the model outperforms the unigram baseline."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import gru, lm_scoring, queries
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_words, sample_dir

SIDE, HIDDEN, END = 3, 4, 0


def random_weights() -> gru.Weights:
    sample_normal = np.random.default_rng(1).normal
    return {
        name: sample_normal(0, 0.7, values.shape)
        for name, values in gru.init_weights(np.ones((SIDE, SIDE)), HIDDEN).items()
    }


def compute_reference_score(weights: gru.Weights, symbols: list[int]) -> float:
    state, log_likelihood = np.zeros(HIDDEN), 0.0
    for prev_symbol, symbol in zip([END, *symbols], symbols):
        input_proj = (
            weights["input"] @ weights["embedding"][prev_symbol]
            + weights["gate_bias"][:, 0]
        ).reshape(3, -1)
        hidden_proj = (weights["recurrent"] @ state).reshape(3, -1)
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, SIDE)
        class_scores = np.exp(weights["classes"] @ state + weights["class_bias"][:, 0])
        member_scores = np.exp(
            weights["members"][class_id] @ state
            + weights["member_bias"][class_id, :, 0]
        )
        log_likelihood += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[member_id]
            / member_scores.sum()
        )
    return log_likelihood


def tokens(text: str | None) -> list[bytes | None]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def test_gradients_match_finite_differences():
    weights = random_weights()
    rng = np.random.default_rng(2)
    inputs, targets = rng.integers(0, SIDE * SIDE, (2, 6, 3))
    window = inputs, targets, (inputs != END) * 1.0, rng.normal(0, 0.5, (HIDDEN, 3))
    loss, gradients, _ = gru.compute_window_gradients(weights, *window)
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            assert (
                gru.compute_window_gradients(weights, *window)[0] - loss
            ) / 1e-6 == pytest.approx(gradients[name][index], abs=1e-4)
            values[index] -= 1e-6


@pytest.mark.parametrize("window_tokens", [1, 10, 4096])
def test_hidden_state_carries_across_windows(monkeypatch, window_tokens):
    monkeypatch.setattr(gru, "WINDOW_TOKENS", window_tokens)
    weights = random_weights()
    rng = np.random.default_rng(3)
    sequences = [
        [*rng.integers(1, SIDE * SIDE, length), END] for length in (7, 0, 300, 1, 40)
    ]
    actual = gru.log_likelihoods(
        weights,
        np.concatenate(sequences),
        np.array([len(sequence) for sequence in sequences]),
    )
    assert actual == pytest.approx(
        [compute_reference_score(weights, sequence) for sequence in sequences]
    )


def test_counts_and_base_score_match_brute_force(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "The the THE École école end other\x0bx\x0cx",
        " ".join(random_words(20_000, 1)),
    ]
    texts = [*train_texts, "never seen, plain", "É"]
    model = lm_scoring.train(documents(spark, train_texts), classes=8)
    conflicting_columns = {
        name: F.lit("x") for name in ("score", "row", "number", "rare", "a.b")
    }
    scored_df = lm_scoring.score(
        documents(spark, texts).withColumns(conflicting_columns), model
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    for text, row in zip(texts, sorted(scored_df.collect()), strict=True):
        token_counts = [counts[token] for token in tokens(text)]
        assert (row.n_tokens, row.n_known, row.rare) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            "x",
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((c + 1) / (counts.total() + len(counts) + 1))
                for c in token_counts
            )
        )
        assert -math.inf < row.score < 0


def test_untrained_model_is_unigram_distribution_over_full_vocabulary(spark):
    words = ["one"] * 9 + ["two"] * 5 + ["ábé", "ábcé", "ábcé", "x", "y", "z"]
    model = lm_scoring.train(documents(spark, [" ".join(words)]), classes=2, stages=())
    assert model.alphabet.names.to_pylist() == [
        lm_scoring.OTHER,
        "one",
        "tw o",
        lm_scoring.END,
    ]
    first_words = ["", *set(words), "twoo", "unseen"]
    end_score, *word_scores = (
        row.score
        for row in sorted(
            lm_scoring.score(documents(spark, first_words), model).collect()
        )
    )
    assert 10**end_score + sum(
        10 ** (score - end_score) for score in word_scores
    ) == pytest.approx(1, abs=0.002)


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out_df = queries.language_model_scores(spark, sample_dir()).filter("held_out")
    assert (
        held_out_df.agg(F.expr("sum(score - base_score) / sum(n_tokens)")).first()[0]
        > 0.2
    )


def test_handles_empty_inputs(spark):
    model = lm_scoring.train(documents(spark, []))
    [row] = lm_scoring.score(documents(spark, ["two words"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0) and row.score < 0
    assert lm_scoring.score(documents(spark, []).select("text"), model).collect() == []
