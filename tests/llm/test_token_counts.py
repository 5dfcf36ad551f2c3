"""Tests that token counts match tokenizing the full text, regardless of splitting and batching."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.tables import read_table
from skyledger.llm.token_counts import (
    batch_by_size,
    count_tokens,
    split_at_piece_boundaries,
)
from skyledger.llm.vocabularies import split_into_words, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_words, sample_dir
from tests.plans import get_physical_plan

TOKENIZER_PATH = resolve_tokenizer_path(queries.BPE_TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
EOS_TOKEN = "<|endoftext|>"


def ids(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=800, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*"'stl \n01.<|é東👩 \x1c", EOS_TOKEN]), max_size=30).map(
        "".join
    ),
    st.integers(1, 6),
)
def test_splitting_at_piece_boundaries_preserves_token_ids(text, part_chars):
    assert [
        token
        for part in split_at_piece_boundaries(text, part_chars, [EOS_TOKEN])
        for token in ids(part)
    ] == ids(text)
    plain_text = text.replace(EOS_TOKEN, "")
    assert [
        token
        for word in split_into_words(pa.array([plain_text]))[0].as_py()
        for token in ids(word)
    ] == ids(plain_text)


def test_splits_long_texts_and_batches_by_byte_size():
    assert (
        max(map(len, split_at_piece_boundaries(" ".join(random_words(5000, 1)), 100)))
        < 110
    )
    batches = batch_by_size(enumerate(["éé", "abcd", "x", "y" * 50, "z"]), 8)
    assert [[row_index for row_index, _ in batch] for batch in batches] == [
        [0, 1],
        [2],
        [3],
        [4],
    ]


@pytest.mark.parametrize("name", [queries.BPE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_counts_match_tokenizer_for_edge_case_and_long_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(30_000, 2))]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    df = documents(spark, texts).withColumn("n_tokens", F.lit("stale"))
    actual = sorted(
        count_tokens(
            df, resolve_tokenizer_path(name), part_chars=7, batch_bytes=300
        ).collect()
    )
    expected = [
        (len((text or "").encode()), len(ids(text, tokenizer))) for text in texts
    ]
    assert [(row.n_bytes, row.n_tokens) for row in actual] == expected


def test_sentencepiece_counts_are_independent_of_splitting(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    rng = random.Random(1)
    fragments = [*"ab é東1.\n▁👩", "the ", "  ", "<s>"]
    fuzz_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts = [*EDGE_CASE_TEXTS, *fuzz_texts, " ".join(random_words(30_000, 2))]
    model = SentencePieceProcessor(model_file=path)
    actual = sorted(
        count_tokens(
            documents(spark, texts), path, part_chars=1, batch_bytes=300
        ).collect()
    )
    assert [row.n_tokens for row in actual] == [
        len(model.encode(text or "")) for text in texts
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), TOKENIZER_PATH).collect() == []


def test_query_counts_tokens_for_each_document_without_shuffle(spark):
    result_df = queries.token_counts(spark, sample_dir())
    rows = read_table(spark, sample_dir(), "documents").collect()
    expected = [
        (
            row.doc_id,
            len(row.text.encode()),
            len(ids(row.text)),
            len(ids(row.text)) > 512,
        )
        for row in rows
    ]
    assert "Exchange" not in get_physical_plan(result_df)
    assert sorted(result_df.collect()) == sorted(expected)
