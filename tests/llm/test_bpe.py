"""Tests that tree-reduction BPE encoding matches tiktoken regardless of where a text is split."""

import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm import bpe, queries
from skyledger.llm.tables import read_table
from skyledger.llm.vocabularies import SPLIT_PATTERN, read_ranks, resolve_tokenizer_path
from skyledger.runtime import create_literal_df
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_words, sample_dir
from tests.plans import get_physical_plan

RANKS_PATH = resolve_tokenizer_path(queries.BPE_RANKS_FILE)
RANKS = read_ranks(RANKS_PATH)
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=RANKS, special_tokens={}
)
CODEC = bpe.BytePairCodec(RANKS)

FRAGMENTS = [
    *"'stlrevmd \n\t01.=é東👩 \x1c",
    "aaaa",
    "    ",
    "tion",
    "====",
    "000",
    "'ll",
    "\n\n",
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@settings(max_examples=1500, deadline=None, database=None)
@given(edge_case_texts, edge_case_texts, edge_case_texts)
def test_join_is_associative_and_matches_full_text_encoding(first, second, third):
    join = CODEC.join
    left, middle, right = map(CODEC.merges.encode, (first, second, third))
    expected = REFERENCE_ENCODING.encode_ordinary(first + second + third)
    assert (
        list(join(join(left, middle), right))
        == list(join(left, join(middle, right)))
        == expected
    )


@pytest.mark.parametrize("leaf_size", [1, 7, 2048])
def test_encoding_is_independent_of_leaf_size(leaf_size):
    rng = random.Random(leaf_size)
    texts = [
        "".join(rng.choices(rng.sample(FRAGMENTS, 4), k=rng.randint(0, 40)))
        for _ in range(600)
    ]
    encodings = bpe.BytePairCodec(RANKS, leaf_size).encode(texts)
    assert list(map(list, encodings)) == list(
        map(REFERENCE_ENCODING.encode_ordinary, texts)
    )


def test_encodes_batch_of_empty_texts():
    assert list(map(list, CODEC.encode(["", ""]))) == [[], []]


def test_join_inside_long_word_reencodes_only_small_window(monkeypatch):
    codec = bpe.BytePairCodec(RANKS)
    word = "".join(random_words(4000, 1))
    windows = []
    left, right = codec.encode([word[:9000], word[9000:]])
    original_encode = codec.merges.encode
    monkeypatch.setattr(
        codec.merges,
        "encode",
        lambda text: windows.append(text) or original_encode(text),
    )
    assert list(codec.join(left, right)) == REFERENCE_ENCODING.encode_ordinary(word)
    assert max(map(len, windows)) < 100


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(60_000, 2))]
    df = documents(spark, texts).withColumns(
        {"token_ids": F.lit("stale"), "decoded": F.lit(1), "ids": F.lit(2)}
    )
    decoded_df = bpe.decode(
        bpe.encode(df, RANKS_PATH, leaf_size=37), RANKS_PATH, leaf_size=5
    )
    assert decoded_df.columns == df.columns
    for text, row in zip(texts, sorted(decoded_df.collect()), strict=True):
        assert row.token_ids == REFERENCE_ENCODING.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()


def test_encode_and_verify_evaluates_udf_once(spark):
    df = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"token_ids": F.lit("stale"), "round_trip": F.lit(1)}
    )
    verified_df = bpe.encode_and_verify(df, RANKS_PATH, leaf_size=37).filter(
        "round_trip"
    )
    assert get_physical_plan(verified_df).count(") ArrowEvalPython") == 1
    expected = [
        (doc_id, text, REFERENCE_ENCODING.encode_ordinary(text or ""), True)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert sorted(verified_df.collect()) == expected


def test_invalid_token_ids_decode_to_null(spark):
    df = create_literal_df(
        spark,
        enumerate([None, [None], [-1], [99_999], [], [64]]),
        "n int, token_ids array<int>",
    )
    assert [row.decoded for row in sorted(bpe.decode(df, RANKS_PATH).collect())] == [
        *[None] * 4,
        b"",
        b"a",
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), RANKS_PATH), RANKS_PATH).collect()
        == []
    )


def test_query_encodes_each_document_once_without_shuffle(spark):
    result_df = queries.bpe_round_trip(spark, sample_dir())
    expected = []
    for row in read_table(spark, sample_dir(), "documents").collect():
        ids = REFERENCE_ENCODING.encode_ordinary(row.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("token_ids(text") == 1
    )
    assert sorted(result_df.collect()) == sorted(expected)
