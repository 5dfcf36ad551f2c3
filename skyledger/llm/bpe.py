"""Byte-level BPE as a tree reduction over a monoid.

Encodings form a monoid: the empty encoding is the identity, and ``join(encode(a), encode(b)) == encode(a + b)``.
A text can therefore be split anywhere, even inside a word, and each step encodes only one leaf or boundary window.
Decoding maps ``join`` to plain concatenation.
"""

from array import array
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.byte_merges import MergeTable
from skyledger.llm.vocabularies import (
    INSIDE_PIECE_PATTERN,
    PIECE_END_PATTERN,
    read_ranks,
)
from skyledger.llm.workers import (
    slice_by_bytes,
    to_list_array,
    prepare_workers,
    get_bytes_and_offsets,
    release_memory,
)

LEAF_SIZE = 2048
# Total size of the leaves encoded in one batch. Encoding uses about 20 times this much memory.
CHUNK_BYTES = 2 * 1024 * 1024
# Enough tokens to cover the three characters that the boundary patterns inspect.
CONTEXT_TOKENS = 12


def encode(
    df: DataFrame, ranks_path: str, text_col: str = "text", leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Tokenize each text in full using the ranks in a ``.tiktoken`` file and add the result as ``token_ids``.

    No special tokens are used. Null or empty texts produce an empty array, and rows are encoded independently,
    including duplicates. Merges of equal rank are applied left to right. Does not shuffle.
    """
    codec = _broadcast_codec(df.sparkSession, ranks_path, leaf_size)

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return _encode_batch(codec.value, texts)

    # Mark the UDF nondeterministic so Spark does not inline it and re-encode the text for every downstream use.
    return df.withColumn("token_ids", encode_udf.asNondeterministic()(text_col))


def decode(
    df: DataFrame,
    ranks_path: str,
    ids_col: str = "token_ids",
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column, which is null for a null array or any null or unknown ID."""
    codec = _broadcast_codec(df.sparkSession, ranks_path, leaf_size)

    @F.arrow_udf("binary")
    def decode_udf(encodings: pa.Array) -> pa.Array:
        return _decode_batch(codec.value, encodings)

    return df.withColumn("decoded", decode_udf(ids_col))


def encode_and_verify(
    df: DataFrame, ranks_path: str, text_col: str = "text", leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Like :func:`encode`, but also add ``round_trip``: whether the IDs decode to the text (null counts as empty).

    Both steps run in one UDF, because chaining :func:`encode` and :func:`decode` would use two Python workers per core.
    """
    codec = _broadcast_codec(df.sparkSession, ranks_path, leaf_size)

    @F.arrow_udf("token_ids array<int>, round_trip boolean")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        encodings = _encode_batch(codec.value, texts)
        matches_input = pc.equal(
            _decode_batch(codec.value, encodings), texts.fill_null("").cast(pa.binary())
        )
        return pa.StructArray.from_arrays(
            [encodings, matches_input], ["token_ids", "round_trip"]
        )

    verified_df = df.withColumn(
        "token_ids", round_trip_udf.asNondeterministic()(text_col)
    )
    return verified_df.withColumns(
        {name: F.col("token_ids")[name] for name in ("token_ids", "round_trip")}
    )


class BytePairCodec:
    """BPE codec for one vocabulary. Merging a token's bytes must yield that token, as in any BPE-trained vocabulary."""

    def __init__(self, ranks: dict[bytes, int], leaf_size: int = LEAF_SIZE):
        self.merges = MergeTable(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.token_table = pa.array(
            map(self.tokens.get, range(max(self.tokens) + 1)), pa.large_binary()
        )
        self.leaf_size = leaf_size

    def encode(self, texts: Sequence[str]) -> list[array]:
        """Split the texts into leaves, batch-encode all leaves, and tree-reduce them into token IDs per text."""
        leaves_by_text = [self._leaves(text) for text in texts]
        encoded = self._encode_leaves(
            pa.array(
                [leaf for leaves in leaves_by_text for leaf in leaves],
                pa.large_string(),
            )
        )
        return [
            self._reduce(list(islice(encoded, len(leaves))))
            for leaves in leaves_by_text
        ]

    def decode(self, ids: pa.Array) -> bytes:
        """Decode ``ids`` to bytes by recursively decoding each half and concatenating the results."""
        if len(ids) <= self.leaf_size:
            tokens = self.token_table.take(ids)
            if tokens.null_count:
                raise LookupError("An id is null or names no token")
            return get_bytes_and_offsets(tokens)[0].tobytes()
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: array, right: array) -> array:
        """Combine the encodings of two texts into the encoding of their concatenation.

        Re-encode a window around the boundary, doubling it on each side until the tokens beyond that side cannot
        change. A side is stable at a guaranteed piece boundary. It is also stable inside a piece if the window's
        outermost token is unchanged: a token sequence is a piece's encoding if and only if every adjacent pair
        encodes to itself, and in that case every pair was already adjacent in some encoding.
        """
        if not left or not right:
            return left + right
        lookbehind = lookahead = 1
        while True:
            start, at_piece_start = self._window_edge(left, len(left) - lookbehind, -1)
            end, at_piece_end = self._window_edge(right, lookahead, 1)
            window = self.merges.encode(self._text(left[start:] + right[:end]))
            left_stable = at_piece_start or window[0] == left[start]
            right_stable = at_piece_end or window[-1] == right[end - 1]
            if left_stable and right_stable:
                return left[:start] + window + right[end:]
            lookbehind = lookbehind if left_stable else 2 * (len(left) - start)
            lookahead = lookahead if right_stable else 2 * end

    def _leaves(self, text: str) -> list[str]:
        middle = len(text) // 2
        return (
            [text]
            if len(text) <= self.leaf_size
            else self._leaves(text[:middle]) + self._leaves(text[middle:])
        )

    def _encode_leaves(self, leaves: pa.Array) -> Iterator[array]:
        for chunk in slice_by_bytes(leaves, CHUNK_BYTES):
            yield from (
                array("i", ids.values.to_numpy().tobytes())
                for ids in self.merges.encode_many(leaves[chunk])
            )

    def _reduce(self, encodings: list[array]) -> array:
        middle = len(encodings) // 2
        return (
            self.join(
                self._reduce(encodings[:middle]), self._reduce(encodings[middle:])
            )
            if middle
            else encodings[0]
        )

    def _window_edge(self, ids: array, index: int, step: int) -> tuple[int, bool]:
        """Scan from ``index`` to where the split pattern is predictable. Return ``(index, is_piece_boundary)``."""
        while 0 < index < len(ids):
            is_utf8_continuation = self.tokens[ids[index]][0] & 0xC0 == 0x80
            if not is_utf8_continuation:
                prefix = self._text(ids[max(0, index - CONTEXT_TOKENS) : index])
                context = prefix + self._text(ids[index : index + CONTEXT_TOKENS])
                if PIECE_END_PATTERN.match(context, len(prefix)):
                    return index, True
                if INSIDE_PIECE_PATTERN.match(context, len(prefix)):
                    return index, False
            index += step
        return (0 if step < 0 else len(ids)), True

    def _text(self, ids: array) -> str:
        """Decode a short token sequence to text, dropping incomplete UTF-8 characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode(errors="ignore")


def _broadcast_codec(
    spark: SparkSession, ranks_path: str, leaf_size: int
) -> Broadcast[BytePairCodec]:
    """Broadcast the codec to the executors. Its size depends only on the vocabulary."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(
        BytePairCodec(read_ranks(ranks_path), leaf_size)
    )


def _encode_batch(codec: BytePairCodec, texts: pa.Array) -> pa.ListArray:
    encodings = codec.encode(texts.fill_null("").to_pylist())
    release_memory()
    return to_list_array(
        np.frombuffer(b"".join(encodings), np.int32), [len(ids) for ids in encodings]
    )


def _decode_batch(codec: BytePairCodec, encodings: pa.ListArray) -> pa.Array:
    def try_decode(encoding: pa.ListScalar) -> bytes | None:
        try:
            return codec.decode(encoding.values) if encoding.is_valid else None
        except LookupError:
            return None

    release_memory()
    return pa.array([try_decode(encoding) for encoding in encodings], pa.binary())
