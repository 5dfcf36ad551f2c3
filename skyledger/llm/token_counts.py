"""Count tokens in a single pass, without storing them or shuffling, using size-bounded batches."""

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.vocabularies import PIECE_END_PATTERN, split_into_words
from skyledger.llm.words import Words
from skyledger.llm.workers import to_list_array, prepare_workers

CHUNK_CHARS = 16 * 1024
# The tokenizer uses about 100 bytes of memory per input byte while encoding a batch.
BATCH_BYTES = 256 * 1024
REMEMBERED_WORDS, REMEMBERED_CHARS = 2**20, 24
# SentencePiece represents a space with this character.
WORD_BOUNDARY_MARKER = "▁"
SPACE_BETWEEN_LETTERS = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


def count_tokens(
    df: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    part_chars: int = CHUNK_CHARS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns for the full text of each row.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` JSON file. No special tokens are added,
    truncation and padding are disabled, and special tokens in the text are counted as that library counts them.
    Null text is treated as empty, and duplicate rows are counted independently.

    Texts are split into chunks of about ``part_chars``, only at boundaries that no token can span. This is
    supported for plain byte-level tokenizers, which also encode repeated words only once, and for models whose
    pieces never span words. Other tokenizers receive unsplit texts. Chunks are encoded in batches of
    ``batch_bytes``. Neither parameter affects the counts.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    counter_cls = (
        _SentencePieceCounter
        if tokenizer_path.endswith(".model")
        else _HuggingFaceCounter
    )
    counter = spark.sparkContext.broadcast(
        counter_cls(tokenizer_path, part_chars, batch_bytes)
    )

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(counter.value.count(texts))

    text = F.coalesce(F.col(text_col), F.lit(""))
    return df.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count(text)}
    )


def split_at_piece_boundaries(
    text: str, part_chars: int, special_tokens: Sequence[str] = ()
) -> Iterator[str]:
    """Split ``text`` at the first piece boundary after every ``part_chars``, never inside a special token."""
    start, search_pos = 0, part_chars
    while search_pos < len(text) and (
        match := PIECE_END_PATTERN.search(text, search_pos)
    ):
        end = match.start()
        if any(
            token in text[max(0, end - len(token) + 1) : end + len(token) - 1]
            for token in special_tokens
        ):
            search_pos = end + 1
        else:
            yield text[start:end]
            start, search_pos = end, end + part_chars
    yield text[start:]


def batch_by_size(
    chunks: Iterable[tuple[int, str]], batch_bytes: int
) -> Iterator[list[tuple[int, str]]]:
    """Group (row index, chunk) pairs into batches of at most ``batch_bytes``. Larger chunks get their own batch."""
    batch, current_bytes = [], 0
    for row_idx, chunk in chunks:
        chunk_bytes = len(chunk.encode())
        if batch and current_bytes + chunk_bytes > batch_bytes:
            yield batch
            batch, current_bytes = [], 0
        batch.append((row_idx, chunk))
        current_bytes += chunk_bytes
    if batch:
        yield batch


def _sum_token_counts(
    chunks: Iterable[tuple[int, str]],
    num_rows: int,
    batch_bytes: int,
    encode: Callable[[list[str]], list[Sized]],
) -> np.ndarray:
    """Sum chunk token counts by row, holding only one batch of encodings in memory at a time."""
    counts = np.zeros(num_rows, np.int64)
    for batch in batch_by_size(chunks, batch_bytes):
        row_indices, texts = map(list, zip(*batch))
        np.add.at(counts, row_indices, list(map(len, encode(texts))))
    return counts


class _SentencePieceCounter:
    """Token counter for SentencePiece models. The model's dummy prefix restores the space dropped at each split."""

    def __init__(self, path: str, part_chars: int, batch_bytes: int):
        self.model = SentencePieceProcessor(model_file=path)
        self.part_chars = part_chars
        self.batch_bytes = batch_bytes
        pieces = self.model.id_to_piece(list(range(len(self.model))))
        spans_words = any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        )
        self.can_cut = (
            not spans_words
            and WORD_BOUNDARY_MARKER in pieces
            and self.model.normalize("a") == f"{WORD_BOUNDARY_MARKER}a"
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        chunks = (
            (row_idx, chunk)
            for row_idx, text in enumerate(texts)
            for chunk in self._parts(text.as_py())
        )
        return _sum_token_counts(
            chunks,
            len(texts),
            self.batch_bytes,
            partial(self.model.encode, num_threads=1),
        )

    def _parts(self, text: str) -> Iterator[str]:
        start = 0
        while self.can_cut and (
            space := SPACE_BETWEEN_LETTERS.search(text, start + self.part_chars)
        ):
            yield text[start : space.start()]
            start = space.end()
        yield text[start:]


class _HuggingFaceCounter:
    """Token counter backed by ``tokenizers``. Each worker caches the counts of the first short words it sees."""

    def __init__(self, path: str, part_chars: int, batch_bytes: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.part_chars = part_chars
        self.batch_bytes = batch_bytes
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.remembered: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not _is_plain_byte_level(self.tokenizer):
            return self._encode(enumerate(text.as_py() for text in texts), len(texts))
        word_lists = split_into_words(texts)
        for special_token in self.specials:
            unsplit = to_list_array(
                texts.cast(word_lists.type.value_type), np.ones(len(texts))
            )
            has_special = pc.match_substring(texts, special_token)
            word_lists = (
                pc.if_else(has_special, unsplit, word_lists)
                if has_special.true_count
                else word_lists
            )
        words = Words.of(word_lists)
        unique_words = words.distinct.to_numpy(zero_copy_only=False)
        token_counts = np.fromiter(
            map(self.remembered.get, unique_words, repeat(-1)),
            np.int64,
            len(unique_words),
        )
        uncached = unique_words[token_counts < 0]
        chunks = (
            (i, chunk)
            for i, word in enumerate(uncached)
            for chunk in split_at_piece_boundaries(word, self.part_chars, self.specials)
        )
        token_counts[token_counts < 0] = new_counts = self._encode(
            chunks, len(uncached)
        )
        cacheable = (
            entry
            for entry in zip(uncached, new_counts.tolist())
            if len(entry[0]) <= REMEMBERED_CHARS
        )
        self.remembered.update(
            islice(cacheable, REMEMBERED_WORDS - len(self.remembered))
        )
        return np.bincount(words.owner, token_counts[words.place], len(texts)).astype(
            np.int64
        )

    def _encode(self, chunks: Iterable[tuple[int, str]], num_rows: int) -> np.ndarray:
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        return _sum_token_counts(chunks, num_rows, self.batch_bytes, encode)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word or " " in token.content
            for token in added_tokens
        )
    )
