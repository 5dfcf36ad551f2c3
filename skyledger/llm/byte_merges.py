"""Byte-level BPE merges: within each pre-tokenized piece, merge the lowest-rank adjacent pair until none remain."""

import heapq
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.vocabularies import SPLIT_PATTERN, split_into_words
from skyledger.llm.workers import to_list_array, get_bytes_and_offsets

NO_MERGE = np.iinfo(np.int32).max
# Vectorized merging is quadratic in a piece's byte length, so longer pieces are merged with a heap.
MAX_MATRIX_WIDTH = 64


class MergeTable:
    """BPE merge rules for one vocabulary. Ranks also serve as token IDs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_bytes = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pair_ranks = {
            ranks[left] << 32 | ranks[right]: rank
            for left, right, rank in splits
            if left in ranks and right in ranks
        }
        self.pairs = pd.Index(list(pair_ranks))
        self.of_pairs = np.array([*pair_ranks.values(), NO_MERGE], np.int32)

    def encode(self, text: str) -> array:
        """Encode a single text as token IDs."""
        return array(
            "i",
            [
                token
                for piece in SPLIT_PATTERN.findall(text)
                for token in self._merge(piece)
            ],
        )

    def encode_many(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts, pre-tokenizing and merging each distinct word only once."""
        words_by_text = split_into_words(texts)
        words = words_by_text.flatten().dictionary_encode()
        pieces_by_word = _pretokenize(words.dictionary.cast(pa.string()))
        ids_by_word = _concat_by_group(
            self._merge_many(pieces_by_word.flatten()), pieces_by_word
        )
        return _concat_by_group(ids_by_word.take(words.indices), words_by_text)

    def _merge_many(self, pieces: pa.Array) -> pa.ListArray:
        """Merge pieces using one matrix per token count. Each merge moves a row into the next narrower matrix."""
        data, offsets = get_bytes_and_offsets(pieces)
        lengths = np.diff(offsets)
        finished_rows = [np.flatnonzero(lengths > MAX_MATRIX_WIDTH)]
        results = [
            pa.array(
                [
                    self._merge(piece)
                    for piece in pieces.take(finished_rows[0]).to_pylist()
                ],
                pa.list_(pa.int32()),
            )
        ]
        rows = np.empty(0, np.int64)
        ids = np.empty((0, MAX_MATRIX_WIDTH), np.int32)
        # Each entry is the rank of merging a token with the next one. The last column never merges.
        ranks = ids
        for width in range(MAX_MATRIX_WIDTH, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_ids = self.of_bytes[data[offsets[new_rows, None] + np.arange(width)]]
            new_ranks = np.full_like(new_ids, NO_MERGE)
            new_ranks[:, :-1] = self._rank(new_ids[:, :-1], new_ids[:, 1:])
            rows = np.append(rows, new_rows)
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, new_ranks])

            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(rows)), merge_pos]
            can_merge = merged_ids != NO_MERGE
            finished_rows.append(rows[~can_merge])
            results.append(
                to_list_array(
                    ids[~can_merge].ravel(), np.full(len(finished_rows[-1]), width)
                )
            )

            keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            rows = rows[can_merge]
            merge_pos = merge_pos[can_merge]
            merged_ids = merged_ids[can_merge]
            row_idx = np.arange(can_merge.sum())
            ids = ids[keep_mask].reshape(len(rows), width - 1)
            ranks = ranks[keep_mask].reshape(len(rows), width - 1)
            ids[row_idx, merge_pos] = merged_ids
            ranks[row_idx, merge_pos - 1] = self._rank(
                ids[row_idx, merge_pos - 1], merged_ids
            )
            ranks[row_idx, merge_pos] = self._rank(
                merged_ids, ids[row_idx, np.minimum(merge_pos + 1, width - 2)]
            )
            ranks[:, -1:] = NO_MERGE
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(finished_rows)))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.of_pairs[
            self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        ].reshape(left.shape)

    def _merge(self, piece: str) -> list[int]:
        data, get_rank = piece.encode(), self.ranks.get
        size = len(data)
        # Linked list indexed by start offset: each token's end (0 once merged away) and the previous token's start.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = ends[start]
            if not 0 < middle < size or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[end]))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(data[start : ends[start]]))
            start = ends[start]
        return ids


def _pretokenize(words: pa.Array) -> pa.ListArray:
    """Split each word into pieces. Most words are a single run of letters and skip the split pattern."""
    is_single_piece = pc.match_substring_regex(words, r"\A ?\pL+\z").to_numpy(
        zero_copy_only=False
    )
    whole_words = to_list_array(
        words.filter(is_single_piece), np.ones(is_single_piece.sum())
    )
    split_words = pa.array(
        [
            SPLIT_PATTERN.findall(word)
            for word in words.filter(~is_single_piece).to_pylist()
        ],
        whole_words.type,
    )
    return pa.concat_arrays([whole_words, split_words]).take(
        np.argsort(np.argsort(~is_single_piece, kind="stable"))
    )


def _concat_by_group(lists: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate consecutive ``lists`` into one list per group, using the offsets of ``groups``."""
    return pa.ListArray.from_arrays(lists.offsets.take(groups.offsets), lists.values)
