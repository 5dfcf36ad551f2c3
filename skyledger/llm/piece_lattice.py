"""Subword segmentation lattices, with vectorized forward-backward computation over batches of words."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from skyledger.llm.workers import positions_within_runs, get_bytes_and_offsets

# Longer words are split into segments of this many bytes. Pieces never cross a segment boundary.
SEGMENT_BYTES = 64
# Per-byte scaling factor for path probabilities. Keeps a segment's probability within float64 range
# as long as no single byte has a probability below 1e-8.
BYTE_SCALE = 4096.0


class Arcs(NamedTuple):
    """A batch of piece-labelled arcs from ``source`` to ``target`` nodes, with at most one arc per segment."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray


class PieceTrie:
    """A trie of vocabulary pieces. Must contain every single byte so that any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        nodes = {b"": 0}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        if not all(bytes([byte]) in piece_ids for byte in range(256)):
            raise ValueError("The vocabulary must hold all 256 single bytes")
        self.edges = pd.Index(
            [
                nodes[prefix[:-1]] * 256 + prefix[-1] if prefix else -1
                for prefix in nodes
            ]
        )
        self.piece_at = np.array([piece_ids.get(prefix, -1) for prefix in nodes])
        self.scales = BYTE_SCALE ** np.array(
            [min(len(piece), SEGMENT_BYTES) for piece in pieces]
        )


class Lattice:
    """All segmentations of a batch of non-empty words, represented as paths through nodes at byte boundaries."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        self.trie, (self.data, offsets) = trie, get_bytes_and_offsets(words)
        segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
        self.word = np.repeat(np.arange(len(words)), segment_counts)
        self.first_byte = offsets[self.word] + SEGMENT_BYTES * positions_within_runs(
            segment_counts
        )
        self.length = np.minimum(
            offsets[self.word + 1] - self.first_byte, SEGMENT_BYTES
        )
        self.last_node = np.cumsum(self.length + 1) - 1
        self.first_node = self.last_node - self.length
        self.arcs = [
            arcs
            for start in range(self.length.max())
            for arcs in self._arcs_from(start)
        ]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, per column of piece probabilities."""
        totals = self._forward(probabilities * self.trie.scales[:, None])[
            self.last_node
        ]
        segment_log_probs = np.log(totals) - self.length[:, None] * math.log(BYTE_SCALE)
        return np.add.reduceat(
            segment_log_probs, np.flatnonzero(np.diff(self.word, prepend=-1))
        )

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by ``word_counts``."""
        weights = probabilities * self.trie.scales
        forward = self._forward(weights)
        backward = np.zeros_like(forward)
        backward[self.last_node] = word_counts[self.word] / forward[self.last_node]
        counts = np.zeros(len(weights))
        for arcs in reversed(self.arcs):
            suffix_weights = weights[arcs.piece] * backward[arcs.target]
            backward[arcs.source] += suffix_weights
            np.add.at(counts, arcs.piece, forward[arcs.source] * suffix_weights)
        return counts

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros((self.last_node[-1] + 1, *weights.shape[1:]))
        sums[self.first_node] = 1
        for arcs in self.arcs:
            sums[arcs.target] = sums.take(arcs.target, 0) + sums.take(
                arcs.source, 0
            ) * weights.take(arcs.piece, 0)
        return sums

    def _arcs_from(self, start: int) -> Iterator[Arcs]:
        """Yield the arcs that begin at byte offset ``start``, traversing the trie for all segments at once."""
        segment = np.flatnonzero(self.length > start)
        node = np.zeros(len(segment), np.int64)
        end = start
        while len(segment):
            node = self.trie.edges.get_indexer(
                node * 256 + self.data[self.first_byte[segment] + end]
            )
            segment = segment[node > 0]
            node = node[node > 0]
            end = end + 1
            piece = self.trie.piece_at[node]
            first_node = self.first_node[segment[piece >= 0]]
            yield Arcs(first_node + start, first_node + end, piece[piece >= 0])
            has_more_bytes = self.length[segment] > end
            segment = segment[has_more_bytes]
            node = node[has_more_bytes]
