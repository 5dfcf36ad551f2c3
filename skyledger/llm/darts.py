"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each element's hash seeds random points (darts) at unit density on that element's weight-rank plane. A dart hits a
weighted set if it falls within the element's weight in that set. Every dart also hashes to one signature bucket,
and each bucket keeps the fingerprint of its lowest-rank hit. Two signatures therefore agree in a bucket with
probability equal to the weighted Jaccard similarity. Since only low-rank darts matter, a signature of k buckets
over n elements takes about n + k log k hashes instead of n * k.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.words import Words
from skyledger.llm.workers import positions_within_runs

# The increment and multipliers of the SplitMix64 generator.
SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WeightedSets(NamedTuple):
    """Non-empty weighted sets stored as parallel arrays, sorted by ``owner`` (a consecutive, zero-based set ID)."""

    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owner, self.weight)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def build_weighted_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Hash each text's shingles of ``width`` lowercased words, weighted by count. A shorter text is one shingle."""
    words = Words.between_spaces(pc.utf8_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded = np.zeros(len(words.place) + width * len(texts), np.uint64)
    padded[np.arange(len(words.place)) + width * words.owner] = hashes[words.place]

    lengths = np.bincount(words.owner, minlength=len(texts))
    counts = np.maximum(lengths - width + 1, 1)
    starts = np.repeat(
        np.cumsum(lengths + width) - lengths - width, counts
    ) + positions_within_runs(counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles = shingles * SPLITMIX_INCREMENT + padded[starts + offset]

    for text_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
        text_shingles.sort()
    set_ids = np.repeat(np.arange(len(texts)), counts)
    run_starts = np.flatnonzero(
        np.r_[True, (shingles[1:] != shingles[:-1]) | (set_ids[1:] != set_ids[:-1])]
    )
    return WeightedSets(
        set_ids[run_starts],
        mix64(shingles[run_starts]),
        np.diff(run_starts, append=len(shingles)),
    )


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute a DartMinHash signature of ``size`` buckets for each set. Weights may be any positive numbers."""
    # Nearly every set fills all its buckets within this rank limit. The rest are retried, doubling the limit each time.
    rank_limits = size * (math.log(size) + 4) / sets.totals()
    min_ranks = np.full(len(rank_limits) * size, np.inf)
    signatures = np.zeros(len(rank_limits) * size, np.uint64)
    while len(sets.owner):
        for set_ids, ranks, fingerprints in _iter_dart_hits(sets, rank_limits):
            buckets = set_ids * size + (fingerprints % size).astype(np.int64)
            np.minimum.at(min_ranks, buckets, ranks)
            is_min = ranks == min_ranks[buckets]
            signatures[buckets[is_min]] = fingerprints[is_min]
        unfinished = np.isinf(min_ranks).reshape(-1, size).any(axis=1)[sets.owner]
        sets, rank_limits = (
            WeightedSets(*(column[unfinished] for column in sets)),
            2 * rank_limits,
        )
    return signatures.reshape(-1, size)


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature's equal-sized LSH bands. Order is ignored because a fingerprint determines its bucket."""
    return (
        mix64(signatures)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def _iter_dart_hits(
    sets: WeightedSets, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the set IDs, ranks and fingerprints of all darts that hit a set below its rank limit."""
    # The weight axis is split into regions [0, 1), [1, 3), [3, 7) and so on, which are the same for all sets.
    region_counts = np.maximum(np.ceil(np.log2(sets.weight + 1)), 1).astype(np.int64)
    entry_idx = np.repeat(np.arange(len(region_counts)), region_counts)
    level = positions_within_runs(region_counts)
    set_ids = sets.owner[entry_idx]
    seed = mix64(sets.element[entry_idx]) + level.astype(np.uint64)
    height = np.exp2(level)
    coverage = (sets.weight[entry_idx] + 1) / height - 1

    # A region's darts are a Poisson process along the rank axis, sampled in batches that double in size.
    last_rank, batch_size = np.zeros(len(seed)), 1
    while len(seed):
        draws = mix64(
            seed[:, None]
            + SPLITMIX_INCREMENT
            * np.arange(batch_size, 2 * batch_size, dtype=np.uint64)
        )
        ranks = (
            last_rank[:, None]
            - np.log(_hash_to_uniform(draws)).cumsum(axis=1) / height[:, None]
        )
        below_limit = ranks < rank_limits[set_ids, None]
        region_idx = np.nonzero(below_limit)[0]
        weight_hashes = mix64(draws[below_limit])
        is_hit = _hash_to_uniform(weight_hashes) <= coverage[region_idx]
        yield set_ids[region_idx[is_hit]], ranks[below_limit][is_hit], mix64(
            weight_hashes[is_hit]
        )
        active = np.flatnonzero(below_limit[:, -1])
        set_ids = set_ids[active]
        seed = seed[active]
        height = height[active]
        coverage = coverage[active]
        last_rank = ranks[active, -1]
        batch_size = 2 * batch_size


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> 11).view(np.int64) + 1) * 2.0**-53
