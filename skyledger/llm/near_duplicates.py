"""Cluster near-duplicate texts using DartMinHash LSH banding and exact weighted Jaccard similarity.

Texts whose signatures match in a band share an LSH bucket. Clusters account for every matching pair in a bucket,
without enumerating all pairs:

1. Collapse exact duplicates into a single node.
2. Compare each node only with its bucket's pivot, which clusters large groups of near duplicates in linear time.
3. Where a pivot's nodes still span multiple clusters, compare the few that share a rare shingle not in the pivot.
4. Prune most remaining pairs with an exact upper bound, evaluated on profiles that many nodes share. Compare each
   node outside the pivot's cluster with growing samples of its candidates, stopping once it joins that cluster.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import darts
from skyledger.llm.findings import attach, hash_text
from skyledger.llm.workers import (
    slice_by_bytes,
    to_list_array,
    positions_within_runs,
    prepare_workers,
    release_memory,
)
from skyledger.operators.components import connected_components
from skyledger.operators.skew import (
    broadcast_if_small,
    first_per_group,
    materialize_lookup,
    allow_skew_join,
)
from skyledger.runtime import materialize, materialize_and_count

CHUNK_BYTES = 1024 * 1024
# Per-text overhead: even the shortest text's darts use as much memory as the shingles for this many bytes of text.
DART_OVERHEAD = 4096
# A shingle is rare if it occurs in at most this many of a pivot's nodes. Affects the search strategy, not the result.
RARE_SHINGLE_MAX_DOCS = 16
# Approximate initial sample size per node and candidate profile, and the factor it grows by each round.
FIRST_TRIALS, TRIAL_GROWTH = 128, 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for similarity matching and LSH candidate generation.

    Two texts at the threshold share no band with probability ``(1 - threshold ** band_size) ** bands``, which is
    5e-8 by default. This is the only source of false negatives, and pairs below the threshold never match.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4


def cluster_near_duplicates(
    rows: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Add ``class_id`` (the smallest ``key`` in the row's cluster), ``class_size`` (its row count) and ``is_first``.

    A cluster is a connected component of matching texts. Texts are lowercased and split on whitespace, and shingles
    are weighted by frequency. A text shorter than a shingle counts as one shingle, so null, empty and blank texts
    form one cluster. Keys may be null or duplicated: a row's cluster depends only on its text. ``is_first`` flags
    the row with the smallest key and its exact duplicates; ties between different texts are broken by text hash.
    """
    prepare_workers(rows.sparkSession)
    texts = rows.select(
        hash_text(text).alias("key"), F.col(key).alias("id"), F.col(text).alias("text")
    )
    nodes = _build_lsh_nodes(texts, similarity)
    labels = _label_nodes(texts, nodes, similarity)

    duplicates = nodes.join(broadcast_if_small(labels), "node", "left").filter(
        "label IS NOT NULL OR copies > 1"
    )
    duplicates = duplicates.withColumn("label", F.coalesce("label", "node"))
    representative = F.min(F.struct(F.col("id").isNull(), "id", "key"))
    clusters = duplicates.groupBy("label").agg(
        representative.alias("first"), F.sum("copies").alias("class_size")
    )
    assignments = duplicates.join(materialize_lookup(clusters), "label").selectExpr(
        "key", "first.id AS class_id", "class_size", "key = first.key AS is_first"
    )
    singleton_defaults = {
        "class_id": F.col(key),
        "class_size": F.lit(1),
        "is_first": F.lit(True),
    }
    clustered = attach(rows, hash_text(text), assignments, singleton_defaults)
    return clustered.withColumn(
        "is_first", F.col("is_first") & F.col(key).eqNullSafe(F.col("class_id"))
    )


def drop_near_duplicates(
    rows: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep exactly one row, the first, per :func:`cluster_near_duplicates` cluster, with its columns unchanged."""
    packed = rows.select(
        F.col(key).alias("id"), F.col(text).alias("text"), F.struct("*").alias("row")
    )
    first_rows = cluster_near_duplicates(packed, "id", "text", similarity).filter(
        "is_first"
    )
    possible_duplicates = first_rows.filter("class_size > 1").select(
        hash_text("text").alias("key"), "row"
    )
    deduplicated = first_per_group(
        possible_duplicates, ["key"], [F.xxhash64(F.to_json("row"))]
    )
    return (
        first_rows.filter("class_size = 1")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _build_lsh_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize one row per distinct text: ``node``, ``key``, smallest ``id``, ``copies`` and ``buckets``."""

    @F.arrow_udf("array<long>")
    def compute_buckets(batch: pa.Array) -> pa.Array:
        bucket_keys = []
        for chunk in slice_by_bytes(batch, CHUNK_BYTES, DART_OVERHEAD):
            shingles = darts.build_weighted_shingles(
                batch[chunk], similarity.shingle_words
            )
            signatures = darts.compute_signatures(
                shingles, similarity.bands * similarity.band_size
            )
            bucket_keys.append(darts.hash_bands(signatures, similarity.bands))
        release_memory()
        return to_list_array(
            np.concatenate(bucket_keys, axis=None), [similarity.bands] * len(batch)
        )

    bucketed = texts.select("key", "id", compute_buckets("text").alias("buckets"))
    nodes = bucketed.groupBy("key").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))


def _label_nodes(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a connected-component ``label`` to each ``node`` that shares a bucket with another node."""
    pivot_pairs = _assign_bucket_pivots(nodes)
    is_match = F.col("similarity") >= similarity.threshold
    candidates = nodes.join(
        broadcast_if_small(pivot_pairs.select("node")), "node", "left_semi"
    ).select("key", "node")
    candidate_texts = (
        texts.join(materialize_lookup(candidates), "key")
        .select("node", "text")
        .distinct()
    )
    sets = materialize(
        candidate_texts.select(
            "node",
            _hash_shingle_occurrences("text", similarity.shingle_words).alias(
                "shingles"
            ),
        )
    )

    pivots = pivot_pairs.filter("node = pivot").withColumn("similarity", F.lit(1.0))
    scored_pairs = _compare(pivot_pairs.filter("node != pivot"), "node", "pivot", sets)
    pivot_pairs = materialize(
        scored_pairs.unionByName(pivots, allowMissingColumns=True)
    )
    best_pivot = F.max(F.when(is_match, F.struct("pull", "pivot")))["pivot"]
    labels = materialize(
        pivot_pairs.groupBy("node").agg(
            F.coalesce(best_pivot, F.col("node")).alias("label")
        )
    )
    labels = _merge_labels(
        labels, pivot_pairs.filter(is_match).selectExpr("node", "pivot AS other")
    )

    rare_pairs, profiles = _find_non_pivot_overlaps(
        pivot_pairs.filter("node != pivot"), labels, sets, similarity.threshold
    )
    sample_size = FIRST_TRIALS
    incomplete_searches = True
    while incomplete_searches:
        pairs, incomplete_searches = _sample_candidate_pairs(
            profiles, labels, similarity.threshold, sample_size
        )
        pairs = pairs.union(rare_pairs) if sample_size == FIRST_TRIALS else pairs
        pairs = materialize(
            pairs.selectExpr(
                "least(node, other) AS node", "greatest(node, other) AS other"
            ).distinct()
        )
        labels = _merge_labels(
            labels, _compare(pairs, "node", "other", sets).filter(is_match)
        )
        sample_size *= TRIAL_GROWTH
    return labels


def _assign_bucket_pivots(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of every bucket it shares, and materialize the result.

    The pivot is the node with the highest ``pull``: the total size of its shared buckets. Among edited copies,
    this is the one closest to the original. The choice of pivot affects only performance.
    """
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    members = materialize(
        node_buckets.join(materialize_lookup(shared_buckets), "bucket")
    )
    node_scores = materialize_lookup(
        members.groupBy("node").agg(F.sum("count").alias("pull"))
    )
    pivots = (
        members.join(node_scores, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("pull", "node")).alias("best"))
    )
    pivot_pairs = members.join(allow_skew_join(pivots), "bucket").selectExpr(
        "node", "best.node AS pivot", "best.pull"
    )
    return materialize(pivot_pairs.distinct())


def _hash_shingle_occurrences(text: str, shingle_words: int) -> Column:
    """Hash each shingle occurrence separately, reducing weighted Jaccard similarity to set Jaccard similarity."""

    @F.arrow_udf("array<long>")
    def hash_occurrences(batch: pa.Array) -> pa.Array:
        hash_arrays = []
        for chunk in slice_by_bytes(batch, CHUNK_BYTES):
            sets = darts.build_weighted_shingles(batch[chunk], shingle_words)
            hashes = np.repeat(
                sets.element.view(np.int64), sets.weight
            ) + positions_within_runs(sets.weight)
            hash_arrays.append(to_list_array(hashes, sets.totals()))
        release_memory()
        return pa.concat_arrays(hash_arrays)

    return hash_occurrences(text)


def _with_shingle_sets(
    pairs: DataFrame, one: str, other: str, sets: DataFrame
) -> DataFrame:
    """Join shingle sets to materialized ``pairs`` as ``ours`` and ``theirs``, shuffling only the sets needed."""

    def select_sets(join_key: str, output_col: str) -> DataFrame:
        return sets.toDF(join_key, output_col).join(
            broadcast_if_small(pairs.select(join_key)), join_key, "left_semi"
        )

    return pairs.join(select_sets(one, "ours"), one).join(
        select_sets(other, "theirs"), other
    )


def _compare(pairs: DataFrame, one: str, other: str, sets: DataFrame) -> DataFrame:
    """Add the number of ``common`` shingles and the exact Jaccard ``similarity`` to each pair."""
    overlaps = _with_shingle_sets(pairs, one, other, sets).withColumn(
        "common", F.size(F.array_intersect("ours", "theirs"))
    )
    return overlaps.selectExpr(
        *pairs.columns,
        "common",
        "common / (size(ours) + size(theirs) - common) AS similarity"
    )


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign a single label to clusters connected by ``edges`` from ``node`` to ``other``."""
    lookup = broadcast_if_small(labels)
    labelled_edges = edges.join(lookup.toDF("node", "ours"), "node").join(
        lookup.toDF("other", "theirs"), "other"
    )
    cluster_edges, count = materialize_and_count(
        labelled_edges.filter("ours != theirs").select("ours", "theirs").distinct()
    )
    if not count:
        return labels
    merged = labels.join(
        materialize_lookup(connected_components(cluster_edges).toDF("label", "merged")),
        "label",
        "left",
    )
    return materialize(
        merged.select("node", F.coalesce("merged", "label").alias("label"))
    )


def _find_non_pivot_overlaps(
    pivot_pairs: DataFrame, labels: DataFrame, sets: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Find overlaps in non-pivot shingles between nodes that share a pivot but belong to different clusters.

    Returns the pairs that share a rare shingle, and the materialized nodes that could match without one. Each such
    node has a ``profile``: its total shingle count (``weight``), the count shared with the pivot (``inside``) and
    the count of frequent shingles not in the pivot (``outside``).
    """
    labelled = pivot_pairs.join(broadcast_if_small(labels), "node")
    spans_clusters = F.min("label") != F.max("label")
    multi_cluster_pivots = (
        labelled.groupBy("pivot").agg(spans_clusters.alias("divided")).filter("divided")
    )
    members = materialize(
        labelled.join(allow_skew_join(multi_cluster_pivots), "pivot", "left_semi")
    )
    members = _with_shingle_sets(members, "node", "pivot", sets).withColumn(
        "extras", F.array_except("ours", "theirs")
    )
    members = materialize(
        members.selectExpr(
            "pivot",
            "node",
            "label",
            "size(ours) AS weight",
            "common AS inside",
            "extras",
        )
    )
    non_pivot_shingles = members.withColumn("shingle", F.explode("extras"))
    doc_freqs = non_pivot_shingles.groupBy("pivot", "shingle").agg(
        F.when(spans_clusters, F.count("*")).alias("holders")
    )
    shared_shingles = non_pivot_shingles.join(
        materialize_lookup(doc_freqs.dropna()), ["pivot", "shingle"]
    )

    is_rare = F.col("holders") <= RARE_SHINGLE_MAX_DOCS
    posting_list = F.sort_array(F.collect_list(F.struct("label", "node"))).alias(
        "circle"
    )
    postings = (
        shared_shingles.filter(is_rare)
        .groupBy("pivot", "shingle")
        .agg(posting_list)
        .select("circle")
        .distinct()
    )
    pairs = postings.withColumn("ours", F.explode("circle")).withColumn(
        "theirs", F.explode("circle")
    )
    rare_pairs = pairs.filter("ours.label < theirs.label").selectExpr(
        "ours.node", "theirs.node AS other"
    )

    frequent_counts = (
        shared_shingles.filter(~is_rare)
        .groupBy("pivot", "node")
        .agg(F.count("*").alias("outside"))
    )
    node_stats = members.join(frequent_counts, ["pivot", "node"], "left").fillna(
        {"outside": 0}
    )
    candidates = node_stats.filter(F.expr("(inside + outside) / weight") >= threshold)
    return rare_pairs, materialize(
        candidates.selectExpr(
            "pivot", "node", "struct(weight, inside, outside) AS profile"
        )
    )


def _sample_candidate_pairs(
    profiles: DataFrame, labels: DataFrame, threshold: float, sample_size: int
) -> tuple[DataFrame, int]:
    """Pair each unmatched ``node`` with about ``sample_size`` ``other`` nodes from each profile it could match.

    Returns the pairs and the number of searches with more candidates than that. A node is unmatched if it is outside
    its pivot's cluster. Every cross-cluster pair includes such a node, so the pivot's cluster is never self-joined.
    """
    lookup = broadcast_if_small(labels)
    labelled = profiles.join(lookup, "node").join(lookup.toDF("pivot", "home"), "pivot")
    candidates = labelled.selectExpr(
        "pivot", "node AS other", "label AS other_label", "profile AS other_profile"
    )
    salt_counts = materialize_lookup(
        candidates.groupBy("pivot", "other_profile").agg(
            F.ceil(F.count("*") / sample_size).alias("lanes")
        )
    )

    left = F.col("profile")
    right = F.col("other_profile")
    max_overlap = F.least(left.inside, right.inside) + F.least(
        left.outside, right.outside
    )
    can_match = max_overlap / (left.weight + right.weight - max_overlap) >= threshold
    unmatched = labelled.filter("label != home")
    searches, incomplete_searches = materialize_and_count(
        unmatched.join(salt_counts, "pivot").filter(can_match), "lanes > 1"
    )

    def add_salt(rows: DataFrame, node_col: str) -> DataFrame:
        return rows.withColumn("lane", F.pmod(F.xxhash64(node_col), "lanes"))

    candidates = add_salt(
        candidates.join(salt_counts, ["pivot", "other_profile"]), "other"
    )
    pairs = add_salt(searches, "node").join(
        candidates, ["pivot", "other_profile", "lane"]
    )
    return (
        pairs.filter("other_label = home OR label < other_label").select(
            "node", "other"
        ),
        incomplete_searches,
    )
