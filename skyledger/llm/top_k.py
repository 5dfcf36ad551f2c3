"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and each tile (a query block paired with a candidate
block) is scored in one task. Instead of shuffling scores, tasks emit one histogram per query. The merged histogram
identifies the bin containing the k-th score, and the next pass searches only that bin. Once the k-th score is
known, a final pass selects the rows that meet this threshold.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.llm.workers import prepare_workers
from skyledger.operators.skew import top_per_group
from skyledger.runtime import materialize, materialize_and_count

BLOCK_ROWS = 4096
BINS = 1024
MAX_SCORES_PER_BATCH = 2**20
# Below this squared norm, both a score and the difference between two scores fit in a long.
MAX_SQUARED_NORM = 2.0**61
MAX_EXACT_DOUBLE_INT = 2**53

HISTOGRAM_SCHEMA = pa.schema(
    dict.fromkeys(("row", "bin", "count", "low", "high"), pa.int64())
)
SELECTION_SCHEMA = pa.schema(
    dict.fromkeys(("row", "query_id", "id", "score"), pa.int64())
)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component ``x`` to the integer ``floor(scale * x)``, or null if it is null or not finite."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < math.inf, F.floor(x)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
    bins: int = BINS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``id_col``, ``score``.

    Both inputs need an integer ``id_col`` and an integer array ``vector_col`` (see :func:`quantize`). Ranks start
    at 1, and ties are broken by ascending ID. If there are fewer than ``k`` candidates, all are returned. Duplicate
    rows are treated as separate queries or candidates, and shorter vectors are zero-padded. A row is dropped if its
    ID, vector or any component is null, or if its squared norm is at least 2**61, since scores could then overflow.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1, and bins at least 2")
    prepare_workers(queries.sparkSession)
    queries, query_count, _ = _materialize_vectors(queries, id_col, vector_col)
    candidates, candidate_count, max_norm = _materialize_vectors(
        candidates, id_col, vector_col
    )
    grid = (query_count // block_rows + 1, candidate_count // block_rows + 1)

    def map_tiles(searches: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
        def process_tile(search_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            results = (
                func(*scored)
                for scored in _score_tile(search_block, candidate_block, exclude_own_id)
            )
            return pa.Table.from_batches(
                [pa.record_batch(result, schema=schema) for result in results], schema
            )

        tiles = (
            _replicate_to_tiles(searches, grid, 0)
            .groupBy("tile")
            .cogroup(_replicate_to_tiles(candidates, grid, 1).groupBy("tile"))
        )
        return tiles.applyInArrow(
            process_tile, ", ".join(f"{name} long" for name in schema.names)
        )

    # Per-query search state: the k-th score is in [low, high], and "wanted" results are still needed from that range.
    score_bound = F.ceil(F.col("length") * max_norm * 1.001)
    searches = queries.select(
        "row",
        "id",
        "vector",
        (-score_bound).alias("low"),
        score_bound.alias("high"),
        F.lit(k).alias("wanted"),
    )
    converged = searches.limit(0)
    pending_count = query_count
    while pending_count:
        histograms = map_tiles(
            searches, lambda *scored: _build_histograms(*scored, bins), HISTOGRAM_SCHEMA
        )
        narrowed, pending_count = materialize_and_count(
            _narrow_score_ranges(searches, histograms), "low < high"
        )
        converged, searches = converged.unionByName(
            narrowed.filter("low = high")
        ), narrowed.filter("low < high")

    ranked = top_per_group(
        map_tiles(converged, _select_top_candidates, SELECTION_SCHEMA),
        ["row"],
        [F.desc("score"), "id"],
        k,
    )
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _materialize_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, int, float]:
    """Materialize valid rows so their ``row`` IDs are stable, and return them with their count and maximum norm."""
    df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.filter(F.col("id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
    indexed_df = valid_df.withColumns(
        {"length": F.sqrt(squared_norm), "row": F.monotonically_increasing_id()}
    )
    metrics = Observation()
    result_df = materialize(
        indexed_df.observe(
            metrics, F.count("*").alias("rows"), F.max("length").alias("longest")
        )
    )
    return result_df, metrics.get["rows"], metrics.get["longest"] or 0.0


def _replicate_to_tiles(df: DataFrame, grid: tuple[int, int], axis: int) -> DataFrame:
    """Hash each row to a block along ``axis`` and replicate it to every tile that includes that block."""
    block = F.pmod(F.xxhash64("row"), F.lit(grid[axis]))
    other_blocks = F.sequence(
        F.lit(0).cast("long"), F.lit(grid[1 - axis] - 1).cast("long")
    )
    tile_ids = F.transform(
        other_blocks,
        lambda other: other * grid[1] + block if axis else block * grid[1] + other,
    )
    return df.withColumn("tile", F.explode(tile_ids))


def _narrow_score_ranges(searches: DataFrame, histograms: DataFrame) -> DataFrame:
    """Merge the per-tile histograms and narrow each query's range to the bin containing its k-th score."""
    merged = histograms.groupBy("row", "bin").agg(
        F.sum("count").alias("count"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    cumulative = merged.withColumn(
        "above", F.expr("sum(count) OVER (PARTITION BY row ORDER BY bin DESC) - count")
    )
    eligible_bins = (
        searches.drop("low", "high").join(cumulative, "row").filter("above < wanted")
    )
    threshold_bins = top_per_group(eligible_bins, ["row"], ["bin"], 1)
    return threshold_bins.selectExpr(
        "row", "id", "vector", "low", "high", "wanted - above AS wanted"
    )


def _score_tile(
    searches: pa.Table, candidates: pa.Table, exclude_own_id: bool
) -> Iterator[tuple]:
    """Yield the search state, sorted candidate IDs and score matrix for each batch of queries."""
    if not searches.num_rows or not candidates.num_rows:
        return
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    left = _to_matrix(searches["vector"])
    right = _to_matrix(candidates["vector"])
    dim = min(left.shape[1], right.shape[1])
    score_bound = (
        dim * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    )
    dtype = np.float64 if score_bound < MAX_EXACT_DOUBLE_INT else np.int64
    left = left[:, :dim].astype(dtype)
    right = right[:, :dim].astype(dtype).T
    batch_size = MAX_SCORES_PER_BATCH // len(ids) + 1
    for start in range(0, len(left), batch_size):
        batch = searches.slice(start, batch_size)
        search = {
            name: batch[name].to_numpy()
            for name in ("row", "id", "low", "high", "wanted")
        }
        scores = (left[start : start + batch_size] @ right).astype(np.int64)
        if exclude_own_id:
            scores[search["id"][:, None] == ids] = np.iinfo(np.int64).min
        yield search, ids, scores


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_histograms(
    search: dict[str, np.ndarray], ids: np.ndarray, scores: np.ndarray, bins: int
) -> list[np.ndarray]:
    """Compute the count, minimum and maximum of the scores in each bin.

    Bins below the tile's local k-th score are pruned because they cannot contain the global k-th score.
    """
    low, high = search["low"], search["high"]
    query_idx, candidate_idx = np.nonzero(
        (scores >= low[:, None]) & (scores <= high[:, None])
    )
    scores_in_range = scores[query_idx, candidate_idx]
    flat_bin_idx = (
        query_idx * bins
        + (scores_in_range - low[query_idx]) // ((high - low) // bins + 1)[query_idx]
    )
    counts = np.bincount(flat_bin_idx, minlength=len(low) * bins).reshape(-1, bins)
    bin_min = np.repeat(high, bins)
    bin_max = np.repeat(low, bins)
    np.minimum.at(bin_min, flat_bin_idx, scores_in_range)
    np.maximum.at(bin_max, flat_bin_idx, scores_in_range)
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    out_idx = np.flatnonzero((counts > 0) & (counts_above < search["wanted"][:, None]))
    return [
        search["row"][out_idx // bins],
        out_idx % bins,
        counts.ravel()[out_idx],
        bin_min[out_idx],
        bin_max[out_idx],
    ]


def _select_top_candidates(
    search: dict[str, np.ndarray], ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Select all candidates above the k-th score, plus up to ``wanted`` ties in ascending ID order."""
    kth = search["low"][:, None]
    ties = scores == kth
    query_idx, candidate_idx = np.nonzero(
        (scores > kth) | (ties & (ties.cumsum(axis=1) <= search["wanted"][:, None]))
    )
    return [
        search["row"][query_idx],
        search["id"][query_idx],
        ids[candidate_idx],
        scores[query_idx, candidate_idx],
    ]
