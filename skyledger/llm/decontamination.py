"""Detect benchmark contamination in documents with SimHash, using only built-in Spark functions.

For each distinct item size, a window of that many shingles slides over every document, one word at a time. Each
window's fingerprint is looked up in a multi-index of item fingerprints (Norouzi, Punjani and Fleet, 2012), which
returns every item within a Hamming radius. These candidates are then verified by exact shingle overlap.

A shingle that appears in no item of the given size cannot contribute to a match, so it is left out of the fingerprint.
This keeps a copy's fingerprint close to the item's despite surrounding text or replaced words. It also lets the scan
filter out those shingles, which are nearly all of a corpus, and skip windows with too few shingles to match.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.findings import attach, hash_text
from skyledger.operators.skew import materialize_lookup
from skyledger.runtime import materialize

FINGERPRINT_BITS = 64
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and candidate search settings for matching windows to benchmark items.

    Similarity is the fraction of an item's shingles, weighted by count, that also appear in the window. An exact
    copy has Hamming distance 0 and is always found. A copy at the default threshold differs by about 9 bits and
    falls within the default radius 99.5% of the time. Increasing ``blocks`` makes the index smaller and less
    selective, but does not affect the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 17
    blocks: int = 6


def flag_contamination(
    df: DataFrame,
    benchmark_df: DataFrame,
    text_col: str = "text",
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (distinct items matched), and the best match's ``item_id`` and ``similarity``.

    ``benchmark_df`` must have ``item_id`` and ``text``. Words are case-insensitive runs of letters and digits. A text
    shorter than a shingle is treated as one shingle, so such an item only matches documents with exactly those
    words. Documents and items that are null or have no words never match. Items with identical shingles are
    deduplicated, and ties go to the smallest ID. Each row's result depends only on its text; unmatched rows have a
    null ``item_id`` and ``similarity``.
    """
    items_df = _prepare_benchmark_items(benchmark_df, config.shingle_words)
    windows_df = _build_windows(
        df.select(F.col(text_col).alias("text")), items_df, config
    )
    candidates_df = join_within_hamming_radius(
        windows_df,
        items_df.select("size", "item", "fingerprint"),
        "size",
        config.radius,
        config.blocks,
    )
    pairs_df = candidates_df.join(
        materialize_lookup(items_df.selectExpr("item", "item_id", "occurrences")),
        "item",
    )
    overlap = F.size(F.array_intersect(_number_occurrences("shingles"), "occurrences"))
    matches_df = pairs_df.withColumn("similarity", overlap / F.col("size")).filter(
        F.col("similarity") >= config.threshold
    )

    item_scores_df = matches_df.groupBy("key", "item", "item_id").agg(
        F.max("similarity").alias("similarity")
    )
    findings_df = item_scores_df.groupBy("key").agg(
        F.lit(True).alias("contaminated"),
        F.count("*").alias("n_items"),
        F.min(F.struct(-F.col("similarity"), "item_id"))["item_id"].alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    defaults = {
        "contaminated": F.lit(False),
        "n_items": F.lit(0),
        "item_id": F.lit(None),
        "similarity": F.lit(None),
    }
    return attach(df, hash_text(text_col), findings_df, defaults)


def drop_contaminated(
    df: DataFrame,
    benchmark_df: DataFrame,
    text_col: str = "text",
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the rows flagged by :func:`flag_contamination`, preserving the input columns."""
    packed_df = df.select(F.col(text_col).alias("text"), F.struct("*").alias("row"))
    return (
        flag_contamination(packed_df, benchmark_df, "text", config)
        .filter("NOT contaminated")
        .select("row.*")
    )


def simhash(hashes_col: str) -> Column:
    """Compute the SimHash of the array ``hashes_col`` by bitwise majority vote, counting duplicates."""
    majority = f"2 * size(filter({hashes_col}, hash -> getbit(hash, bit) = 1)) > size({hashes_col})"
    bits = f"sequence(0, {FINGERPRINT_BITS - 1})"
    return F.expr(
        f"coalesce(aggregate({bits}, 0L, (set, bit) -> set | shiftleft(bigint({majority}), bit)), 0L)"
    )


def join_within_hamming_radius(
    probe_df: DataFrame,
    build_df: DataFrame,
    group_col: str,
    radius: int,
    num_blocks: int,
) -> DataFrame:
    """Join rows that share ``group_col`` and whose ``fingerprint`` values are within ``radius``, once per pair.

    Bits are assigned round-robin to ``num_blocks`` blocks. If two fingerprints differ in at most ``radius`` bits,
    some block differs in at most ``radius // num_blocks``. The index contains every such variant of every block,
    so an equi-join finds all matches.
    """
    block_radius = radius // num_blocks
    block_bits = [
        range(block, FINGERPRINT_BITS, num_blocks) for block in range(num_blocks)
    ]
    masks = _bitmask_array_sql(block_bits)
    flip_masks = ", ".join(
        _bitmask_array_sql(
            [
                flipped
                for count in range(block_radius + 1)
                for flipped in combinations(bits, count)
            ]
        )
        for bits in block_bits
    )
    explode_blocks_sql = (
        f"posexplode(transform({masks}, mask -> fingerprint & mask)) AS (block, bits)"
    )
    variants = F.expr(f"transform(array({flip_masks})[block], flip -> bits ^ flip)")
    index_df = build_df.selectExpr("*", explode_blocks_sql).withColumn(
        "bits", F.explode(variants)
    )
    index_df = materialize_lookup(
        index_df.withColumnRenamed("fingerprint", "indexed_fingerprint")
    )

    xor_sql = "(fingerprint ^ indexed_fingerprint)"
    block_matches_sql = (
        f"transform({masks}, mask -> bit_count({xor_sql} & mask) <= {block_radius})"
    )
    pairs_df = probe_df.selectExpr("*", explode_blocks_sql).join(
        index_df, [group_col, "block", "bits"]
    )
    matches_df = pairs_df.filter(
        f"bit_count({xor_sql}) <= {radius} AND array_position({block_matches_sql}, true) = block + 1"
    )
    return matches_df.drop("block", "bits")


def _bitmask_array_sql(bit_sets: list) -> str:
    """Build a SQL array with one bigint mask for each collection of bit positions."""
    values = (
        sum(-(2**bit) if bit == FINGERPRINT_BITS - 1 else 2**bit for bit in bits)
        for bits in bit_sets
    )
    return f"array({', '.join(f'{value}L' for value in values)})"


def _with_words(texts_df: DataFrame, width: int) -> DataFrame:
    """Tokenize ``text`` into ``words`` and add its shingle count as ``length``."""
    # Uppercasing before lowercasing also case-folds spellings such as "ß" and "SS".
    words = F.array_remove(
        F.split(
            F.lower(F.upper(F.coalesce("text", F.lit("")))), WORD_SEPARATOR_PATTERN
        ),
        "",
    )
    return texts_df.withColumn("words", words).withColumn(
        "length", F.greatest(F.size("words") - width + 1, F.lit(1))
    )


def _hash_shingle(position: Column, width: int) -> Column:
    return F.xxhash64(*(F.get("words", position + offset) for offset in range(width)))


def _number_occurrences(shingles_col: str) -> Column:
    """Hash each value of a sorted array with its occurrence index, so ``array_intersect`` has multiset semantics."""
    return F.transform(
        shingles_col,
        lambda shingle, index: F.xxhash64(
            shingle, index - F.array_position(shingles_col, shingle)
        ),
    )


def _prepare_benchmark_items(benchmark_df: DataFrame, width: int) -> DataFrame:
    """Deduplicate, fingerprint and materialize the benchmark items, adding a surrogate key ``item``."""
    tokenized_df = _with_words(benchmark_df.select("item_id", "text"), width).filter(
        F.size("words") > 0
    )
    shingles = F.transform(
        F.expr("sequence(0, length - 1)"),
        lambda position: _hash_shingle(position, width),
    )
    shingles_df = tokenized_df.withColumn("shingles", F.sort_array(shingles))
    items_df = shingles_df.groupBy("shingles").agg(F.min("item_id").alias("item_id"))
    derived_cols = {
        "size": F.size("shingles"),
        "fingerprint": simhash("shingles"),
        "occurrences": _number_occurrences("shingles"),
    }
    return materialize(
        items_df.withColumns({**derived_cols, "item": F.monotonically_increasing_id()})
    )


def _build_windows(
    texts_df: DataFrame, items_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the sorted ``shingles`` and ``fingerprint`` of each window, per ``size``, that can reach the threshold."""

    def has_enough_shingles(column: str) -> Column:
        return F.size(column) / F.col("size") >= config.threshold

    tokenized_df = _with_words(texts_df, config.shingle_words).select(
        hash_text("text").alias("key"), "words", "length"
    )
    positions_df = tokenized_df.withColumn(
        "position", F.explode(F.expr("sequence(0, length - 1)"))
    )
    shingles_df = positions_df.withColumn(
        "shingle", _hash_shingle(F.col("position"), config.shingle_words)
    ).drop("words")
    vocabulary_df = items_df.select(
        "size", F.explode("shingles").alias("shingle")
    ).distinct()
    matched_df = shingles_df.join(materialize_lookup(vocabulary_df), "shingle")

    # Each segment ("stretch") is two windows long and covers all windows that start in its first half. This bounds
    # the size of the collected set, regardless of text length or the number of duplicate rows.
    segments_df = (
        matched_df.withColumn(
            "stretch",
            F.explode(F.expr("array(position div size - 1, position div size)")),
        )
        .filter("stretch >= 0")
        .groupBy("key", "length", "size", "stretch")
        .agg(
            F.sort_array(F.collect_set(F.struct("shingle", "position"))).alias(
                "entries"
            )
        )
        .filter(has_enough_shingles("entries"))
    )
    windows_df = (
        segments_df.withColumn(
            "start",
            F.explode(F.expr("sequence(stretch * size, (stretch + 1) * size - 1)")),
        )
        .filter("start = 0 OR start + size <= length")
        .withColumn(
            "shingles",
            F.expr(
                "filter(entries, e -> e.position >= start AND e.position < start + size).shingle"
            ),
        )
        .filter(has_enough_shingles("shingles"))
    )
    return windows_df.select(
        "key", "size", "shingles", simhash("shingles").alias("fingerprint")
    )
