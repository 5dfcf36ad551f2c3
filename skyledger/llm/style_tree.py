"""Main-text extraction using a site style tree (Yi, Liu and Li, KDD 2003).

All pages of a host are merged into one tree. Two elements map to the same node if their parents map to the same
node and have the same style (sequence of children), and the elements have the same position in it. A node is
important if its style or text varies across pages, as measured by entropy. Low-importance subtrees are boilerplate.
Text is also down-weighted by the number of hosts it appears on, which catches ads and notices that rotate within a
host. Inside an <article>, element order reflects content rather than layout, so siblings are merged by signature.

A node's id is a hash of its path, so merging is a plain aggregation. The tree is stored only as DataFrames, and a
host's pages are distributed across all tasks regardless of how many there are.
"""

import math
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skyledger.llm.html_tree import (
    DIGITS,
    GROUPING_TAGS,
    PROSE_TAGS,
    TextBlock,
    Element,
    parse_page,
)
from skyledger.llm.workers import prepare_workers
from skyledger.operators.skew import materialize_lookup
from skyledger.runtime import job_settings, materialize, materialize_and_count

# A node's content weight decays by this factor per distinct style. The remaining weight goes to style entropy.
ATTENUATION = 0.9
# A subtree above this share of an average page's variable content is core content, and is kept even if repetitive.
CORE_SHARE = 0.3
# An <article> or <main> is treated as the article if it contains the title or exceeds this share of the text.
LANDMARK_SHARE = 0.25
# Outside paragraphs and tables, lines are split into phrases on these separators. Digits are normalized in phrases
# of up to STATUS_CHARS characters, so that dates and counters do not affect comparison.
SEPARATOR_PATTERN = re.compile(" [-|/·•–—»›] ")
STATUS_CHARS = 80
# Smoothing term added to the host count, so that a few mirrors in a small crawl are only weak evidence.
UNSEEN_HOSTS = 16
HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:(?=//))?/*(?:[^/?#@]*@)?([^/?#:]*)"

# An element's direct text is a leaf under that element. A lineage is the path from the root to a node, inclusive.
# A block's "is_article" flag comes from the markup, and is null if the markup is inconclusive.
PARSED_PAGE_SCHEMA = """
    root long,
    nodes array<struct<lineage: array<long>, style: long>>,
    phrases array<struct<node: long, feature: long, chars: int, credit: double, may_be_core: boolean>>,
    blocks array<struct<leaf: long, is_article: boolean, text: string>>
"""


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    threshold: float = 0.5,
    trust_markup: bool = True,
) -> DataFrame:
    """Replace ``html`` with ``text``: the blocks left after pruning low-importance subtrees, joined by blank lines.

    Importance ranges from 0 to 1. Entropy cannot distinguish user comments from an article, and is a weak signal
    for single-page hosts, so ``trust_markup`` also checks the pruned result against each page's markup. Text marked
    as non-article is dropped too. Text marked as the article is not dropped just because of surrounding boilerplate
    or duplicates on other hosts, and is used as a fallback if no other text remains.

    Null, empty or textless pages produce an empty string. Each page without a host, including one with a null URL,
    is treated as its own site. Every row counts as one page, including duplicates.
    """
    prepare_workers(pages.sparkSession)
    page_type = to_arrow_type(StructType.fromDDL(PARSED_PAGE_SCHEMA))

    @F.arrow_udf(PARSED_PAGE_SCHEMA)
    def parse(sites: pa.Array, sources: pa.Array) -> pa.Array:
        pairs = zip(sites.to_pylist(), sources)
        return pa.array(
            [
                _build_page_record(site, source.as_py() or "", trust_markup)
                for site, source in pairs
            ],
            page_type,
        )

    host = F.nullif(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), F.lit(""))
    site = F.coalesce(host, F.xxhash64(html).cast("string"))
    output_row = F.struct(
        *(pages[f"`{name}`"] for name in pages.drop(html, "text").columns),
        F.lit("").alias("text"),
    )
    parsed = pages.select(
        output_row.alias("row"), parse(site, html).alias("parsed")
    ).select("row", "parsed.*")
    with job_settings(
        pages.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        parsed = materialize(parsed).withColumn(
            "layout", F.xxhash64(F.array_distinct("blocks.leaf"))
        )

    leaves_to_prune = materialize_lookup(
        _find_leaves_to_prune(parsed, _find_noisy_leaves(parsed, threshold))
    )
    is_pruned = "ifnull(array_contains(if(block.is_article, cut_alone, cut), block.leaf), false)"
    pruned = parsed.join(leaves_to_prune, "layout", "left").withColumn(
        "kept", F.expr(f"filter(blocks, block -> NOT {is_pruned})")
    )
    filtered = pruned.withColumn(
        "kept", F.expr("filter(kept, block -> block.is_article IS NOT FALSE)")
    )
    texts = F.expr(
        "if(size(kept) > 0, kept, filter(blocks, block -> block.is_article)).text"
    )
    return filtered.select(
        F.col("row").withField("text", F.array_join(texts, "\n\n")).alias("row")
    ).select("row.*")


def _find_leaves_to_prune(parsed: DataFrame, noisy_leaves: DataFrame) -> DataFrame:
    """Collect the leaves to prune per ``layout`` (``cut``), and those that are individually noisy (``cut_alone``).

    Pages with the same leaves share one row, so the result can stay small enough to avoid shuffling the page text.
    """
    leaves = parsed.select(
        "layout", F.explode(F.array_distinct("blocks.leaf")).alias("leaf")
    ).distinct()
    return (
        leaves.join(materialize_lookup(noisy_leaves), "leaf")
        .groupBy("layout")
        .agg(
            F.collect_list("leaf").alias("cut"),
            F.collect_list(F.when(F.col("alone"), F.col("leaf"))).alias("cut_alone"),
        )
    )


def _find_noisy_leaves(parsed: DataFrame, threshold: float) -> DataFrame:
    """Find each ``leaf`` in a subtree with importance below ``threshold``; ``alone`` means the leaf itself is noisy."""
    nodes, num_hosts = materialize_and_count(
        _compute_style_entropy(parsed), "size(lineage) = 1"
    )
    leaves = materialize(
        _compute_leaf_information(_compute_phrase_features(parsed, num_hosts), nodes)
    )
    subtrees = (
        leaves.withColumn("node", F.explode("lineage"))
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in ("chars", "information", "variety")))
    )
    subtrees = subtrees.join(nodes, "node").withColumn(
        "per_page", F.col("variety") / F.col("pages")
    )
    roots = materialize_lookup(
        subtrees.where("size(lineage) = 1").selectExpr(
            "node AS root", "per_page AS of_whole_page"
        )
    )

    content_weight = F.pow(F.lit(ATTENUATION), "styles")
    importance = (1 - content_weight) * F.col("style_entropy") + content_weight * F.col(
        "information"
    ) / F.col("chars")
    low_importance = (
        subtrees.where(importance < threshold)
        .withColumn("root", F.col("lineage")[0])
        .join(roots, "root")
    )
    noisy_nodes = materialize_lookup(
        low_importance.where(
            F.col("per_page") <= CORE_SHARE * F.col("of_whole_page")
        ).select("node")
    )
    ancestors = leaves.select(
        F.col("node").alias("leaf"), F.explode("lineage").alias("node")
    )
    return (
        ancestors.join(noisy_nodes, "node")
        .groupBy("leaf")
        .agg(F.expr("bool_or(node = leaf)").alias("alone"))
    )


def _compute_style_entropy(parsed: DataFrame) -> DataFrame:
    """Return each merged ``node`` with its ``lineage``, page and style counts, and entropy (log base ``pages``)."""
    style_counts = parsed.select(F.inline("nodes")).groupBy("lineage", "style").count()
    nodes = style_counts.groupBy("lineage").agg(
        F.sum("count").alias("pages"),
        F.count("style").alias("styles"),
        F.expr("sum(count * ln(count))").alias("alike"),
    )
    entropy = F.expr("if(pages > 1, 1 - alike / (pages * ln(pages)), 1)")
    return nodes.withColumns(
        {"node": F.element_at("lineage", -1), "style_entropy": entropy}
    ).drop("alike")


def _compute_phrase_features(parsed: DataFrame, num_hosts: int) -> DataFrame:
    """Aggregate the page count (``spread``) and total ``chars`` for each phrase of each leaf.

    ``candidate`` counts the non-link characters eligible to be core content. ``own`` counts all non-link
    characters, discounted by the phrase's entropy across ``num_hosts`` hosts.
    """
    features = (
        parsed.select("root", F.inline("phrases"))
        .groupBy("root", "node", "feature")
        .agg(
            F.count("*").alias("spread"),
            F.sum("chars").alias("chars"),
            F.expr("sum(chars * credit)").alias("credited"),
            F.expr("sum(chars * credit * int(may_be_core))").alias("candidate"),
        )
    )
    features = materialize(features)
    host_counts = (
        features.groupBy("feature")
        .agg(F.count_distinct("root").alias("hosts"))
        .where("hosts > 1")
    )
    entropy = F.expr("ln(ifnull(hosts, 1))") / math.log(num_hosts + UNSEEN_HOSTS)
    return features.join(materialize_lookup(host_counts), "feature", "left").withColumn(
        "own", F.col("credited") * (1 - entropy)
    )


def _compute_leaf_information(features: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each leaf's total ``chars`` across pages, and that count weighted by uniqueness as ``information``.

    A phrase spread evenly over n of a site's m pages has entropy log n, using base m + 1 so that a few pages give
    weaker evidence than many. ``variety`` is the same measure restricted to the pages that contain the leaf.
    """
    leaves = features.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("chars", "own", "candidate")),
        *(
            F.sum(F.col(name) * F.log("spread")).alias(f"repeated_{name}")
            for name in ("own", "candidate")
        ),
    )
    sites = materialize_lookup(
        nodes.where("size(lineage) = 1").selectExpr(
            "node AS root", "pages AS site_pages"
        )
    )
    leaf_stats = (
        leaves.join(nodes, "node")
        .withColumn("root", F.col("lineage")[0])
        .join(sites, "root")
    )
    return leaf_stats.selectExpr(
        "node",
        "lineage",
        "chars",
        "own - repeated_own / ln(site_pages + 1) AS information",
        "candidate - repeated_candidate / ln(pages + 1) AS variety",
    )


def _build_page_record(site: str, html: str, trust_markup: bool) -> dict:
    """Parse a page into a style tree record matching :data:`PARSED_PAGE_SCHEMA`."""
    root, blocks = parse_page(html)
    article_flags = (
        _classify_by_markup(blocks) if trust_markup else [None] * len(blocks)
    )
    lineages, styles = _map_to_style_tree(site, root)
    # Elements with no text in their subtree contribute only to their parent's style.
    nodes, phrases, block_rows = {}, {}, []
    for block, is_article in zip(blocks, article_flags):
        lineage = lineages[block.context.element]
        leaf = _hash(f"{lineage[-1]} text")
        if leaf not in nodes:
            nodes |= {
                node: (lineage[:depth], styles[node])
                for depth, node in enumerate(lineage, 1)
            }
            nodes[leaf] = [*lineage, leaf], None
        # Phrases match across hosts only if their element signatures match. Marked article text is scoped to its site.
        scope = site if is_article else block.context.element.signature
        for phrase in _split_phrases(block):
            feature = _hash(f"{scope}\n{phrase}")
            phrases[leaf, feature] = (
                leaf,
                feature,
                len(phrase),
                1 - block.link_share,
                is_article is not False,
            )
        block_rows.append((leaf, is_article, block.text))
    return {
        "root": _hash(site),
        "nodes": list(nodes.values()),
        "phrases": list(phrases.values()),
        "blocks": block_rows,
    }


def _split_phrases(block: TextBlock) -> list[str]:
    """Split a block's text into non-empty phrases for comparison across pages."""
    if block.context.tag in PROSE_TAGS or block.context.tag in GROUPING_TAGS:
        return [block.text]
    phrases = filter(None, SEPARATOR_PATTERN.split(block.text))
    return [
        DIGITS.sub("0", phrase) if len(phrase) <= STATUS_CHARS else phrase
        for phrase in phrases
    ]


def _map_to_style_tree(
    site: str, root: Element
) -> tuple[dict[Element, list[int]], dict[int, int]]:
    """Return the lineage of each element and the style of each node on a page."""
    lineages = {root: [_hash(site)]}
    styles = {}
    stack = [root]
    while stack:
        element = stack.pop()
        lineage = lineages[element]
        style = styles[lineage[-1]] = _hash(
            "|".join(child.signature for child in element.children)
        )
        for index, child in enumerate(element.children):
            child_key = child.signature if element.in_article else f"{style} {index}"
            lineages[child] = [*lineage, _hash(f"{lineage[-1]} {child_key}")]
        stack += element.children
    return lineages, styles


def _classify_by_markup(blocks: list[TextBlock]) -> list[bool | None]:
    """Classify each block from its markup as article (True), non-article (False) or unknown (None)."""

    def is_title(block: TextBlock) -> bool:
        return block.context.furniture == "header" and bool(
            block.context.landmark and block.context.heading
        )

    candidates = {
        index: block
        for index, block in enumerate(blocks)
        if not block.context.furniture or is_title(block)
    }
    char_threshold = LANDMARK_SHARE * sum(
        len(block.text) for block in candidates.values()
    )
    for landmarks in (("article",), ("article", "main")):
        landmark_blocks = {
            index: block
            for index, block in candidates.items()
            if block.context.landmark in landmarks
        }
        is_large = (
            sum(len(block.text) for block in landmark_blocks.values()) > char_threshold
        )
        if is_large or any(
            block.context.heading == "h1" for block in landmark_blocks.values()
        ):
            return [index in landmark_blocks for index in range(len(blocks))]
    return [None if index in candidates else False for index in range(len(blocks))]


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
