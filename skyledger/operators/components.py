"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import materialize, materialize_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an undirected edge list with a representative node of its ``component``.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours. This
    shrinks any graph by a constant factor, so even a long chain converges in O(log n) iterations.
    """
    edges = edges.toDF("one", "other")
    mappings = []
    while True:
        representatives = materialize(
            _select_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        edges, edge_count = materialize_and_count(
            _contract_edges(edges, representatives)
        )
        if not edge_count:
            break

    labels = mappings.pop().toDF("node", "component")
    for representatives in reversed(mappings):
        labelled = representatives.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = labelled.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def get_priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"),
            F.col(node_col).alias("node"),
        )

    min_priority = F.least(get_priority("one"), get_priority("other")).alias("ticket")
    endpoints = edges.select(
        F.explode(F.array("one", "other")).alias("node"), min_priority
    )
    return endpoints.groupBy("node").agg(F.min("ticket")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("one", "first"), "one").join(
        mapping.toDF("other", "second"), "other"
    )
    non_loops = relabelled.filter(F.col("first") != F.col("second"))
    return (
        non_loops.select(F.least("first", "second"), F.greatest("first", "second"))
        .toDF("one", "other")
        .distinct()
    )
