"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its representative: the node with the lowest hash among itself and
its neighbours. A new hash removes a constant fraction of the nodes regardless of the graph's shape, so
even a long chain converges in O(log n) iterations, each smaller than the last. An iteration is one
aggregation and two joins; no task ever holds a whole component or a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.workspace import checkpoint, checkpoint_and_count, materialize

# Reusing a hash lets a component's lowest-hash node stay the representative and absorb its neighbours. This
# contracts a star graph in two iterations, whereas reseeding every iteration would only halve it each time.
_ITERATIONS_PER_HASH = 4


def with_connected_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the ID of the connected component that contains each row's ``node``.

    ``edges`` has the columns ``a`` and ``b``, of the same type as ``node``.
    """
    mappings = []
    edges, edge_count = _checkpoint_edges(edges)
    while edge_count:
        # A checkpoint would carry over Spark's size estimate, whose digit count triples with every iteration.
        representatives = materialize(
            _find_representatives(edges, seed=len(mappings) // _ITERATIONS_PER_HASH)
        )
        mappings.append(representatives)
        edges, edge_count = _checkpoint_edges(
            _replace_with_representative(
                _replace_with_representative(edges, "a", representatives),
                "b",
                representatives,
            )
        )

    labelled = df.withColumn("component", F.col("node"))
    if not mappings:
        return labelled
    # Compose the mappings in reverse, smallest first, so the large table is joined only once.
    final_mapping = mappings.pop()
    while mappings:
        final_mapping = _replace_with_representative(
            mappings.pop(), "leader", final_mapping
        )
    return checkpoint(
        _replace_with_representative(labelled, "component", final_mapping)
    )


def _checkpoint_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint_and_count(undirected.where("a != b").distinct())


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node that has an edge (``member``) to its representative (``leader``)."""
    min_endpoint = F.least(
        *[
            F.struct(
                F.xxhash64(F.lit(seed), endpoint).alias("hash"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        ]
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("member"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("member").agg(F.min("offer")["node"].alias("leader"))


def _replace_with_representative(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace the node in ``column`` with its representative, if it has one."""
    lookup = representatives.select(
        F.col("member").alias(column), F.col("leader").alias("_leader")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_leader", column))
        .drop("_leader")
    )
