"""Connected components using joins and aggregations, checkpointed on each iteration and run until convergence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from townledger.execution import materialize


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node ID connected to it. Root nodes are omitted.

    ``edges`` holds ``node`` and ``neighbour`` pairs, grouped by the ``scope`` columns. Uses the alternating
    large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never grows, and the number of iterations is logarithmic in the length of a chain.
    Each node's minimum neighbour is aggregated and joined back, so a hub's edges are never collected in one task.
    """
    node = col("node")
    neighbour = col("neighbour")
    min_neighbour = col("lowest")
    node_key = [*scope, "node"]

    # Direct every edge from the higher node ID to the lower one.
    directed_edges = materialize(
        edges.filter(node != neighbour)
        .select(
            *scope,
            greatest(node, neighbour).alias("node"),
            least(node, neighbour).alias("neighbour")
        )
        .distinct()
    )
    while not _is_star_forest(directed_edges, scope):
        # Large-star: replace each edge's target with that target's minimum neighbour.
        large_star_min = materialize(
            directed_edges.groupBy(*node_key).agg(F.min(neighbour).alias("lowest"))
        )
        large_star_edges = materialize(
            directed_edges.join(
                large_star_min.withColumnRenamed("node", "neighbour"),
                [*scope, "neighbour"],
                "left",
            ).select(*node_key, coalesce(min_neighbour, neighbour).alias("neighbour"))
        )
        # Small-star: connect each node and all its lower neighbours to the minimum among them.
        small_star_min = materialize(
            large_star_edges.groupBy(*node_key).agg(F.min(neighbour).alias("lowest"))
        )
        source_node = when(neighbour == min_neighbour, node).otherwise(neighbour)
        directed_edges = materialize(
            large_star_edges.join(small_star_min, node_key)
            .select(*scope, source_node.alias("node"), min_neighbour.alias("neighbour"))
            .distinct()
        )
    return directed_edges.withColumnRenamed("neighbour", "component")


def _is_star_forest(directed_edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = directed_edges.select(
        *scope, posexplode(array("node", "neighbour")).alias("side", "node")
    )
    degrees = endpoints.groupBy(*scope, "node").agg(
        count("*").alias("n"), bool_or(col("side") == 0).alias("is_upper")
    )
    return degrees.filter(col("is_upper") & (col("n") > 1)).isEmpty()
