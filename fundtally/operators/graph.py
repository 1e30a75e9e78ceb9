"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows and long chains shrink geometrically. A node's neighbours are aggregated to
their minimum and joined back, never collected into a list, so high-degree nodes do not cause task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fundtally.operators.joins import lookup_join
from fundtally.sources.scratch import materialize, materialize_with_metrics


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the `low` endpoint of each edge with its minimum neighbour, if that is smaller."""
    return lookup_join(
        edges, _find_min_neighbours(edges, "low"), ["low"], "left"
    ).selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        lookup_join(edges, _find_min_neighbours(edges, "high"), ["high"])
        .selectExpr(
            "if(low = smallest, high, low) AS high",
            "smallest AS low",
            "moved OR low <> smallest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its component, given undirected edges between `a` and `b`.

    Nodes that are their own root, including isolated nodes, are omitted.
    """
    edges = materialize(
        links.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct(),
        "edges",
    )
    while True:
        updated_edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges)), "edges", any_moved="any(moved)"
        )
        edges = updated_edges.drop("moved")
        if not metrics.any_moved:
            return edges.toDF("node", "root")
