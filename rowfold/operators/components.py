"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in
O(log^2 n) iterations regardless of graph diameter, and the edge count never grows. Each node's
minimum neighbour is computed by aggregation, so no task has to collect an adjacency list.
"""

from pyspark.sql import DataFrame

from rowfold.functions.sql import named
from rowfold.operators.frames import union_and_sum
from rowfold.operators.keyed import join_many_to_one
from rowfold.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute connected components from an edge list with two columns of node IDs.

    Returns `node` and `component`, the minimum node ID reachable from it. The minimum node of each
    component is omitted.
    """
    edges = (
        input_edges.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.selectExpr("high AS node", "low AS component")


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*named(lowest="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return join_many_to_one(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "nvl(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        join_many_to_one(edges, _lowest_neighbours(edges), ["high"])
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = [
        edges.selectExpr("high AS node", "1 AS degree", "1 AS below"),
        edges.selectExpr("low AS node", "1 AS degree"),
    ]
    return (
        union_and_sum(endpoints, by=["node"])
        .filter("below > 0 AND degree > 1")
        .isEmpty()
    )
