"""Compute the connected components of a graph."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from curbrate.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, given (`node`, `other`) edges in both directions.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    lowest-hashed of itself and its neighbours, and the next iteration runs on the contracted graph.
    The graph shrinks by a constant factor per iteration, so even a long chain converges quickly.
    Each label is the ID of a node in the component.
    """
    mappings = []
    edges = edges.filter("node != other")
    for seed in count():
        contracted = materialize(
            _with_contracted_endpoints(edges, seed), "merged-links"
        )
        mappings.append(
            contracted.filter("is_first")
            .select("node", "new_node")
            .toDF("node", "component")
        )
        edges = (
            contracted.select("new_node", "new_other")
            .toDF("node", "other")
            .filter("node != other")
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _with_contracted_endpoints(edges: DataFrame, seed: int) -> DataFrame:
    """Add the representative node for both endpoints of each edge, and flag one edge per node."""

    def hash_sort_key(endpoint: str) -> Column:
        return struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("id"))

    representative = F.min(least(hash_sort_key("node"), hash_sort_key("other")))
    node_window = Window.partitionBy("node")
    other_window = Window.partitionBy("other")
    return (
        edges.select("node", "other")
        .distinct()
        .withColumns(
            {
                "new_node": representative.over(node_window)["id"],
                "is_first": col("other") == F.min("other").over(node_window),
            }
        )
        .withColumn("new_other", representative.over(other_window)["id"])
    )
